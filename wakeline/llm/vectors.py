"""Near-duplicate embeddings by cover trees: exact pairs above a cosine threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.components import connected_components
from wakeline.llm.storage import stored
from wakeline.session import ship_package

BLOCK = 2048  # vectors of a block, about
MOST_CELLS = 256  # cells of one label at most; larger ones are cut by hash
LEAF = 16  # vectors that aren't divided further
MARGIN = 1e-9  # distances this close to a bound are compared in full


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(x, np.float64) for x in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@dataclass
class Node:
    """Members within ``radius`` of the first of them; children have half the level's reach."""

    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(rows: np.ndarray) -> Node:
    """Nested levels with halving radii over unit vectors; each child's centre covers its members."""

    def distances(centre: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * (rows[members] @ rows[centre]), 0))

    root = Node(np.arange(len(rows)), 2.0)
    open_nodes = [(root, 2.0)]
    while open_nodes:
        node, reach = open_nodes.pop()
        if len(node.members) <= LEAF:
            continue
        reach = min(reach, node.radius) / 2
        if reach < 1e-7:
            continue
        rest = node.members
        while len(rest):
            away = distances(rest[0], rest)
            near = away <= reach
            near[0] = True
            child = Node(rest[near], float(away[near].max()))
            node.children.append(child)
            open_nodes.append((child, reach))
            rest = rest[~near]
    return root


def threshold_pairs(a: np.ndarray, b: np.ndarray, left: Node, right: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """All pairs with at least that cosine, as (rows of a, rows of b, whole).

    Both trees are walked together. A pair of nodes goes when their centres are
    too far apart for any of their members, and is taken as a whole when they
    are so close that all members link; ``whole`` marks such a product.
    """
    limit = np.sqrt(2 - 2 * cosine)
    todo = [(left, right)]
    while todo:
        x, y = todo.pop()
        xs, ys = x.children or [x], y.children or [y]
        if xs == [x] and ys == [y]:
            i, j = np.nonzero(a[x.members] @ b[y.members].T >= cosine)
            if len(i):
                yield x.members[i], y.members[j], False
            continue
        apart = a[[n.members[0] for n in xs]] @ b[[n.members[0] for n in ys]].T
        apart = np.sqrt(np.maximum(2 - 2 * apart, 0))
        reach = np.array([n.radius for n in xs])[:, None] + np.array([n.radius for n in ys])
        whole = apart + reach <= limit - MARGIN
        for i, j in zip(*np.nonzero(whole)):
            yield xs[i].members, ys[j].members, True
        for i, j in zip(*np.nonzero((apart <= limit + reach + MARGIN) & ~whole)):
            todo.append((xs[i], ys[j]))


def smallest_reachable(n: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of n points the smallest one that links (one[i], two[i]) reach."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[one], low[two])
        new = low.copy()
        np.minimum.at(new, one, least)
        np.minimum.at(new, two, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def link_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two blocks (or within one) as counts and a forest, not as pairs.

    Returns for each vector with links its ``node``, the copies it links to
    (``n_links``) and the ``root`` of what it is connected with here.
    """
    sides = [rows[rows["side"] == s] for s in (0, 1)]
    alone = sides[1].empty
    a = unit_rows(sides[0]["embedding"])
    b = a if alone else unit_rows(sides[1]["embedding"])
    n = len(a)
    nodes = np.concatenate([s["node"].to_numpy() for s in sides])
    copies = np.concatenate([s["copies"].to_numpy() for s in sides])
    shift = 0 if alone else n
    links = np.zeros(len(nodes), np.int64)
    one, two = [], []
    tree = cover_tree(a)
    for i, j, whole in threshold_pairs(a, b, tree, tree if alone else cover_tree(b), cosine):
        if whole:
            links[i] += copies[j + shift].sum()
            if not alone:
                links[j + shift] += copies[i].sum()
            i, j = np.append(i, np.full(len(j), i[0])), np.append(np.full(len(i), j[0]), j)
        else:
            np.add.at(links, i, copies[j + shift])
            if not alone:
                np.add.at(links, j + shift, copies[i])
        one.append(i)
        two.append(j + shift)
    if alone:  # each link was seen from both ends, and every vector with itself
        links -= copies
    if not one:
        return pd.DataFrame({"node": [], "n_links": [], "root": []}).astype("int64")
    order = np.argsort(nodes, kind="stable")  # so that the smallest node of a component is its root
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = order[smallest_reachable(len(nodes), place[np.concatenate(one)], place[np.concatenate(two)])][place]
    found = pd.DataFrame({"node": nodes, "n_links": links, "root": nodes[root]})
    return found[found["n_links"] > 0]


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Vectors with a ``node`` number and the block that each belongs to: near ones of a label together, about BLOCK of them.

    A label's cells form around the first of MOST_CELLS fixed directions, as many
    as its size asks for. A cell that is still too large is cut by hash.
    """

    @F.pandas_udf("int")
    def nearest(embedding: pd.Series, cells: pd.Series) -> pd.Series:
        out = np.zeros(len(embedding), np.int32)
        widths = embedding.map(len)
        for width in widths.unique():
            mine = np.flatnonzero((widths == width).to_numpy())
            directions = np.random.default_rng(3).normal(size=(MOST_CELLS, width))
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)
            close = unit_rows(embedding.iloc[mine]) @ directions.T
            close[np.arange(MOST_CELLS) >= cells.to_numpy()[mine, None]] = -2
            out[mine] = close.argmax(axis=1)
        return pd.Series(out)

    sizes = vectors.groupBy("label", "width").agg(
        F.least(F.ceil(F.count("*") / BLOCK), F.lit(MOST_CELLS)).cast("int").alias("cells")
    )
    celled = stored(
        vectors.join(sizes, ["label", "width"]).withColumn("cell", nearest("embedding", "cells")).drop("cells")
        .withColumn("node", F.monotonically_increasing_id()), "vector-cells"
    )
    parts = celled.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts"))
    return celled.join(parts, ["label", "width", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    ).drop("parts")


def near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """Pairs of blocks, each with itself too, that can hold vectors with at least that cosine.

    A block lies within a radius around the mean of its vectors. Blocks whose
    means are farther apart than both radii and the distance that ``cosine`` allows have no links.
    """
    key = ["label", "width", "cell", "part"]

    def bounds(rows: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(rows["embedding"])
        centre = unit.mean(axis=0)
        radius = np.sqrt(((unit - centre) ** 2).sum(axis=1).max())
        return rows[key].head(1).assign(centre=[centre], radius=radius)

    schema = blocks.select(key).schema.add("centre", T.ArrayType(T.DoubleType())).add("radius", "double")
    bounded = stored(blocks.select(*key, "embedding").groupBy(key).applyInPandas(bounds, schema), "block-bounds")
    side = lambda x: bounded.select("label", "width", *(F.col(c).alias(f"{c}_{x}") for c in ("cell", "part", "centre", "radius")))
    squares = F.zip_with("centre_a", "centre_b", lambda a, b: (a - b) * (a - b))
    apart = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    reach = F.col("radius_a") + F.col("radius_b") + float(np.sqrt(max(2 - 2 * cosine, 0))) + MARGIN
    return (
        side("a").join(side("b"), ["label", "width"]).where("(cell_a, part_a) <= (cell_b, part_b)").where(apart <= reach)
        .select("label", "width", "cell_a", "part_a", "cell_b", "part_b")
    )


def near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``, found exactly.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` that links reach, itself included) and ``kept``
    (whether it is the vector's own id). Rows without label, and vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Rows that repeat a ``vec_id``
    are vectors of their own that share it. An empty table gives no rows.

    Copies are compared once. Vectors are dealt into blocks, and each pair of
    blocks of a label that lie near enough is one task's work, which yields counts and a forest
    whose size is that of the blocks.
    """
    ship_package(embeddings.sparkSession)
    vector = F.col("embedding")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound, F.lit(False))
    rows = embeddings.select("vec_id", "label", "embedding", usable.alias("usable"))
    distinct = (
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select("first_id", "copies", "label", "embedding", F.size("embedding").alias("width"))
    )
    blocks = stored(in_blocks(distinct), "vector-blocks")
    sides = near_blocks(blocks, cosine).select(
        "label", "width", F.struct("label", "width", "cell_a", "part_a", "cell_b", "part_b").alias("pair"),
        F.explode(
            F.when(F.expr("(cell_a, part_a) = (cell_b, part_b)"), F.array(F.struct(F.lit(0).alias("side"), F.col("cell_a").alias("cell"), F.col("part_a").alias("part"))))
            .otherwise(F.array(*(F.struct(F.lit(i).alias("side"), F.col(f"cell_{x}").alias("cell"), F.col(f"part_{x}").alias("part")) for i, x in enumerate("ab"))))
        ).alias("at"),
    ).select("label", "width", "pair", "at.*")
    found = stored(
        blocks.join(sides, ["label", "width", "cell", "part"]).select("pair", "side", "node", "copies", "embedding")
        .groupBy("pair").applyInPandas(lambda part: link_blocks(part.drop(columns="pair"), cosine), "node long, n_links long, root long"),
        "vector-links",
    )
    counts = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    smallest = blocks.select("node", "first_id").join(groups, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = (
        blocks.select("label", "embedding", "node", "first_id", "copies").join(counts, "node", "left")
        .join(groups.join(smallest, "component"), "node", "left")
        .select(
            F.col("label").alias("l"), F.col("embedding").alias("e"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "first_id").alias("c"),
        )
    )
    linked = rows.where("usable").join(classes, (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))).select("vec_id", "n", "c")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("c"))
    return linked.union(alone).select(
        "vec_id", F.col("n").alias("n_links"), F.col("c").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("c")).alias("kept")
    )
