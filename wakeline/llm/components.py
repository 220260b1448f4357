"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of equal type, one row per link; direction,
    repeats and self-links don't matter, and links with a null end are ignored.
    Returns ``node`` and ``component``; nodes without links to others are left out.

    Each round sends every node to its first neighbour (or itself) and
    replaces the ends of all links by where they were sent. Links inside one
    node vanish, so the graph shrinks until none are left. The first round goes by
    size, which settles groups around their smallest node at once. Later ones go by a hash
    that changes each round, so a chain of rising ids shrinks by a share of its
    length and not by one node. A node with very many links costs one partial
    aggregate and a join that Spark can split.
    """
    a, b = links.columns
    rest = stored(
        links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links"
    )
    moves = []
    while not rest.isEmpty():
        ends = rest.union(rest.select("b", "a"))
        order = [F.xxhash64(F.lit(len(moves)), x) if moves else F.col(x) for x in ("b", "low", "node")]
        move = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order[0]).alias("low"))
            .select("node", F.when(order[1] < order[2], F.col("low")).otherwise(F.col("node")).alias("to")),
            "moves",
        )
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        rest = stored(
            rest.join(left, "a").join(right, "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b").distinct(),
            "links",
        )
    if not moves:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select("node", F.col("to").alias("component"))
    for move in moves[1:]:
        onward = move.select(F.col("node").alias("component"), F.col("to").alias("next"))
        found = found.join(onward, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component")
        )
    if len(moves) == 1:
        return found  # all went to their smallest node
    found = stored(found, "components")
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))
