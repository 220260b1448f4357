"""License notices in documents: fixed phrases, and blocks of text that contain most of a known notice."""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.storage import stored

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
SEQUENCE = 5  # notices are compared by the sequences of so many words in them

# Opening passages of common license notices.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
}
# Names of licenses, as they follow "released under the" and the like.
NAMES = {
    "apache": ["Apache License", "Apache 2.0 License", "Apache Software License"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "New BSD License"],
    "gpl": ["GNU GPL", "GPL License"],
    "isc": ["ISC License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}
GRANTS = ["available under the", "distributed under the", "licensed under the", "released under the"]
TEMPLATES = {
    label: NOTICES.get(label, []) + [f"{grant} {name}" for grant in GRANTS for name in NAMES.get(label, [])]
    for label in NOTICES
}
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words once A-Z are lower-cased
KELVIN, OTHER_LETTER = "\u212a", "\u0138"  # the only non-ASCII letter whose lower case is ASCII, and a stand-in


def lowered(text: Column) -> Column:
    """Lower case for comparing ASCII words; null is empty."""
    return F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit(OTHER_LETTER)))


def spaced(text: Column) -> Column:
    """The words with one space before and after each."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(text, BETWEEN, " ")), F.lit(" "))


def n_words(words: Column) -> Column:
    """Number of words in the form that ``spaced`` gives."""
    spaces = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
    return F.when(F.length(words) > 2, spaces - 1).otherwise(0).cast("long")


def phrase_places(words: Column, n: Column, phrase: str) -> Column:
    """How often a phrase's words stand consecutively, and the first and last such place; null without one."""
    around = F.split(words, f"(?<= ){phrase}(?= )")
    after = n_words(F.concat(F.lit(" "), F.btrim(F.substring_index(words, f" {phrase} ", -1)), F.lit(" ")))
    before = n_words(F.concat(F.lit(" "), F.btrim(F.substring_index(words, f" {phrase} ", 1)), F.lit(" ")))
    return F.when(
        F.contains(words, F.lit(f" {phrase} ")),
        F.struct(
            (F.size(around) - 1).cast("long").alias("n"), before.alias("first"), (n - after - len(phrase.split())).alias("last")
        ),
    )


def sequences(text: str) -> list[str]:
    """The distinct sequences of SEQUENCE words in a template."""
    words = re.findall("[a-z0-9]+", text.lower())
    if len(words) < SEQUENCE:
        raise ValueError(f"a template needs {SEQUENCE} words or more: {text!r}")
    return sorted({" ".join(words[i : i + SEQUENCE]) for i in range(len(words) - SEQUENCE + 1)})


def known_sequences(words: Column, known: set[str]) -> Column:
    """Those sequences of SEQUENCE words that are ``known``, each with the place ``at`` which it begins."""
    first, last = ({x.split()[i] for x in known} for i in (0, -1))

    def of(w: Column) -> Column:
        likely = F.filter(
            F.sequence(F.lit(0), F.size(w) - SEQUENCE), lambda i: F.get(w, i).isin(first) & F.get(w, i + SEQUENCE - 1).isin(last)
        )
        taken = F.transform(likely, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(w, i + 1, SEQUENCE), " ").alias("words")))
        return F.when(F.size(w) >= SEQUENCE, F.filter(taken, lambda x: x["words"].isin(known)))

    # As an array of one item, so that the text is split once and not for every place.
    return F.transform(F.array(F.split(F.btrim(words), " ")), of)[0]


def matching_blocks(places: DataFrame, templates: dict[str, list[str]], containment: float) -> DataFrame:
    """Blocks of text that hold at least ``containment`` of a template's word sequences.

    ``places`` has a ``row`` number and the ``known`` sequences of each text. Blocks overlap by half,
    and a half is twice as long as the longest template, so a notice lies whole in one even with other words in between.

    Returns ``row``, ``block``, ``label`` and ``share``. Sequences are ordered by how often they occur in all
    texts, rarest first. A block that holds enough of a template shares one of its first few sequences with it,
    so only these are joined. Blocks with too few sequences go, and so do pairs where too few are left after the
    first common one, on either side, before all sequences are compared.
    """
    spark = places.sparkSession
    sets = [(label, sequences(text)) for label, texts in templates.items() for text in texts]
    half = 2 * max(len(re.findall("[A-Za-z0-9]+", text)) for texts in templates.values() for text in texts)
    found = places.select("row", F.explode("known").alias("known")).select("row", "known.at", "known.words")
    counts = {r["words"]: r["count"] for r in found.groupBy("words").count().collect()}  # a row for each of the templates' sequences
    known = sorted({x for _, members in sets for x in members}, key=lambda x: (counts.get(x, 0), x))
    rank = {x: i for i, x in enumerate(known)}
    index = []
    for label, members in sets:
        ordered, need = sorted(map(rank.get, members)), math.ceil(containment * len(members) - 1e-9)
        index += [(x, i, label, ordered, need) for i, x in enumerate(ordered[: len(ordered) - need + 1])]
    ranks = spark.createDataFrame(list(rank.items()), "words string, rank int")
    prefixes = spark.createDataFrame(index, "rank int, place int, label string, template array<int>, need int")
    nth = F.floor(F.col("at") / half)
    blocks = (
        found.join(F.broadcast(ranks), "words")  # as small as the templates, like the prefixes
        .select("row", F.explode(F.array(nth, nth - 1)).alias("block"), "rank")
        .groupBy("row", "block").agg(F.array_sort(F.collect_set("rank")).alias("held"))
    )
    left = F.least(F.size("template") - F.col("place"), F.size("held") - F.col("at"))
    return (
        blocks.select("row", "block", "held", F.posexplode("held").alias("at", "rank"))
        .join(F.broadcast(prefixes), "rank").where((F.size("held") >= F.col("need")) & (left >= F.col("need")))
        .withColumn("common", F.size(F.array_intersect("held", "template"))).where("common >= need")
        .groupBy("row", "block", "label").agg(F.max(F.col("common") / F.size("template")).alias("share"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, list[str]] | None = None,
    containment: float = 0.8,
) -> DataFrame:
    """License notices of every document, by phrases and by templates.

    ``phrases`` maps each phrase to its label, and ``templates`` each label to its notices, of SEQUENCE words or more.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of a place,
    counted in words from 0; null without one), ``base_labels``, ``labels``
    (those of matching templates too; both comma-joined, empty if none) and
    ``score``: 1 with a phrase, else the largest share of a template's word sequences
    that a block of text holds, 0 below ``containment``.

    Null counts as empty. Rows that repeat a ``doc_id`` are scanned one by one. An empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates
    known = {x for texts in templates.values() for text in texts for x in sequences(text)}
    columns = [F.col(f"phrase{i}") for i in range(len(phrases))]
    words = docs.select("doc_id", spaced(lowered(F.col("text"))).alias("words"))
    places = stored(
        words.select("doc_id", "words", n_words(F.col("words")).alias("n_words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", known_sequences(F.col("words"), known).alias("known"),
            *(phrase_places(F.col("words"), F.col("n_words"), phrase).alias(f"phrase{i}") for i, phrase in enumerate(phrases)),
        ),
        "license-places",
    )
    hits = matching_blocks(places, templates, containment).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.array_compact(F.array(*(F.when(c.isNotNull(), F.lit(x)) for c, x in zip(columns, phrases.values()))))
    n = reduce(lambda a, b: a + b, (F.coalesce(c["n"], F.lit(0)) for c in columns))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return places.drop("known").join(hits, "row", "left").select(
        "doc_id", "n_words", n.cast("long").alias("n_base"),
        F.array_min(F.array(*(c["first"] for c in columns))).alias("first_word"),
        F.array_max(F.array(*(c["last"] for c in columns))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(n > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
