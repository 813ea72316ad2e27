"""Finding licence notices in texts by diagonal voting.

Every pair of neighbouring words is joined to the places where licence notices hold
it.  Pairs of one copy agree on how far the notice is shifted into the text: they vote
for one diagonal.  Words left out or put in move the rest of a copy to a neighbouring
diagonal, so neighbouring ones are merged before a span is compared with its notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricguard.llm.common import prepare, read, slices, stored
from metricguard.llm.words import LETTERS_AND_DIGITS, U64, hash_words, mix, split_words

#: Names of licences, found only as they stand here, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Wordings of notices, found with small changes too, and their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.": "apache-2.0",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "under the terms of the GNU Affero General Public License": "agpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-ND 4.0": "cc-by-nd-4.0",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
}

#: Words of a notice for each one that may differ: short notices, often told apart by one
#: word or number, must stand as they are.  And how far neighbouring diagonals lie apart.
WORDS_PER_CHANGE, DRIFT = 12, 6
#: Word pairs in one row on their way to the join.
_PIECE = 1 << 16


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each two neighbouring words, and where each row's words begin."""
    data, starts, ends, first = split_words(column, LETTERS_AND_DIGITS)
    words = hash_words(data, starts, ends)
    return mix(words[:-1] * U64(0x9E3779B97F4A7C15) + words[1:]).view(np.int64), first


def _all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as lists of word pairs, long ones in several rows, of which the first has ``n_words``."""
    for part in slices(batches):
        pairs, first = _pairs(part.column("text"))
        rows, starts, counts, lists = [], [], [], []
        for row, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            for start in range(begin, max(end - 1, begin + 1), _PIECE):
                rows.append(row)
                starts.append(start - begin)
                counts.append(end - begin if start == begin else None)
                lists.append(pairs[start:max(min(start + _PIECE, end - 1), start)])
        offsets = np.cumsum([0, *map(len, lists)])
        yield pa.RecordBatch.from_arrays([
            part.column("row").take(pa.array(rows)), part.column("doc_id").take(pa.array(rows)), pa.array(counts, pa.int64()),
            pa.array(starts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(lists)))],
            ["row", "doc_id", "n_words", "start", "pairs"])


def _places(spark: SparkSession, wordings: list[str]) -> DataFrame:
    """``pair``, ``wording`` (its number) and ``place`` of every word pair of the wordings."""
    pairs, first = _pairs(pa.array(wordings))
    rows = [(int(pairs[at]), number, at - begin) for number, (begin, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()))
            for at in range(begin, end - 1)]
    return spark.createDataFrame(rows, "pair long, wording int, place long")


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence labels of every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of letters, digits and anything beyond ASCII; A-Z count as a-z.
    ``phrases`` and ``notices`` give labels by wording, of two words or more.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (where the first and the last of them start, from 0; null without one),
    ``base_labels`` and ``labels`` (of phrases, and of everything found; sorted and joined
    by commas) and ``score``: 1 with a phrase, else how well the best notice agrees.  A null
    or empty text has no words, no labels and score 0; repeated rows are rows of their own."""
    spark = prepare(documents.sparkSession)
    wordings = [*phrases, *notices]
    lengths = [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", wording.lower())) for wording in wordings]
    labels = F.array(*map(F.lit, [*phrases.values(), *notices.values()]))
    size = F.get(F.array(*map(F.lit, lengths)), F.col("wording"))

    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text"))
    listed = texts.mapInArrow(_all_pairs, "row long, doc_id long, n_words long, start long, pairs array<long>")
    words = listed.select("row", "doc_id", "n_words", "start", F.posexplode_outer("pairs").alias("at", "pair"))
    # The wordings are constants of this module or of the caller, never data: safe to broadcast.
    joined = words.join(F.broadcast(_places(spark, wordings)), "pair", "left")
    opening = F.col("n_words").isNotNull() & (F.coalesce("at", F.lit(0)) == 0)
    hits = stored(joined.where(F.col("wording").isNotNull() | opening).select(
        "row", "doc_id", "n_words", "wording", "place", (F.col("start") + F.col("at")).alias("word")), "licence-words")

    diagonals = hits.where("wording is not null").groupBy("row", "wording", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("word").alias("first"), (F.max("word") + 2).alias("end"),
        F.collect_set("place").alias("places"))
    is_phrase = F.col("wording") < len(phrases)
    exact = diagonals.where(is_phrase & (F.col("votes") == size - 1)).select(
        "row", F.get(labels, "wording").alias("label"), F.col("diagonal").alias("word"), F.lit(True).alias("agreed"), F.lit(1.0).alias("agreement"))

    # A single vote is chance: even a copy with changes has longer runs.
    order = Window.partitionBy("row", "wording").orderBy("diagonal")
    runs = diagonals.where(~is_phrase & (F.col("votes") > 1)).withColumn(
        "begins", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))).withColumn(
        "span", F.sum(F.col("begins").cast("int")).over(order))
    spans = runs.groupBy("row", "wording", "span").agg(
        F.flatten(F.collect_list("places")).alias("places"), (F.max("end") - F.min("first")).alias("length"))
    agreeing = F.size(F.array_union("places", F.transform("places", lambda place: place + 1)))
    longer = F.greatest(size, "length")
    near = spans.select("row", F.get(labels, "wording").alias("label"), F.lit(None).cast("long").alias("word"),
                        (longer - agreeing <= F.floor(size / WORDS_PER_CHANGE)).alias("agreed"), (agreeing / longer).alias("agreement"))

    counted = F.col("word").isNotNull()

    def joined_labels(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    found = exact.unionByName(near).groupBy("row").agg(
        F.count_if(counted).alias("n_base"), F.min("word").alias("first_word"), F.max("word").alias("last_word"),
        joined_labels(counted).alias("base_labels"), joined_labels(F.col("agreed")).alias("labels"), F.max("agreement").alias("score"))
    return hits.where("n_words is not null").groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words")) \
        .join(found, "row", "left").select(
            "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"))


def licences_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read(spark, tables_dir, "documents"))
