"""License notices in documents, found by an exact similarity join of word sets.

Texts are cut into overlapping blocks of words. A block matches a template if it holds
enough of the template's distinct words, in any order. All words that occur in templates
get one global order, the rarest of the corpus first. A block that reaches the threshold
must share one of a template's first words (prefix filter), hold enough words that any
template knows (length filter), and have enough of them left after the first shared one
(positional filter); only then are the two sets compared. Phrases are templates that must
be there whole and in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import read_corpus, saved
from lakeshift.llm.words import word_lists

# Phrases whose places are counted, and the license that each names.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Sentences by which common notices can be told.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("cc-by", "licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial International License"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike International License"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("unlicense", "free and unencumbered software released into the public domain"),
]
# The share of a template's distinct words that a block must hold.
THRESHOLD = 0.9
# Words are runs of all but these: ASCII characters other than digits and small letters.
LETTERS = rb"^\x00-\x2F\x3A-\x60\x7B-\x7F"


def template_words(text: str) -> list[bytes]:
    return [w for words in word_lists(text.encode().lower(), LETTERS) for w in words]


def word_numbers(raw: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word of a text, -1 for words that no template has."""
    parts = [np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words)) for words in word_lists(raw.lower(), LETTERS)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def rarest_first(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """Number the ``words`` by how often they occur in all documents, the rarest first."""
    listed = sorted(words)
    numbers = {w: i for i, w in enumerate(listed)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(listed) + 1, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                total += np.bincount(word_numbers(text.as_py() or b"", numbers) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(listed))), pa.array(total[1:])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()  # one row per template word
    often = {listed[r["word"]]: r["n"] for r in found}
    return {w: i for i, w in enumerate(sorted(listed, key=lambda w: (often.get(w, 0), w)))}


def template_prefixes(templates: list[tuple[str, str]], phrases: list[tuple[str, str]], numbers: dict[bytes, int], threshold: float) -> list[tuple]:
    """For each first word of each template: ``word``, its ``place``, the template's
    ``label``, ``members``, how many of them are ``needed``, and its ``phrase`` if it is one."""
    rows = []
    for label, text, whole in [(*t, False) for t in templates] + [(*p, True) for p in phrases]:
        order = [numbers[w] for w in template_words(text)]
        members = sorted(set(order))
        needed = len(members) if whole else int(np.ceil(threshold * len(members) - 1e-9))
        rows += [(members[i], i, label, members, needed, order if whole else None) for i in range(len(members) - needed + 1)]
    return rows


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: list[tuple[str, str]] = PHRASES,
                    threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The documents (``row``, ``doc_id``, ``n_words``) and their matches (``row``, ``label``,
    ``start``, ``containment``, ``places``).

    ``row`` numbers the rows of ``docs``, so null and repeated doc_ids do no harm. ``start``
    is the first word of the matching block; ``places`` are the words at which a phrase
    begins (null for templates). Null and empty texts have no words and no matches. Long
    texts are read piece by piece; what is kept of them is four bytes a word.
    """
    texts = [text for _, text in templates + phrases]
    numbers = rarest_first(docs, {w for text in texts for w in template_words(text)})
    rows = template_prefixes(templates, phrases, numbers, threshold)
    # Blocks overlap by half, so that whatever is no longer than a template lies whole in one.
    half = max(len(template_words(text)) for text in texts)
    leads = np.zeros(len(numbers) + 1, bool)  # the last one is for words of no template
    leads[[r[0] for r in rows]] = True

    @F.arrow_udf("struct<n_words: long, blocks: array<struct<start: long, words: array<int>>>>")
    def cut(column: pa.Array) -> pa.Array:
        sizes, blocks = [], []
        for text in column.cast(pa.large_binary()):
            found = word_numbers(text.as_py() or b"", numbers)
            at = np.flatnonzero(leads[found]) // half
            sizes.append(len(found))
            blocks.append([{"start": b * half, "words": found[b * half: (b + 2) * half]} for b in np.unique([at, at - 1]).tolist() if b >= 0])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.list_(pa.int32()))]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(blocks, kind)], ["n_words", "blocks"])

    scanned = docs.select("doc_id", cut("text").alias("t"), F.monotonically_increasing_id().alias("row"))
    scanned = saved(scanned.select("row", "doc_id", "t.n_words", "t.blocks"), "license-blocks")
    schema = "word int, place int, label string, members array<int>, needed int, phrase array<int>"
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(rows, schema))  # a few rows per template

    blocks = scanned.select("row", F.explode("blocks").alias("b")).select("row", "b.start", "b.words")
    blocks = blocks.withColumn("set", F.array_sort(F.array_distinct(F.filter("words", lambda w: w >= 0))))
    met = blocks.select("*", F.posexplode("set").alias("at", "word")).join(prefixes, "word")
    left = F.least(F.size("set") - F.col("at"), F.size("members") - F.col("place"))
    met = met.where((F.size("set") >= F.col("needed")) & (left >= F.col("needed")))
    common = F.size(F.array_intersect("set", "members"))
    begins = F.filter(F.sequence(F.lit(0), F.lit(half - 1)), lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("phrase").isNotNull(), F.transform(begins, lambda i: i + F.col("start")))
    matches = met.where(common >= F.col("needed")).select("row", "label", "start", (common / F.size("members")).alias("containment"), places.alias("places"))
    # A template is met once for every first word that a block shares with it.
    return scanned.select("row", "doc_id", "n_words"), matches.where("places is null or size(places) > 0").distinct()


def license_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of the license phrases and the licenses it names."""
    docs, matches = license_matches(read_corpus(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    phrase = F.col("places").isNotNull()
    found = matches.groupBy("row").agg(
        F.sum(F.when(phrase, F.size("places")).otherwise(0)).alias("n_base"), F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined("label").alias("labels"), F.max("containment").alias("score"))
    rows = docs.join(found, "row", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
