"""How the filters of a cleaning chain depend on each other and on their order.

One pass over a text's bytes measures everything the filters need. It is a transducer:
a table gives, for each byte and whether the byte before it was part of a word, what
begins, ends or is counted there. Words go into a hash table that compares the bytes of
words with equal hashes, so distinct words are counted exactly. From the filters that
each document fails, every order of the chain can then be worked out by counting.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import read_corpus, saved

# When a document fails each filter.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_points",
    "D": "n_symbols > 0",
    "E": "repeats_earlier",
}
SYMBOLS = b"#$%&*|"
SLICE = 1 << 20

BEGIN, END, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8, 16
IN_WORD = np.ones(256, np.uint8)
IN_WORD[[32, 9, 10, 11, 12, 13]] = 0


def _transitions() -> np.ndarray:
    """What happens at each byte, by whether the one before it was in a word."""
    table = np.zeros((2, 256), np.uint8)
    table[0, IN_WORD == 1] |= BEGIN
    table[1, IN_WORD == 0] |= END
    table[:, ord("A"):ord("Z") + 1] |= CAPITAL
    table[:, list(SYMBOLS)] |= SYMBOL
    table[:] |= np.where(np.arange(256) >> 6 != 0b10, POINT, 0).astype(np.uint8)  # all but continuation bytes
    return table.ravel()


TRANSITIONS = _transitions()


def measures_of(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals A-Z, code points and symbols of a UTF-8 text."""
    totals, seen, inside, begun = np.zeros(32, np.int64), set(), 0, []
    for at in range(0, len(text), SLICE):
        part = np.frombuffer(text, np.uint8, min(SLICE, len(text) - at), at)
        state = np.empty(len(part), np.intp)
        state[0], state[1:] = inside, IN_WORD[part[:-1]]
        marks = TRANSITIONS[(state << 8) + part]
        inside = int(IN_WORD[part[-1]])
        totals += np.bincount(marks, minlength=32)
        begins = begun + (np.flatnonzero(marks & BEGIN) + at).tolist()
        ends = (np.flatnonzero(marks & END) + at).tolist()
        seen.update([text[a:b] for a, b in zip(begins, ends)])
        begun = begins[len(ends):]  # a word that goes on in the next slice
    seen.update(text[a:] for a in begun)
    count = lambda mark: int(totals[(np.arange(32) & mark) > 0].sum())
    return count(BEGIN), len(seen), count(CAPITAL), count(POINT), count(SYMBOL)


MEASURES = "struct<n_words: long, n_distinct: long, n_capitals: long, n_points: long, n_symbols: long, digest: binary>"


def measures(texts: pa.Array) -> pa.Array:
    """The measures of each text, and a 128-bit digest that stands for it; null counts as empty."""
    names = ["n_words", "n_distinct", "n_capitals", "n_points", "n_symbols"]
    columns: list[list] = [[] for _ in names]
    digests = []
    for text in texts.cast(pa.large_binary()):
        raw = text.as_py() or b""
        for column, value in zip(columns, measures_of(raw)):
            column.append(value)
        digests.append(hashlib.blake2b(raw, digest_size=16).digest())
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] + [pa.array(digests, pa.binary())], [*names, "digest"])


def failed_filters(docs: DataFrame, part: Column, filters: dict[str, str] = FILTERS) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``: the letters of all filters that a document fails.

    A text repeats an earlier one if the same text has a smaller doc_id. Null doc_ids come
    after all others, so of equal texts without doc_ids none is earlier. Rows equal in
    doc_id and text share one result. Null texts count as empty.
    """
    measured = F.arrow_udf(measures, MEASURES)("text").alias("m")
    rows = saved(docs.select("doc_id", part.alias("part"), measured).select("doc_id", "part", "m.*"), "document-measures")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined on both columns, so that many copies of one text are spread over all tasks.
    joined = rows.alias("r").join(firsts.alias("f"), F.expr("r.digest = f.digest and r.doc_id <=> f.doc_id"), "left")
    joined = joined.select("r.*", F.col("f.digest").isNull().alias("repeats_earlier"))
    return joined.select("doc_id", "part", F.concat_ws("", *[F.when(F.expr(test), letter) for letter, test in filters.items()]).alias("failed"))


def order_effects(failures: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of each order, per ``part``.

    ``failures``: ``part``, ``failed``, and whether the document is ``good`` or ``toxic``.
    Only the number of documents per combination of failed filters matters, so a part needs
    no more than one short list, whatever its size. An empty table gives an empty result.
    """
    flag = lambda c: F.sum(F.when(F.col(c), 1).otherwise(0))
    groups = failures.groupBy("part", "failed").agg(F.count("*").alias("n"), flag("good").alias("good"), flag("toxic").alias("toxic"))
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("groups"))
    orders = ["".join(p) for p in permutations(letters)]
    rows = parts.select("*", F.explode(F.lit(orders)).alias("filter_order"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))

    own, before = F.substring("filter_order", F.col("step"), F.lit(1)), F.left("filter_order", F.col("step") - 1)
    fails = lambda g: g["failed"].contains(own)
    gone = lambda g: F.call_function("translate", g["failed"], before, F.lit("")) != g["failed"]
    total = lambda value, test: F.aggregate(F.filter("groups", test), F.lit(0).cast("long"), lambda s, g: s + value(g))
    removed = lambda g: fails(g) & ~gone(g)
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = lambda g: (g["n"] * len(orders) / F.length(g["failed"])).cast("long")
    return rows.select(
        "part", "filter_order", F.col("step").cast("int").alias("step"),
        total(lambda g: g["n"], lambda g: ~gone(g) & ~fails(g)).alias("kept"), total(lambda g: g["n"], removed).alias("removed"),
        total(lambda g: g["n"], lambda g: fails(g) & gone(g)).alias("redundant"), total(lambda g: g["n"], lambda g: g["failed"] == own).alias("unique_fails"),
        total(lambda g: g["good"], removed).alias("good_lost"), total(lambda g: g["toxic"], removed).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def filter_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, every order of the five filters and what each step removes."""
    failures = failed_filters(read_corpus(spark, folder, "documents"), F.coalesce("lang", F.lit("")))
    labels = read_corpus(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic_label"))
    labelled = failures.join(labels, "doc_id", "left")
    labelled = labelled.select("part", "failed", (F.col("quality") == 1).alias("good"), (F.col("toxic_label") == 1).alias("toxic"))
    return order_effects(labelled, "".join(FILTERS))
