"""Importance resampling: draw the documents that read most like a target text.

Two generative models, one of target text and one of the raw corpus, hold the frequencies
of hashed character n-grams and of hashed pairs of neighbouring words. A document's log
weight is the mean log ratio of the two models over its n-grams, plus that over its pairs,
so texts of every length are judged alike. Adding Gumbel noise to the log weights and
taking the k largest draws k documents without replacement, in proportion to weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.hashing import mix, text_bytes, word_hashes
from lakeshift.llm.tables import read_corpus, saved

# Buckets of n-grams; as many again are for pairs of words.
BUCKETS = 1 << 16
CHARACTERS = 4
# Occurrences added to each bucket of both models, so that rare ones say little.
SMOOTHING = 5.0
# The mean log ratio counts as that of so many independent observations.
EFFECTIVE = 200
# Texts that fall short of the raw model by less than this are still wanted.
TOLERANCE = 0.3
# Text that is hashed at once, with some ten bytes of memory for each of its bytes.
PART_BYTES = 1 << 19
SPACE = re.compile(rb"[ \t\n\x0b\f\r]")


def parts(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts in parts of about PART_BYTES, with the row number of each. Longer texts are
    cut at spaces; nothing is counted across such a cut."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        long = np.flatnonzero(sizes[a:b] > PART_BYTES) + a
        for row in long.tolist():
            raw, at = texts[row].cast(pa.large_binary()).as_py(), 0
            while at < len(raw):
                space = SPACE.search(raw, at + PART_BYTES)
                end = space.end() if space else len(raw)
                yield pa.array([raw[at:end]], pa.large_binary()), np.array([row])
                at = end
        rows = np.setdiff1d(np.arange(a, b), long)
        if len(rows):
            yield texts.take(pa.array(rows)) if len(long) else texts.slice(a, b - a), rows


def hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all n-grams (CHARACTERS bytes within one text), then those of all pairs
    of neighbouring words; each with the index of its text."""
    raw, offsets = text_bytes(texts)
    inside = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    n = max(len(raw) - CHARACTERS + 1, 0)
    value = np.zeros(n, np.uint32)
    for k in range(CHARACTERS if n else 0):
        value = value << np.uint32(8) | raw[k: k + n]
    whole = inside[:n] == inside[len(inside) - n:]
    yield ((value * np.uint32(2654435769)) >> np.uint32(16)).astype(np.uint16)[whole], inside[:n][whole]

    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    together = owner[1:] == owner[:-1]
    # Of equal words nothing is left, so all repetitions share one bucket.
    yield (mix(words[1:] ^ words[:-1]) >> np.uint64(48)).astype(np.uint16)[together], owner[1:][together]


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log of target over raw frequency for each bucket, from all of ``docs``: one row for
    n-grams and one for pairs of words.

    ``targets`` has the doc_ids of the target documents, few enough to send to every task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, BUCKETS), np.int64)
        for batch in batches:
            chosen = batch.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
            for texts, rows in parts(batch.column("text")):
                for kind, (bucket, owner) in enumerate(hashed(texts)):
                    sums[0, kind] += np.bincount(bucket[chosen[rows][owner]], minlength=BUCKETS)
                    sums[1, kind] += np.bincount(bucket, minlength=BUCKETS)
        target, raw = sums.reshape(2, -1)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(target[seen]), pa.array(raw[seen])], ["bucket", "target", "raw"])

    targets = F.broadcast(targets.select("doc_id").distinct().withColumn("chosen", F.lit(True)))
    flagged = docs.select("doc_id", "text").join(targets, "doc_id", "left").select("text", F.coalesce("chosen", F.lit(False)).alias("chosen"))
    found = (flagged.mapInArrow(count, "bucket long, target long, raw long")
             .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).toArrow())  # twice BUCKETS rows at most
    target, raw = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    target[found.column("bucket").to_numpy()], raw[found.column("bucket").to_numpy()] = found.column("target").to_numpy(), found.column("raw").to_numpy()
    target, raw = target.reshape(2, -1), raw.reshape(2, -1)
    expected = raw * (target.sum(axis=1) / np.maximum(raw.sum(axis=1), 1))[:, None]
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def log_weight(ratios: np.ndarray):
    """A column function: the log weight of a text (0 if empty or null)."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        total, number = np.zeros((2, 2, len(texts)))
        for some, rows in parts(texts):
            for kind, (bucket, owner) in enumerate(hashed(some)):
                total[kind, rows] += np.bincount(owner, ratios[kind][bucket], minlength=len(rows))
                number[kind, rows] += np.bincount(owner, minlength=len(rows))
        return pa.array(EFFECTIVE * (total / np.maximum(number, 1)).sum(axis=0))

    return weigh


def gumbel(*columns: str):
    """Gumbel noise that depends on the columns' values alone, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *columns), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value, found by counting in ever narrower bins; None if
    ``k`` is less than one. With fewer than ``k`` rows it is the smallest value."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    k = min(k, n)
    if k < 1:
        return None
    bins = 1000
    while True:
        width = (high - low) / bins
        inside = rows.where(F.col(column).between(low, high))
        if width <= abs(high) * 1e-15:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = inside.groupBy(place.alias("bin")).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, count, least, most in sorted(found, reverse=True):
            if k <= count:
                break
            k -= count
        if k == count or least == most:
            return least
        low, high = least, most


def resampled(docs: DataFrame, targets: DataFrame, size: int | None = None) -> DataFrame:
    """The drawn documents: all columns of ``docs``, and ``log_weight`` (replaced if there).

    ``size``: how many to draw; by default as many as the target model finds about as
    likely as the raw one does, or likelier (see TOLERANCE). Rows equal in doc_id and text
    share one fate, so ties at the edge may add a few. Null and empty texts weigh nothing
    and stand at the middle of the scale. An empty table gives an empty result.
    """
    weigh = log_weight(log_ratios(docs, targets))
    plain = docs.drop("log_weight")
    weighed = plain.select("*", weigh(F.col("text")).alias("log_weight"))
    key = F.col("log_weight") + gumbel("doc_id", "text")
    keys = saved(weighed.select("log_weight", key.alias("key")), "sampling-keys")
    if size is None:
        size = keys.where(F.col("log_weight") > -TOLERANCE * EFFECTIVE).count()
    edge = kth_largest(keys, "key", size)
    return weighed.where(F.lit(False) if edge is None else key >= edge)


def labelled_targets(labels: DataFrame, most: int = 50_000) -> DataFrame:
    """The doc_ids of at most ``most`` documents labelled as good text, chosen by hash."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def resampled_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resampling towards good text keeps, with their log weights."""
    docs = read_corpus(spark, folder, "documents")
    drawn = resampled(docs, labelled_targets(read_corpus(spark, folder, "labels")))
    return drawn.select("doc_id", "log_weight", F.lit(True).alias("kept"))
