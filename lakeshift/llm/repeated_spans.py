"""Remove long byte strings that occur more than once anywhere in the corpus.

Every window of LENGTH bytes is dealt to a shard by the smallest hash of the GRAM-byte
strings inside it, so equal windows always meet, and runs of windows with the same
smallest hash travel as one segment of text. Segments whose hash occurs only once hold
nothing repeated and stay behind. The others are collapsed to distinct segments with
their number of copies; each shard puts all suffixes of its segments in order by
external induced sorting, where equal windows become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.hashing import BASE, INVERSE, VALUES, chunks, mix, powers, text_bytes
from lakeshift.llm.suffix_order import IN_SLICE, suffix_array
from lakeshift.llm.tables import read_corpus, saved

LENGTH = 200
GRAM = 16
SHARD_BYTES = 8 << 20


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(VALUES[raw] * powers(BASE, len(raw)), out=sums[1:])
    return sums


def window_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the LENGTH bytes from every place on, computed slice by slice."""
    hashes = np.empty(max(len(raw) - LENGTH + 1, 0), np.uint64)
    for a in range(0, len(hashes), IN_SLICE):
        sums = prefix_sums(raw[a: a + IN_SLICE + LENGTH - 1])
        np.multiply(sums[LENGTH:] - sums[:-LENGTH], powers(INVERSE, len(sums) - LENGTH), out=hashes[a: a + IN_SLICE])
    return hashes


def sliding(values: np.ndarray, span: int, extreme) -> np.ndarray:
    """np.minimum or np.maximum over every ``span`` neighbouring values."""
    width = 1
    while 2 * width <= span:
        values = extreme(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return extreme(values[: len(values) - rest], values[rest:]) if rest else values


def segments(texts: pa.Array) -> dict[str, np.ndarray]:
    """Runs of windows with one smallest hash: ``text`` (index), ``start`` (in the text),
    ``windows`` (how many), ``twice`` (whether the run may repeat itself), ``least`` (that
    hash) and ``digest`` (hash of the segment)."""
    raw, offsets = text_bytes(texts)
    empty = {c: np.zeros(0, np.int64) for c in ("text", "start", "windows", "twice", "least", "digest")} | {"twice": np.zeros(0, bool)}
    if len(raw) < LENGTH:
        return empty
    sums, back = prefix_sums(raw), powers(INVERSE, len(raw) + 1)
    span = LENGTH - GRAM + 1
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * back[: len(raw) - GRAM + 1])
    least = sliding(grams, span, np.minimum)
    # Strings that are the smallest of a window. Where one follows its equal, the text may
    # repeat inside a single run.
    edge = np.zeros(span - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), span, np.maximum) == grams)
    again = np.concatenate([[0, 0], np.cumsum(grams[chosen[1:]] == grams[chosen[:-1]])])
    # Only windows inside one text count; a run ends where the hash or the text changes.
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    if not len(owner):
        return empty
    at = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    least = least[at]
    begins = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]))
    windows = np.diff(np.append(begins, len(least)))
    start = at[begins]
    low, high = np.searchsorted(chosen, start), np.searchsorted(chosen, start + windows + span - 1)
    twice = again[high] > again[np.minimum(low + 1, len(chosen))]
    digest = mix((sums[start + windows + LENGTH - 1] - sums[start]) * back[start] + windows.astype(np.uint64))
    return {"text": owner[begins], "start": start - offsets[owner[begins]], "windows": windows, "twice": twice,
            "least": least[begins].view(np.int64), "digest": digest.view(np.int64)}


def repeated_windows(parts: list[bytes], copies: list[int]) -> list[list[int]]:
    """For each segment, the windows that occur elsewhere, as [from, to, from, to, ...]."""
    sizes = np.array([len(p) for p in parts])
    joined = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.zeros(len(joined) + 1, np.uint16)
    np.add(joined, 2, out=text[:-1], dtype=np.uint16)
    text[begins[1:] - 1] = 1
    order = suffix_array(text, LENGTH)[1:]
    # Only windows inside one segment count.
    whole = np.zeros(len(text), bool)
    for begin, size in zip(begins.tolist(), sizes.tolist()):
        whole[begin: begin + size - LENGTH + 1] = True
    del text
    hashes = window_hashes(joined)
    repeated = np.zeros(len(joined) + 1, bool)
    last = order[:0]
    for a in range(0, len(order), IN_SLICE):
        part = order[a: a + IN_SLICE]
        part = np.concatenate([last, part[whole[part]]])
        value = hashes[part]
        same = value[1:] == value[:-1]
        repeated[part[1:][same]] = True
        repeated[part[:-1][same]] = True
        last = part[-1:]
    del order, hashes, whole
    for k in np.flatnonzero(np.array(copies) > 1).tolist():
        repeated[begins[k]: begins[k] + sizes[k] - LENGTH + 1] = True
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    part = np.searchsorted(begins, edges, side="right") - 1
    # A run of repeated windows never touches the next segment: the last windows of each have no room.
    cuts = np.searchsorted(part, np.arange(len(parts) + 1))
    local = edges - begins[part]
    return [local[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``text_hash`` and ``spans`` ([from, to) byte pairs, unsorted) of every text with
    windows that occur elsewhere, the same text included. Null texts have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = segments(part.column("text"))
                owner = part.column("text_hash").take(pa.array(found.pop("text")))
                yield pa.RecordBatch.from_arrays([owner, *[pa.array(v) for v in found.values()]], ["text_hash", *found])

    keyed = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    runs = keyed.select("text_hash", "text").mapInArrow(cut, "text_hash long, start long, windows long, twice boolean, least long, digest long")
    same_hash = Window.partitionBy("least").orderBy("digest")
    meets = F.col("twice") | F.lag("least").over(same_hash).isNotNull() | F.lead("least").over(same_hash).isNotNull()
    runs = saved(runs.withColumn("meets", meets).where("meets").drop("meets"), "shared-segments")

    place = F.struct("text_hash", "start", "windows")
    distinct = runs.groupBy("least", "digest").agg(F.min(place).alias("place"), F.count("*").alias("copies"))
    wanted = distinct.groupBy("place.text_hash").agg(F.collect_list(F.struct("least", "digest", "copies", "place.start", "place.windows")).alias("wanted"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for text_hash, text, asked in zip(batch.column("text_hash").to_pylist(), batch.column("text"), batch.column("wanted")):
                if text_hash in seen:
                    continue
                seen.add(text_hash)
                raw, rows = text.as_py().encode(), asked.as_py()
                yield pa.RecordBatch.from_pylist(
                    [{"least": r["least"], "digest": r["digest"], "copies": r["copies"], "bytes": raw[r["start"]: r["start"] + r["windows"] + LENGTH - 1]} for r in rows],
                    pa.schema([("least", pa.int64()), ("digest", pa.int64()), ("copies", pa.int64()), ("bytes", pa.binary())]))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None

        def sorted_shard():
            found = repeated_windows([r[3] for r in rows], [r[2] for r in rows])
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                               pa.array(found, pa.list_(pa.int64()))], ["least", "digest", "edges"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("least", "digest", "copies", "bytes"))):
                if rows and row[:2] == last:
                    continue  # the same segment, cut from another copy of its text
                if size >= SHARD_BYTES and row[0] != last[0]:
                    yield sorted_shard()
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[3]), row[:2]
        if rows:
            yield sorted_shard()

    parts = keyed.join(wanted, "text_hash").select("text_hash", "text", "wanted").mapInArrow(take, "least long, digest long, copies long, bytes binary")
    parts = parts.repartition("least").sortWithinPartitions("least", "digest")
    repeated = parts.mapInArrow(order, "least long, digest long, edges array<long>").where(F.size("edges") > 0)
    places = runs.select("text_hash", "start", "least", "digest").distinct().join(repeated, ["least", "digest"])
    shifted = F.transform("edges", lambda e, i: F.col("start") + e + F.when(i % 2 == 1, LENGTH - 1).otherwise(0))
    return places.groupBy("text_hash").agg(F.flatten(F.collect_list(shifted)).alias("spans"))


def merged(spans: list[int] | None) -> list[tuple[int, int]]:
    """Sorted, disjoint and non-adjacent spans that cover the same bytes."""
    out: list[list[int]] = []
    for a, b in sorted(zip((spans or [])[::2], (spans or [])[1::2])):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of every document.

    A null text counts as empty. What is kept may be cut inside a character, so it is
    binary. Copies of a text lose everything repeated, the first copy included.
    """
    schema = "doc_id long, n_bytes long, spans array<struct<from:long,to:long>>, kept binary"
    span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                sizes, gone, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    raw, cuts = (text or "").encode(), merged(spans)
                    edges = [0, *[e for cut in cuts for e in cut], len(raw)]
                    sizes.append(len(raw))
                    gone.append([{"from": a, "to": b} for a, b in cuts])
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, span), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "spans", "kept"])

    spans = saved(repeated_spans(docs), "repeated-spans")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return rows.join(spans, "text_hash", "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)


def repeated_spans_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size and number of its removed spans and a digest of the rest."""
    rows = without_repeats(read_corpus(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
