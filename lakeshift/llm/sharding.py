"""Contiguous shards of nearly equal byte size.

Documents are put in one global order and written once. Each partition of that order
reports its total size; prefix sums over those totals tell every partition where it
starts, and a running sum inside the partition places each document. Cutting the total
at equal targets gives contiguous shards whose sizes differ by about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.tables import packed, read_corpus, saved

SHARDS = 8

# monotonically_increasing_id() holds the partition above this bit and the row below it.
_ROW_BITS = 33


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its terminator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def contiguous_shards(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within a shard) to ``rows``.

    ``rows`` has a ``size`` column, the columns named in ``order``, and none named
    ``at``, ``part``, ``bytes_before``, ``rows_before`` or ``cuts``. A row belongs to
    the shard that holds its middle byte. Rows equal in ``order`` keep places of their
    own, so even many repeated rows are spread over shards. With fewer rows than shards
    some shards stay empty.
    """
    keys = [F.col(c) for c in order]
    # Written once: if a lost task dealt the ranges anew, they could be cut elsewhere.
    ordered = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    part = F.shiftright("at", _ROW_BITS).alias("part")
    sizes = ordered.select("at", part, "size")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select("part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")],
                           F.sum("bytes").over(Window.partitionBy()).alias("total"))
    # One row per range partition, whose number the session's settings fix.
    starts = F.broadcast(saved(starts, "partition-starts"))

    row = F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)
    within = Window.partitionBy("part").orderBy("at")
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    firsts = (sizes.join(starts, "part")
              .select("at", (F.col("rows_before") + row).alias("position"),
                      F.least(F.floor(middle * shards / (2 * F.col("total"))), F.lit(shards - 1)).cast("int").alias("shard"))
              .groupBy("shard").agg(F.min("position").alias("first")))
    cuts = F.broadcast(firsts.agg(F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("cuts")))
    position = F.col("rows_before") + row
    own = F.element_at(F.filter("cuts", lambda c: c["first"] <= position), -1)
    return (ordered.withColumn("part", part).join(starts, "part").join(cuts)
            .withColumn("own", own)
            .withColumn("shard", F.col("own.shard")).withColumn("slot", (position - F.col("own.first")).cast("long"))
            .drop("at", "part", "bytes_before", "rows_before", "total", "cuts", "own"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs`` with ``shard`` and ``slot``, in order of doc_id (null first).

    Columns of ``docs`` that are already called ``shard`` or ``slot`` are replaced.
    """
    rows = packed(docs).select("row", F.col("row.doc_id").alias("doc_id"), text_size(F.col("row.text")).alias("size"),
                               F.xxhash64("row.text").alias("tie"))
    placed = contiguous_shards(rows, ["doc_id", "tie"], shards)
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the corpus goes, with its size and checksum.

    A null text counts as empty. ``grown_shard`` is null: shards by size have no place
    that stays when their number grows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_corpus(spark, folder, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return contiguous_shards(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
