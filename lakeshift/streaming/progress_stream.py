"""Live progress: hourly counts of recorded outcomes per database.

Windows are tumbling hours of ``recorded_at``. Exact repeats are dropped with
streaming deduplication on a SHA-256 fingerprint of the whole row, so the state keeps
32 bytes per distinct row instead of the row (error texts can be kilobytes). No
watermark is set because no row may be dropped for lateness; the price is that the
deduplication state grows with the number of distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.rows import row_digest
from lakeshift.functions.status import is_copied, is_skipped
from lakeshift.sources.tables import OUTCOME_SCHEMA
from lakeshift.streaming.common import file_table_stream, job_folder

COLUMNS = ("window_start", "db_name", "n_rows", "n_copied", "n_failed")


def hourly_counts(stream: DataFrame) -> DataFrame:
    unique = stream.withColumn("_fp", row_digest(OUTCOME_SCHEMA)).dropDuplicates(["_fp"])
    return unique.groupBy(F.window("recorded_at", "1 hour").alias("w"), F.lower("db_name").alias("db_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_copied()).alias("n_copied"),
        F.count_if(~is_copied() & ~is_skipped()).alias("n_failed"),
    ).select(F.col("w.start").alias("window_start"), "db_name", "n_rows", "n_copied", "n_failed")


def start_progress_stream(spark: SparkSession, source_folder: str, file_glob: str, folder: str,
                          available_now: bool = True) -> StreamingQuery:
    stream = file_table_stream(spark, source_folder, file_glob, OUTCOME_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/counts")

    writer = (
        hourly_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def progress_stream_counts_query(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = job_folder(spark, "progress-stream", folder)
    start_progress_stream(spark, root, "clone_outcomes.parquet", folder).awaitTermination()
    return spark.read.parquet(f"{folder}/counts").select(*COLUMNS)


PROGRESS_STREAM_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, recorded_at) AS window_start, lower(db_name) AS db_name,
  count(*) AS n_rows,
  count(*) FILTER (WHERE error_reason IS NULL AND source_location <> '' AND source_count IS NOT NULL
                   AND target_count IS NOT NULL AND source_count = target_count) AS n_copied,
  count(*) FILTER (WHERE NOT (error_reason IS NULL AND source_location <> '' AND source_count IS NOT NULL
                   AND target_count IS NOT NULL AND source_count = target_count)
                   AND NOT (error_reason IS NULL AND source_location = '')) AS n_failed
FROM (SELECT DISTINCT * FROM clone_outcomes) GROUP BY 1, 2
"""
