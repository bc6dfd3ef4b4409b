"""Live ledger state: outcome rows stream in, ledgers always hold the latest state.

The stream keeps one aggregate per table in Spark's state store: the greatest
(run_time, recorded_at, ...) struct, so a row arriving late never replaces a row of a
later run and arrival order does not matter. Each micro-batch rewrites the state
snapshot and both ledgers (partitioned by database) from the complete state. The
state store and the checkpoint make a restart resume exactly where it stopped, and a
replayed batch rewrites the same snapshot, so no row is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.status import outcome_status
from lakeshift.sources.ledger_store import by_partition
from lakeshift.sources.tables import OUTCOME_SCHEMA
from lakeshift.streaming.common import file_table_stream, job_folder

COLUMNS = tuple(OUTCOME_SCHEMA.fieldNames())
STATE_COLUMNS = ("table_name", "db_name", "status", "run_date", "run_time", "source_count", "target_count", "error_reason")


def latest_state(stream: DataFrame) -> DataFrame:
    rest = [c for c in COLUMNS if c not in ("run_time", "recorded_at")]
    return stream.groupBy(F.lower("table_name").alias("table_key")).agg(
        F.max(F.struct("run_time", "recorded_at", *rest)).alias("r")
    )


def _write_snapshot(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("table_key", *[F.col(f"r.{c}").alias(c) for c in COLUMNS]).withColumn(
            "status", outcome_status()
        )
        rows.persist()
        rows.select(
            F.col("table_key").alias("table_name"), F.lower("db_name").alias("db_name"), "status",
            "run_date", "run_time", "source_count", "target_count", "error_reason",
        ).write.mode("overwrite").parquet(f"{folder}/state")
        for status, name in (("copied", "success"), ("failed", "failure")):
            (by_partition(rows.filter(F.col("status") == status).select(*COLUMNS))
             .write.mode("overwrite").partitionBy("db_name").parquet(f"{folder}/ledgers/{name}"))
        rows.unpersist()
    return write


def start_outcome_ledger_stream(spark: SparkSession, source_folder: str, file_glob: str,
                                folder: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; outputs and checkpoint live under ``folder``."""
    stream = file_table_stream(spark, source_folder, file_glob, OUTCOME_SCHEMA)
    writer = (
        latest_state(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(_write_snapshot(folder))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/state").select(*STATE_COLUMNS)


def outcome_stream_ledger_query(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folder = job_folder(spark, "outcome-ledger-stream", folder)
    start_outcome_ledger_stream(spark, root, "clone_outcomes.parquet", folder).awaitTermination()
    return read_state(spark, folder)
