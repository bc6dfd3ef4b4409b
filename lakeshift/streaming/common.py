"""Shared pieces of the streaming jobs: file-table streams and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshift.sources.filesystem import FileSystem, run_folder


def file_table_stream(spark: SparkSession, folder: str, file_glob: str, schema: T.StructType,
                      max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``file_glob``.

    If ``file_glob`` names a folder in there, that is one table of many files, and all of
    them are streamed. New files are picked up as they arrive. A trigger takes files of
    about ``max_bytes_per_trigger``, so many small ones share a micro-batch.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    table = f"{folder.rstrip('/')}/{file_glob}"
    if FileSystem(spark).is_folder(table):
        return stream.parquet(table)
    return stream.option("pathGlobFilter", file_glob).parquet(folder)


def job_folder(spark: SparkSession, purpose: str, folder: str | None) -> str:
    """The job's folder (checkpoint and outputs): the given one, or a new shared one."""
    return folder if folder is not None else run_folder(spark, purpose)
