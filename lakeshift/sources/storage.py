"""Storage listings and plan-time file manifests, read by Spark itself.

``list_files`` lists a folder tree with Spark's binary-file source while selecting
only path, size and modification time, so no file content is read. The listing is
distributed once a folder holds many sub-folders. ``capture_manifest`` records the
data files of tables at planning time from the ``_metadata`` column of a scan that
reads no data columns, so a later copy can pin exactly that snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.sources.filesystem import FileSystem
from lakeshift.sources.tables import SCHEMAS


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: path, size_bytes, modified_at, listed_at."""
    listed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if not FileSystem(spark).exists(root):
        return spark.createDataFrame([], SCHEMAS["storage_listing"])
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"), F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files.withColumn("listed_at", F.lit(listed_at).cast("timestamp"))


def capture_manifest(spark: SparkSession, table_id: int, location: str, fmt: str = "parquet") -> DataFrame:
    """Data files of one table as manifest rows (path, size, records, partition path)."""
    manifest_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    meta = spark.read.format(fmt).load(location).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    per_file = meta.groupBy("file_path", "size_bytes", "modified_at").agg(F.count(F.lit(1)).alias("num_records"))
    root = FileSystem(spark).uri(location).rstrip("/")
    relative = F.substring(F.col("file_path"), len(root) + 2, 1 << 20)
    folder = F.regexp_extract(relative, r"^(.*)/[^/]*$", 1)
    return per_file.select(
        "file_path", F.lit(table_id).cast("bigint").alias("table_id"), F.lit(location).alias("table_location"),
        F.when(folder != "", folder).alias("partition_path"), "size_bytes", "num_records", "modified_at",
        F.lit(manifest_at).cast("timestamp").alias("manifest_at"),
    )


def guarded_scan(spark: SparkSession, path: str, fmt: str, schema, missing_ok: bool) -> DataFrame:
    """Read ``path`` with ``schema``; a missing path is empty when ``missing_ok``, else an error."""
    if not FileSystem(spark).exists(path):
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"table location does not exist: {path}")
    return spark.read.format(fmt).schema(schema).load(path)
