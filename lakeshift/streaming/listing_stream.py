"""New source files: watch storage listings for data files the manifest lacks.

Each micro-batch of listed paths is expanded into its ancestor folders and joined
to the distinct manifest table locations (an equi-join, see
:mod:`lakeshift.functions.paths`); paths the manifest already knows are removed with
an anti join, and each path keeps its longest matching location. A listed path
occurs in one batch only, so the per-batch result is final. Results are written per
batch id, so a batch replayed after a restart overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshift.functions.paths import ancestors, is_data_file, relative_to
from lakeshift.operators.inventory import folder_depths
from lakeshift.sources.tables import SCHEMAS
from lakeshift.streaming.common import file_table_stream, job_folder

COLUMNS = ("path", "table_location", "size_bytes", "modified_at")


def unknown_data_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed data files under a manifest location that no manifest row names."""
    locations = manifest.select(F.col("table_location").alias("_location")).distinct()
    known = manifest.select(F.col("file_path").alias("_known")).distinct()
    depths = folder_depths(locations, "_location")
    candidates = listing.select(
        "path", "size_bytes", "modified_at", F.explode(ancestors(F.col("path"), depths)).alias("_prefix")
    )
    matched = candidates.join(locations, candidates._prefix == locations._location)
    matched = matched.filter(is_data_file(relative_to(F.col("path"), F.col("_location"))))
    matched = matched.join(known, matched.path == known._known, "left_anti")
    return matched.groupBy("path", "size_bytes", "modified_at").agg(
        F.max_by("_location", F.length("_location")).alias("table_location")
    ).select(*COLUMNS)


def start_new_files_stream(spark: SparkSession, source_folder: str, file_glob: str, manifest: DataFrame,
                           folder: str, available_now: bool = True) -> StreamingQuery:
    stream = file_table_stream(spark, source_folder, file_glob, SCHEMAS["storage_listing"])

    def write(batch: DataFrame, batch_id: int) -> None:
        unknown_data_files(batch, manifest).write.mode("overwrite").parquet(f"{folder}/found/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def new_source_files_stream_query(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    from lakeshift.sources.tables import read_table

    folder = job_folder(spark, "new-files-stream", folder)
    manifest = read_table(spark, root, "file_manifest")
    start_new_files_stream(spark, root, "storage_listing.parquet", manifest, folder).awaitTermination()
    return spark.read.schema(
        "path string, table_location string, size_bytes bigint, modified_at timestamp, batch bigint"
    ).parquet(f"{folder}/found").select(*COLUMNS)


NEW_SOURCE_FILES_STREAM_SQL = r"""
WITH loc AS (SELECT DISTINCT table_location FROM file_manifest),
m AS (
  SELECT l.path, loc.table_location, l.size_bytes, l.modified_at
  FROM storage_listing l JOIN loc ON starts_with(l.path, loc.table_location || '/')
  WHERE regexp_full_match(substr(l.path, length(loc.table_location) + 2), '^(([^/_.][^/]*)?/)*[^/_.][^/]*\.parquet$')
    AND l.path NOT IN (SELECT file_path FROM file_manifest)
)
SELECT path, arg_max(table_location, length(table_location)) AS table_location, size_bytes, modified_at
FROM m GROUP BY path, size_bytes, modified_at
"""
