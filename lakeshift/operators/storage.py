"""Storage audits: the plan-time file manifest against the current listing.

The manifest is saved when a copy is planned; the listing is taken later. Every
prefix test ("path is under location L") is an equi-join on the exploded ancestors
of each listed path (see :mod:`lakeshift.functions.paths`), so no range or cross
join is needed however many locations there are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.locations import is_under_container, location_parts, target_from_parts
from lakeshift.functions.names import strip_space
from lakeshift.functions.paths import ancestors, folders, is_data_file, relative_to
from lakeshift.operators.inventory import DEFAULT_TARGET_CONTAINER, folder_depths, listing_under, permanent_rows
from lakeshift.operators.outcomes import latest_rows
from lakeshift.sources.tables import Tables

LOG_FOLDER = "/_delta_log/"
# Requested relative standard deviation of the distinct-count sketch; the estimate
# then stays well inside 5% of the exact count.
DISTINCT_FILES_RSD = 0.01


def manifest_files(t: Tables) -> DataFrame:
    """Manifest rows counted once per file (repeated deliveries are identical rows)."""
    return t.file_manifest.distinct()


def missing_files(t: Tables) -> DataFrame:
    manifest = manifest_files(t)
    listing = t.storage_listing.select(F.col("path").alias("_path"))
    return manifest.join(listing, manifest.file_path == listing._path, "left_anti").select(
        "file_path", "table_id", "table_location", "size_bytes", "manifest_at"
    )


def source_changed_files(t: Tables) -> DataFrame:
    manifest = manifest_files(t)
    listing = t.storage_listing.select(
        F.col("path").alias("_path"), F.col("size_bytes").alias("listed_size"),
        F.col("modified_at").alias("listed_modified"),
    )
    joined = manifest.join(listing, manifest.file_path == listing._path)
    changed = (F.col("listed_size") != F.col("size_bytes")) | (F.col("listed_modified") > F.col("manifest_at"))
    return joined.filter(changed).select(
        "file_path", "table_location", F.col("size_bytes").alias("manifest_size"),
        F.col("modified_at").alias("manifest_modified"), "listed_size", "listed_modified",
    )


def data_files_under(listing: DataFrame, folders_df: DataFrame, folder_col: str) -> DataFrame:
    """Listed data files below each folder (no '_' or '.' segment after the folder)."""
    under = listing_under(listing, folders_df, folder_col)
    return under.filter(is_data_file(relative_to(F.col("path"), F.col(folder_col))))


def copied_files(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    manifest = manifest_files(t)
    per_location = manifest.groupBy("table_location").agg(F.countDistinct("file_path").alias("n_source_files"))
    located = per_location.withColumn(
        "target_location", target_from_parts(location_parts(F.col("table_location")), target_container)
    ).filter(F.col("target_location").isNotNull())
    targets = located.select(F.col("target_location").alias("_target")).distinct()
    listing = t.storage_listing.filter(F.col("path").contains(f"://{target_container}@")).select("path", "size_bytes")
    written = (
        data_files_under(listing, targets, "_target")
        .groupBy("_target")
        .agg(F.count(F.lit(1)).alias("n_target_files"), F.sum("size_bytes").alias("target_bytes"))
    )
    return located.join(written, located.target_location == written._target, "left").select(
        "table_location", "target_location", "n_source_files",
        F.coalesce(F.col("n_target_files"), F.lit(0)).alias("n_target_files"),
        F.coalesce(F.col("target_bytes"), F.lit(0)).cast("bigint").alias("target_bytes"),
    )


def manifest_listing_diff(t: Tables) -> DataFrame:
    manifest = manifest_files(t)
    listing = t.storage_listing
    listed = listing.select(
        F.col("path").alias("_path"), F.col("size_bytes").alias("_size"), F.col("modified_at").alias("_modified")
    )
    checked = manifest.join(listed, manifest.file_path == listed._path, "left")
    per_location = checked.groupBy("table_location").agg(
        F.count(F.lit(1)).alias("n_manifest"),
        F.count_if(F.col("_path").isNull()).alias("n_missing"),
        F.count_if(
            F.col("_path").isNotNull()
            & ((F.col("_size") != F.col("size_bytes")) | (F.col("_modified") != F.col("modified_at")))
        ).alias("n_changed"),
    )
    locations = per_location.select(F.col("table_location").alias("_location"))
    known = manifest.select(F.col("file_path").alias("_known"))
    new_files = (
        data_files_under(listing.select("path"), locations, "_location")
        .join(known, F.col("path") == F.col("_known"), "left_anti")
        .groupBy("_location")
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    return per_location.join(new_files, per_location.table_location == new_files._location, "left").select(
        "table_location", "n_manifest", "n_missing", "n_changed",
        F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new"),
    )


def failed_copy_leftovers(t: Tables) -> DataFrame:
    failed = latest_rows(t.clone_outcomes).filter(
        (F.col("status") == "failed") & (F.col("target_location") != "")
    ).select(F.col("table_key").alias("table_name"), "target_location")
    targets = failed.select(F.col("target_location").alias("_target")).distinct()
    usage = (
        listing_under(t.storage_listing.select("path", "size_bytes", "modified_at"), targets, "_target")
        .groupBy("_target")
        .agg(
            F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("newest"),
        )
    )
    return failed.join(usage, failed.target_location == usage._target).select(
        "table_name", "target_location", "n_files", "total_bytes", "newest"
    )


def transaction_log_tables(t: Tables) -> DataFrame:
    tables = permanent_rows(t).filter(F.col("table_location").isNotNull())
    fmt = F.lower(strip_space(F.col("table_format")))
    locations = tables.groupBy(F.col("table_location").alias("_location")).agg(
        F.max(F.col("table_format").isNull() | (fmt != "delta")).alias("format_mismatch")
    )
    # A log file of location L is a path starting with L + '/_delta_log/': the
    # ancestor just before '/_delta_log/' equals L.
    depths = folder_depths(locations, "_location")
    logs = t.storage_listing.filter(F.col("path").contains(LOG_FOLDER)).select(
        "path", "modified_at", F.explode(ancestors(F.col("path"), depths)).alias("_prefix")
    )
    logs = logs.filter(
        F.substring(F.col("path"), F.length("_prefix") + 1, len(LOG_FOLDER)) == F.lit(LOG_FOLDER)
    )
    per_location = (
        logs.join(locations, logs._prefix == locations._location)
        .groupBy("_location")
        .agg(F.count(F.lit(1)).alias("n_log_files"), F.max("modified_at").alias("latest_log"))
    )
    return per_location.join(locations, "_location").select(
        F.col("_location").alias("table_location"), "n_log_files", "latest_log", "format_mismatch"
    )


def _with_container(manifest: DataFrame) -> DataFrame:
    parts = location_parts(F.col("table_location"))
    return manifest.withColumn("p", parts).filter(F.col("p.parsed"))


def container_move_volume(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    rows = _with_container(manifest_files(t)).filter(~is_under_container(F.col("p"), target_container))
    return rows.groupBy(F.col("p.container").alias("container")).agg(
        F.countDistinct("table_location").alias("n_tables"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum("num_records").alias("total_records"),
        F.count_if(F.col("num_records").isNull()).alias("n_unknown_records"),
    )


def approx_distinct_files_per_container(t: Tables) -> DataFrame:
    rows = _with_container(t.file_manifest)
    return rows.groupBy(F.col("p.container").alias("container")).agg(
        F.approx_count_distinct("file_path", DISTINCT_FILES_RSD).cast("double").alias("n_files_estimate"),
        F.countDistinct("table_location").alias("n_tables"),
    )


def folder_size_rollup(t: Tables) -> DataFrame:
    """Files and bytes below every folder; partial aggregation absorbs hot folders."""
    exploded = t.storage_listing.select("size_bytes", F.explode(folders(F.col("path"))).alias("f"))
    return exploded.groupBy(F.col("f.folder").alias("folder"), F.col("f.depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )


def missing_files_query(spark: SparkSession, root: str) -> DataFrame:
    return missing_files(Tables(spark, root))


def source_changed_files_query(spark: SparkSession, root: str) -> DataFrame:
    return source_changed_files(Tables(spark, root))


def copied_files_query(spark: SparkSession, root: str) -> DataFrame:
    return copied_files(Tables(spark, root))


def manifest_listing_diff_query(spark: SparkSession, root: str) -> DataFrame:
    return manifest_listing_diff(Tables(spark, root))


def failed_copy_leftovers_query(spark: SparkSession, root: str) -> DataFrame:
    return failed_copy_leftovers(Tables(spark, root))


def transaction_log_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return transaction_log_tables(Tables(spark, root))


def container_move_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return container_move_volume(Tables(spark, root))


def approx_distinct_files_per_container_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_files_per_container(Tables(spark, root))


def folder_size_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return folder_size_rollup(Tables(spark, root))
