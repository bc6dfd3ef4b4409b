"""Catalog inventory: what the catalog lists, where tables live and what can move.

All operators work on the catalog snapshot (one row per listed table). A table may
be listed twice with identical rows, so rows are deduplicated first.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.locations import (
    first_folder, is_under_container, location_parts, target_from_parts,
)
from lakeshift.functions.names import strip_space
from lakeshift.functions.paths import ancestors, depth
from lakeshift.sources.tables import Tables

DEFAULT_TARGET_CONTAINER = "uc-managed"
DEFAULT_COPY_FORMATS = ("delta",)
BRONZE_MARKER = "bronze"
TABLE_PREFIX = "tbl_"


def catalog_rows(t: Tables) -> DataFrame:
    """Catalog tables with repeated listings counted once.

    A table listed twice gives identical rows, so a plain ``distinct`` (a hash
    aggregate with map-side partial aggregation) removes the copies.
    """
    return t.catalog_tables.distinct()


def permanent_rows(t: Tables) -> DataFrame:
    return catalog_rows(t).filter(~F.col("is_temporary"))


def is_eligible_name() -> "F.Column":
    """Outside bronze databases any name is eligible; inside, only 'tbl_' names.

    The prefix test is a literal ``startswith`` on the lower-cased name, so an
    underscore is not a wildcard and 'tblx_a' is not eligible.
    """
    in_bronze = F.lower("db_name").contains(BRONZE_MARKER)
    return ~in_bronze | F.lower("table_name").startswith(TABLE_PREFIX)


def catalog_inventory_snapshot(t: Tables) -> DataFrame:
    dbs = t.catalog_databases.select(F.col("db_name").alias("_db"), "db_location")
    rows = catalog_rows(t)
    return rows.join(dbs, rows.db_name == dbs._db, "left").select(
        "table_id", "db_name", "table_name", "is_temporary", "table_type", "table_format",
        "table_location", "describe_error", "db_location",
        F.size("partition_columns").cast("int").alias("partition_count"),
    )


def eligible_tables(t: Tables) -> DataFrame:
    return (
        permanent_rows(t)
        .filter(is_eligible_name())
        .select("db_name", "table_name", F.concat_ws(".", "db_name", "table_name").alias("qualified_name"))
        .distinct()
    )


def format_decision(copy_formats=DEFAULT_COPY_FORMATS) -> "F.Column":
    fmt = F.lower(strip_space(F.col("table_format")))
    return (
        F.when(F.col("describe_error").isNotNull() | F.col("table_format").isNull(), F.lit("failed"))
        .when(fmt.isin(list(copy_formats)), F.lit("copy"))
        .otherwise(F.lit("skipped"))
    )


def format_gate(t: Tables, copy_formats=DEFAULT_COPY_FORMATS) -> DataFrame:
    return permanent_rows(t).select(
        "db_name", "table_name", "table_format", format_decision(copy_formats).alias("decision")
    ).distinct()


def distinct_locations(t: Tables) -> DataFrame:
    return t.catalog_tables.select(F.col("table_location").alias("location")).filter(
        F.col("location").isNotNull()
    ).distinct()


def split_location(t: Tables) -> DataFrame:
    parts = location_parts(F.col("location"))
    return distinct_locations(t).select("location", parts.alias("p")).select(
        "location", "p.scheme", "p.container", "p.account", "p.host", "p.path", "p.parsed"
    )


def target_location(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    return distinct_locations(t).select(
        "location", target_from_parts(location_parts(F.col("location")), target_container).alias("target")
    )


def unmapped_locations(t: Tables) -> DataFrame:
    parts = location_parts(F.col("table_location"))
    kind = F.when(F.col("table_location").isNull(), F.lit("missing")).when(~parts["parsed"], F.lit("unparsed"))
    return (
        permanent_rows(t)
        .filter(F.col("table_type") != "VIEW")
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .groupBy("db_name", "kind")
        .agg(F.countDistinct("table_id").alias("n_tables"), F.min("table_name").alias("example"))
    )


def already_moved_tables(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    parts = location_parts(F.col("table_location"))
    return (
        permanent_rows(t)
        .withColumn("p", parts)
        .filter(is_under_container(F.col("p"), target_container))
        .select("db_name", "table_name", "table_location", first_folder(F.col("p.path")).alias("original_container"))
        .distinct()
    )


def table_targets(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    """Permanent tables with their relocated target, NULL targets left out."""
    target = target_from_parts(location_parts(F.col("table_location")), target_container)
    return permanent_rows(t).withColumn("target_location", target).filter(F.col("target_location").isNotNull())


def target_collisions(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    return (
        table_targets(t, target_container)
        .groupBy("target_location")
        .agg(F.array_sort(F.collect_set("table_id")).alias("table_ids"))
        .withColumn("n_tables", F.size("table_ids").cast("bigint"))
        .filter(F.col("n_tables") >= 2)
        .select("target_location", "n_tables", "table_ids")
    )


def folder_depths(folders: DataFrame, folder_col: str) -> list[int]:
    """Distinct depths of the folders looked for; at most the deepest path's depth."""
    return [r[0] for r in folders.select(depth(F.col(folder_col))).distinct().collect() if r[0] is not None]


def listing_under(listing: DataFrame, folders: DataFrame, folder_col: str) -> DataFrame:
    """Listed files below each folder: rows of ``listing`` joined to ``folders``.

    ``path`` starts with ``folder + '/'`` exactly when the folder is one of the
    path's ancestors, so the prefix test is an equi-join on exploded ancestors.
    Only ancestors at the folders' own depths are exploded (one small aggregate
    finds those depths), so each listed path usually yields one or two rows.
    """
    depths = folder_depths(folders, folder_col)
    exploded = listing.select("*", F.explode(ancestors(F.col("path"), depths)).alias("_prefix"))
    return exploded.join(folders, exploded._prefix == folders[folder_col]).drop("_prefix")


def occupied_targets(t: Tables, target_container: str = DEFAULT_TARGET_CONTAINER) -> DataFrame:
    tables = table_targets(t, target_container).select("db_name", "table_name", "target_location").distinct()
    targets = tables.select(F.col("target_location").alias("_target")).distinct()
    # Only paths inside the target container can lie under a target.
    listing = t.storage_listing.filter(F.col("path").contains(f"://{target_container}@")).select("path", "size_bytes")
    usage = (
        listing_under(listing, targets, "_target")
        .groupBy("_target")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    return tables.join(usage, tables.target_location == usage._target).select(
        "db_name", "table_name", "target_location", "n_files", "total_bytes"
    )


def tables_outside_database_folder(t: Tables) -> DataFrame:
    dbs = t.catalog_databases.select(F.col("db_name").alias("_db"), "db_location")
    rows = permanent_rows(t).filter(F.col("table_location").isNotNull())
    loc, dbloc = F.col("table_location"), F.col("db_location")
    return (
        rows.join(dbs, rows.db_name == dbs._db)
        .filter(dbloc.isNotNull() & (dbloc != ""))
        .filter(~((loc == dbloc) | loc.startswith(F.concat(dbloc, F.lit("/")))))
        .select("db_name", "table_name", "table_location", "db_location")
        .distinct()
    )


def largest_tables_top_k(t: Tables, k: int = 100) -> DataFrame:
    """The k largest tables; a distributed top-k, then ranks over k rows only."""
    top = (
        permanent_rows(t)
        .filter(F.col("size_bytes").isNotNull())
        .orderBy(F.col("size_bytes").desc(), F.col("table_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("size_bytes").desc(), F.col("table_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "table_id", "db_name", "table_name", "size_bytes"
    )


def approx_table_size_quantiles(t: Tables, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile of table size per database.

    ``percentile_approx`` keeps a bounded sketch per group, so a database holding a
    third of all tables costs no more memory than any other.
    """
    q = F.percentile_approx("size_bytes", [0.5, 0.95], accuracy)
    return (
        permanent_rows(t)
        .filter(F.col("size_bytes").isNotNull())
        .groupBy("db_name")
        .agg(F.count(F.lit(1)).alias("n_tables"), q.alias("q"))
        .select("db_name", "n_tables", F.col("q")[0].alias("p50_bytes"), F.col("q")[1].alias("p95_bytes"))
    )


def catalog_inventory_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog_inventory_snapshot(Tables(spark, root))


def eligible_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return eligible_tables(Tables(spark, root))


def format_gate_query(spark: SparkSession, root: str) -> DataFrame:
    return format_gate(Tables(spark, root))


def split_location_query(spark: SparkSession, root: str) -> DataFrame:
    return split_location(Tables(spark, root))


def target_location_query(spark: SparkSession, root: str) -> DataFrame:
    return target_location(Tables(spark, root))


def unmapped_locations_query(spark: SparkSession, root: str) -> DataFrame:
    return unmapped_locations(Tables(spark, root))


def already_moved_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return already_moved_tables(Tables(spark, root))


def target_collisions_query(spark: SparkSession, root: str) -> DataFrame:
    return target_collisions(Tables(spark, root))


def occupied_targets_query(spark: SparkSession, root: str) -> DataFrame:
    return occupied_targets(Tables(spark, root))


def tables_outside_database_folder_query(spark: SparkSession, root: str) -> DataFrame:
    return tables_outside_database_folder(Tables(spark, root))


def largest_tables_top_k_query(spark: SparkSession, root: str) -> DataFrame:
    return largest_tables_top_k(Tables(spark, root))


def approx_table_size_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_table_size_quantiles(Tables(spark, root))


# Reference SQL (DuckDB) for the inventory operators with default parameters.
LOCATION_REGEX = r"^([a-z0-9]+)://([^@/]+)@([^./]+)\.([^/]+)(/.*)?$"

CATALOG_ROWS_SQL = "SELECT DISTINCT * FROM catalog_tables"

CATALOG_INVENTORY_SNAPSHOT_SQL = f"""
SELECT c.table_id, c.db_name, c.table_name, c.is_temporary, c.table_type, c.table_format,
       c.table_location, c.describe_error, d.db_location, CAST(len(c.partition_columns) AS INT) AS partition_count
FROM ({CATALOG_ROWS_SQL}) c LEFT JOIN catalog_databases d ON c.db_name = d.db_name
"""

ELIGIBLE_TABLES_SQL = """
SELECT DISTINCT db_name, table_name, db_name || '.' || table_name AS qualified_name
FROM catalog_tables
WHERE NOT is_temporary
  AND (NOT contains(lower(db_name), 'bronze') OR starts_with(lower(table_name), 'tbl_'))
"""

FORMAT_GATE_SQL = """
SELECT DISTINCT db_name, table_name, table_format,
  CASE WHEN describe_error IS NOT NULL OR table_format IS NULL THEN 'failed'
       WHEN lower(trim(table_format)) IN ('delta') THEN 'copy' ELSE 'skipped' END AS decision
FROM catalog_tables WHERE NOT is_temporary
"""

SPLIT_LOCATION_SQL = f"""
WITH l AS (SELECT DISTINCT table_location AS location FROM catalog_tables WHERE table_location IS NOT NULL),
m AS (SELECT location, regexp_full_match(location, '{LOCATION_REGEX}') AS ok FROM l)
SELECT location,
  CASE WHEN ok THEN regexp_extract(location, '{LOCATION_REGEX}', 1) END AS scheme,
  CASE WHEN ok THEN regexp_extract(location, '{LOCATION_REGEX}', 2) END AS container,
  CASE WHEN ok THEN regexp_extract(location, '{LOCATION_REGEX}', 3) END AS account,
  CASE WHEN ok THEN regexp_extract(location, '{LOCATION_REGEX}', 4) END AS host,
  CASE WHEN ok THEN regexp_extract(location, '{LOCATION_REGEX}', 5) END AS path,
  ok AS parsed
FROM m
"""

TARGET_LOCATION_SQL = f"""
SELECT location,
  CASE WHEN parsed AND lower(container) <> 'uc-managed'
       THEN scheme || '://uc-managed@' || account || '.' || host || '/' || container || path END AS target
FROM ({SPLIT_LOCATION_SQL}) s
"""

TABLE_TARGETS_SQL = f"""
SELECT c.*, t.target AS target_location
FROM (SELECT DISTINCT * FROM catalog_tables WHERE NOT is_temporary) c
JOIN ({TARGET_LOCATION_SQL}) t ON c.table_location = t.location
WHERE t.target IS NOT NULL
"""

UNMAPPED_LOCATIONS_SQL = f"""
WITH r AS (
  SELECT db_name, table_id, table_name,
    CASE WHEN table_location IS NULL THEN 'missing'
         WHEN NOT regexp_full_match(table_location, '{LOCATION_REGEX}') THEN 'unparsed' END AS kind
  FROM catalog_tables WHERE NOT is_temporary AND table_type <> 'VIEW'
)
SELECT db_name, kind, count(DISTINCT table_id) AS n_tables, min(table_name) AS example
FROM r WHERE kind IS NOT NULL GROUP BY ALL
"""

ALREADY_MOVED_TABLES_SQL = f"""
SELECT DISTINCT c.db_name, c.table_name, c.table_location,
  CASE WHEN s.path <> '' THEN regexp_extract(s.path, '^/([^/]*)', 1) END AS original_container
FROM catalog_tables c JOIN ({SPLIT_LOCATION_SQL}) s ON c.table_location = s.location
WHERE NOT c.is_temporary AND s.parsed AND lower(s.container) = 'uc-managed'
"""

TARGET_COLLISIONS_SQL = f"""
SELECT target_location, count(DISTINCT table_id) AS n_tables, list_sort(list(DISTINCT table_id)) AS table_ids
FROM ({TABLE_TARGETS_SQL}) x GROUP BY ALL HAVING count(DISTINCT table_id) >= 2
"""

OCCUPIED_TARGETS_SQL = f"""
WITH t AS (SELECT DISTINCT db_name, table_name, target_location FROM ({TABLE_TARGETS_SQL}) x),
u AS (
  SELECT g.target_location, count(*) AS n_files, CAST(sum(l.size_bytes) AS BIGINT) AS total_bytes
  FROM (SELECT DISTINCT target_location FROM t) g
  JOIN storage_listing l ON starts_with(l.path, g.target_location || '/')
  GROUP BY ALL
)
SELECT t.db_name, t.table_name, t.target_location, u.n_files, u.total_bytes
FROM t JOIN u ON t.target_location = u.target_location
"""

TABLES_OUTSIDE_DATABASE_FOLDER_SQL = """
SELECT DISTINCT c.db_name, c.table_name, c.table_location, d.db_location
FROM catalog_tables c JOIN catalog_databases d ON c.db_name = d.db_name
WHERE NOT c.is_temporary AND c.table_location IS NOT NULL
  AND d.db_location IS NOT NULL AND d.db_location <> ''
  AND NOT (c.table_location = d.db_location OR starts_with(c.table_location, d.db_location || '/'))
"""

LARGEST_TABLES_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, table_id) AS INT) AS rank,
       table_id, db_name, table_name, size_bytes
FROM (SELECT DISTINCT * FROM catalog_tables WHERE NOT is_temporary AND size_bytes IS NOT NULL)
QUALIFY rank <= 100
"""
