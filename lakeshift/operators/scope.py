"""Scope discovery: which bronze databases a relocation run covers.

Assets are joined to their storage configs, sectors, business groups and target
types; one business group code is excluded; the remaining sector and container
names are normalised into tokens and expanded into candidate database names,
which are checked against the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.names import equals_loosely, name_token
from lakeshift.sources.tables import Tables

DEFAULT_TYPE_OF_DATA = "Non-Enterprise"
EXCLUDED_GROUP_CODE = "DF"
DEV_SCHEMA = "frmwrkfdn"

# Database name suffixes generated for every sector and container token.
BRONZE_SUFFIXES = ("_bronze_raw", "_bronze", "_bronze_dqerror", "_bronze_raw_dqerror")
# The same suffixes for the development schema.
DEV_BRONZE_SUFFIXES = ("_bronze_raw_dev", "_bronze_dev", "_bronze_raw_dqerror_dev", "_bronze_dqerror_dev")


def scope_rows(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA) -> DataFrame:
    """One row per storage config of an asset whose target has ``type_of_data``.

    Inner joins on the four foreign keys, so NULL or dangling ids drop the row. The
    three master tables are small and get broadcast by the planner after its size
    check; no hint is forced.
    """
    targets = t.target_master.filter(equals_loosely(F.col("type_of_data"), type_of_data)).select(
        F.col("id").alias("target_id")
    )
    sectors = t.sector_master.select(F.col("id").alias("sector_id"), "sector_name")
    groups = t.business_group.select(F.col("id").alias("business_group_id"), F.col("code").alias("group_code"))
    assets = t.data_asset.select(F.col("id").alias("asset_id"), "sector_id", "business_group_id", "target_id")
    configs = t.data_asset_config.select(
        "config_id", F.col("data_asset_id").alias("asset_id"), "adls_container_name"
    )
    return (
        assets.join(targets, "target_id")
        .join(sectors, "sector_id")
        .join(groups, "business_group_id")
        .join(configs, "asset_id")
    )


def asset_scope_join(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA) -> DataFrame:
    return scope_rows(t, type_of_data).select(
        "config_id", "asset_id", "sector_name", "adls_container_name", "business_group_id", "target_id"
    )


def excluded_group_ids(t: Tables, code: str = EXCLUDED_GROUP_CODE) -> DataFrame:
    return t.business_group.filter(equals_loosely(F.col("code"), code)).select(
        F.col("id").alias("business_group_id")
    )


def in_scope_rows(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, code: str = EXCLUDED_GROUP_CODE) -> DataFrame:
    """Scope rows minus those whose business group carries the excluded code.

    A left anti join on the group id: groups with a NULL code are kept, as with
    ``NOT IN`` over non-NULL ids.
    """
    return scope_rows(t, type_of_data).join(excluded_group_ids(t, code), "business_group_id", "left_anti")


def exclude_business_group(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, code: str = EXCLUDED_GROUP_CODE) -> DataFrame:
    return in_scope_rows(t, type_of_data, code).select("config_id", "asset_id", "business_group_id", "group_code")


def distinct_scope(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA) -> DataFrame:
    """Distinct (sector, container, group) combinations with config and asset counts."""
    return in_scope_rows(t, type_of_data).groupBy("sector_name", "adls_container_name", "business_group_id").agg(
        F.count(F.lit(1)).alias("n_configs"), F.countDistinct("asset_id").alias("n_assets")
    )


def _raw_names(rows: DataFrame) -> DataFrame:
    """(kind, raw) pairs of non-NULL sector and container names, from one pass."""
    pairs = F.array(
        F.struct(F.lit("sector").alias("kind"), F.col("sector_name").alias("raw")),
        F.struct(F.lit("container").alias("kind"), F.col("adls_container_name").alias("raw")),
    )
    return rows.select(F.explode(pairs).alias("p")).select("p.kind", "p.raw").filter(F.col("raw").isNotNull())


def distinct_names(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA) -> DataFrame:
    """Distinct tokens per kind, with the number of raw spellings behind each."""
    return (
        _raw_names(in_scope_rows(t, type_of_data))
        .withColumn("token", name_token(F.col("raw")))
        .groupBy("kind", "token")
        .agg(F.countDistinct("raw").alias("n_raw"))
    )


def name_collisions(t: Tables) -> DataFrame:
    """Tokens that two or more distinct stored names collapse to, over all names."""
    sectors = t.sector_master.select(F.lit("sector").alias("kind"), F.col("sector_name").alias("raw"))
    containers = t.data_asset_config.select(
        F.lit("container").alias("kind"), F.col("adls_container_name").alias("raw")
    )
    names = sectors.unionByName(containers).filter(F.col("raw").isNotNull())
    return (
        names.withColumn("token", name_token(F.col("raw")))
        .groupBy("kind", "token")
        .agg(F.array_sort(F.collect_set("raw")).alias("raw_names"))
        .filter(F.size("raw_names") >= 2)
    )


def candidate_suffixes(schema_name: str = "") -> tuple[str, ...]:
    return DEV_BRONZE_SUFFIXES if schema_name == DEV_SCHEMA else BRONZE_SUFFIXES


def database_candidates(
    t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, schema_name: str = ""
) -> DataFrame:
    """Every sector token crossed with every container token and each suffix.

    The result is by definition the product of two deduplicated token lists (the
    output itself has that many rows). No broadcast is forced: adaptive execution
    measures the aggregated token lists at run time and broadcasts the smaller one
    only when it is under the broadcast threshold. Suffixes are a literal array
    exploded in place.
    """
    tokens = distinct_names(t, type_of_data)
    sectors = tokens.filter(F.col("kind") == "sector").select(F.col("token").alias("sector_token"))
    containers = tokens.filter(F.col("kind") == "container").select(F.col("token").alias("container_token"))
    pairs = sectors.crossJoin(containers)
    suffixes = F.array(*[F.lit(s) for s in candidate_suffixes(schema_name)])
    return pairs.select(
        "sector_token", "container_token", F.explode(suffixes).alias("suffix")
    ).withColumn(
        "db_name", F.concat(F.lit("fdn_"), F.col("sector_token"), F.lit("_"), F.col("container_token"), F.col("suffix"))
    )


def catalog_database_keys(t: Tables) -> DataFrame:
    """Distinct lower-cased database names of the catalog, read once."""
    return t.catalog_databases.select(F.lower("db_name").alias("catalog_key")).distinct()


def scope_discovery(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, schema_name: str = "") -> DataFrame:
    """Distinct candidate database names and whether the catalog has each."""
    names = database_candidates(t, type_of_data, schema_name).select("db_name").distinct()
    keys = catalog_database_keys(t)
    return names.join(keys, names.db_name == keys.catalog_key, "left").select(
        "db_name", F.col("catalog_key").isNotNull().alias("in_catalog")
    )


def existing_databases(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, schema_name: str = "") -> DataFrame:
    """Lower-cased names of the candidate databases present in the catalog."""
    return scope_discovery(t, type_of_data, schema_name).filter("in_catalog").select(
        F.col("db_name").alias("db_key")
    )


def missing_databases(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, schema_name: str = "") -> DataFrame:
    """Candidate names the catalog lacks; reported, never fatal."""
    return scope_discovery(t, type_of_data, schema_name).filter(~F.col("in_catalog")).select("db_name")


def asset_scope_join_query(spark: SparkSession, root: str) -> DataFrame:
    return asset_scope_join(Tables(spark, root))


def exclude_business_group_query(spark: SparkSession, root: str) -> DataFrame:
    return exclude_business_group(Tables(spark, root))


def distinct_scope_query(spark: SparkSession, root: str) -> DataFrame:
    return distinct_scope(Tables(spark, root))


def distinct_names_query(spark: SparkSession, root: str) -> DataFrame:
    return distinct_names(Tables(spark, root))


def name_collisions_query(spark: SparkSession, root: str) -> DataFrame:
    return name_collisions(Tables(spark, root))


def database_candidates_query(spark: SparkSession, root: str) -> DataFrame:
    return database_candidates(Tables(spark, root))


def scope_discovery_query(spark: SparkSession, root: str) -> DataFrame:
    return scope_discovery(Tables(spark, root))


# Reference SQL (DuckDB) for the scope rows with the default data type, as a CTE body.
SCOPE_ROWS_SQL = """
SELECT c.config_id, a.id AS asset_id, s.sector_name, c.adls_container_name,
       a.business_group_id, a.target_id, g.code AS group_code
FROM data_asset a
JOIN target_master t ON a.target_id = t.id
JOIN sector_master s ON a.sector_id = s.id
JOIN business_group g ON a.business_group_id = g.id
JOIN data_asset_config c ON c.data_asset_id = a.id
WHERE lower(rtrim(t.type_of_data)) = 'non-enterprise'
"""

IN_SCOPE_SQL = f"""
SELECT * FROM ({SCOPE_ROWS_SQL}) r
WHERE r.business_group_id NOT IN (SELECT id FROM business_group WHERE lower(rtrim(code)) = 'df')
"""

ASSET_SCOPE_JOIN_SQL = f"""
SELECT config_id, asset_id, sector_name, adls_container_name, business_group_id, target_id
FROM ({SCOPE_ROWS_SQL}) r
"""

EXCLUDE_BUSINESS_GROUP_SQL = f"""
SELECT config_id, asset_id, business_group_id, group_code FROM ({IN_SCOPE_SQL}) r
"""

DISTINCT_SCOPE_SQL = f"""
SELECT sector_name, adls_container_name, business_group_id,
       count(*) AS n_configs, count(DISTINCT asset_id) AS n_assets
FROM ({IN_SCOPE_SQL}) r
GROUP BY ALL
"""

DISTINCT_NAMES_SQL = f"""
WITH r AS ({IN_SCOPE_SQL}),
names AS (
  SELECT 'sector' AS kind, sector_name AS raw FROM r
  UNION ALL SELECT 'container', adls_container_name FROM r
)
SELECT kind, lower(replace(raw, '-', '_')) AS token, count(DISTINCT raw) AS n_raw
FROM names WHERE raw IS NOT NULL GROUP BY ALL
"""

NAME_COLLISIONS_SQL = """
WITH names AS (
  SELECT 'sector' AS kind, sector_name AS raw FROM sector_master
  UNION ALL SELECT 'container', adls_container_name FROM data_asset_config
),
tok AS (SELECT DISTINCT kind, lower(replace(raw, '-', '_')) AS token, raw FROM names WHERE raw IS NOT NULL)
SELECT kind, token, list_sort(list(raw)) AS raw_names FROM tok GROUP BY ALL HAVING count(*) >= 2
"""

DATABASE_CANDIDATES_SQL = f"""
WITH n AS ({DISTINCT_NAMES_SQL}),
s AS (SELECT token AS sector_token FROM n WHERE kind = 'sector'),
c AS (SELECT token AS container_token FROM n WHERE kind = 'container'),
x AS (SELECT unnest(['_bronze_raw', '_bronze', '_bronze_dqerror', '_bronze_raw_dqerror']) AS suffix)
SELECT sector_token, container_token, suffix,
       'fdn_' || sector_token || '_' || container_token || suffix AS db_name
FROM s, c, x
"""

SCOPE_DISCOVERY_SQL = f"""
WITH c AS (SELECT DISTINCT db_name FROM ({DATABASE_CANDIDATES_SQL}) d)
SELECT db_name, db_name IN (SELECT lower(db_name) FROM catalog_databases) AS in_catalog FROM c
"""
