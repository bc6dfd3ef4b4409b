"""Control-table checks: declared keys and references, with quarantined rows.

Each broken rule yields one (source table, row id, problem) row, so a row with
several problems appears several times. Reference checks are anti joins against
the referenced ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.names import strip_space
from lakeshift.sources.tables import Tables


def _dangling(rows: DataFrame, fk: str, ref: DataFrame, problem: str, table: str, id_col: str) -> DataFrame:
    ids = ref.select(F.col("id").alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    found = rows.join(ids, rows[fk] == ids._ref, "left_anti")
    return found.select(F.lit(table).alias("source_table"), F.col(id_col).alias("row_id"), F.lit(problem).alias("problem"))


def control_table_problems(t: Tables) -> DataFrame:
    assets = t.data_asset
    configs = t.data_asset_config
    sectors = t.sector_master
    problems = [
        _dangling(assets, "sector_id", sectors, "sector_missing", "data_asset", "id"),
        _dangling(assets, "business_group_id", t.business_group, "group_missing", "data_asset", "id"),
        _dangling(assets, "target_id", t.target_master, "target_missing", "data_asset", "id"),
        _dangling(configs, "data_asset_id", assets, "asset_missing", "data_asset_config", "config_id"),
        configs.filter(F.coalesce(strip_space(F.col("adls_container_name")), F.lit("")) == "").select(
            F.lit("data_asset_config").alias("source_table"), F.col("config_id").alias("row_id"),
            F.lit("container_missing").alias("problem"),
        ),
        sectors.filter(F.col("sector_name").isNull()).select(
            F.lit("sector_master").alias("source_table"), F.col("id").alias("row_id"),
            F.lit("name_missing").alias("problem"),
        ),
    ]
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out


def clean_rows(t: Tables, table: str, id_col: str) -> DataFrame:
    """Rows of ``table`` with no problem, for the clean output."""
    bad = control_table_problems(t).filter(F.col("source_table") == table).select(F.col("row_id").alias("_bad"))
    rows = getattr(t, table)
    return rows.join(bad, rows[id_col] == bad._bad, "left_anti")


def write_ingest(t: Tables, out_dir: str) -> dict[str, str]:
    """Write clean control tables and the quarantine under ``out_dir``; return the paths."""
    paths = {}
    for table, id_col in (("data_asset", "id"), ("data_asset_config", "config_id"), ("sector_master", "id")):
        path = f"{out_dir}/clean/{table}"
        clean_rows(t, table, id_col).write.mode("overwrite").parquet(path)
        paths[table] = path
    for table in ("business_group", "target_master"):
        path = f"{out_dir}/clean/{table}"
        getattr(t, table).write.mode("overwrite").parquet(path)
        paths[table] = path
    paths["quarantine"] = f"{out_dir}/quarantine"
    control_table_problems(t).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def control_table_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return control_table_problems(Tables(spark, root))


CONTROL_TABLE_INGEST_SQL = """
SELECT 'data_asset' AS source_table, id AS row_id, 'sector_missing' AS problem FROM data_asset
  WHERE sector_id IS NULL OR sector_id NOT IN (SELECT id FROM sector_master)
UNION ALL SELECT 'data_asset', id, 'group_missing' FROM data_asset
  WHERE business_group_id IS NULL OR business_group_id NOT IN (SELECT id FROM business_group)
UNION ALL SELECT 'data_asset', id, 'target_missing' FROM data_asset
  WHERE target_id IS NULL OR target_id NOT IN (SELECT id FROM target_master)
UNION ALL SELECT 'data_asset_config', config_id, 'asset_missing' FROM data_asset_config
  WHERE data_asset_id NOT IN (SELECT id FROM data_asset)
UNION ALL SELECT 'data_asset_config', config_id, 'container_missing' FROM data_asset_config
  WHERE adls_container_name IS NULL OR trim(adls_container_name) = ''
UNION ALL SELECT 'sector_master', id, 'name_missing' FROM sector_master WHERE sector_name IS NULL
"""
