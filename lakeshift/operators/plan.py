"""Relocation planning: which tables to copy, skip or fail, and where they go.

The plan covers the eligible tables of the candidate databases present in the
catalog. The first matching rule decides each table's action; copy rows get a
target location, and copy rows that would share a target fail instead of
overwriting each other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.locations import is_under_container, location_parts, target_from_parts
from lakeshift.functions.names import strip_space
from lakeshift.operators.inventory import (
    DEFAULT_COPY_FORMATS, DEFAULT_TARGET_CONTAINER, TABLE_PREFIX, catalog_rows, is_eligible_name,
)
from lakeshift.operators.outcomes import ledger_state_rebuild
from lakeshift.operators.scope import DEFAULT_TYPE_OF_DATA, existing_databases
from lakeshift.sources.tables import Tables


def plan_candidates(t: Tables, type_of_data: str, schema_name: str) -> DataFrame:
    """Distinct permanent 'tbl_' tables of the in-scope databases present in the catalog."""
    dbs = existing_databases(t, type_of_data, schema_name)
    rows = catalog_rows(t).filter(~F.col("is_temporary") & F.lower("table_name").startswith(TABLE_PREFIX))
    return rows.join(dbs, F.lower(rows.db_name) == dbs.db_key, "left_semi")


def relocation_plan_rows(
    t: Tables,
    type_of_data: str = DEFAULT_TYPE_OF_DATA,
    schema_name: str = "",
    target_container: str = DEFAULT_TARGET_CONTAINER,
    copy_formats=DEFAULT_COPY_FORMATS,
) -> DataFrame:
    """The plan with the catalog columns a copy needs (table_id, format, partition columns)."""
    rows = plan_candidates(t, type_of_data, schema_name).withColumn("p", location_parts(F.col("table_location")))
    fmt = F.lower(strip_space(F.col("table_format")))
    target = target_from_parts(F.col("p"), target_container)
    source = F.col("table_location")
    nested = (target == source) | target.startswith(F.concat(source, F.lit("/"))) | source.startswith(
        F.concat(target, F.lit("/"))
    )
    reason = (
        F.when(F.col("describe_error").isNotNull() | F.col("table_format").isNull(), F.lit("describe_error"))
        .when(~fmt.isin(list(copy_formats)), F.lit("format"))
        .when(source.isNull() | ~F.col("p.parsed"), F.lit("unmapped_location"))
        .when(is_under_container(F.col("p"), target_container), F.lit("already_moved"))
        .when(nested, F.lit("target_inside_source"))
    )
    action = (
        F.when(reason.isNull(), F.lit("copy"))
        .when(reason.isin("format", "already_moved"), F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    planned = rows.select(
        "table_id",
        F.concat_ws(".", "db_name", "table_name").alias("table_name"),
        "db_name",
        F.col("table_location").alias("source_location"),
        F.when(reason.isNull(), target).alias("target_location"),
        action.alias("action"),
        reason.alias("reason"),
        "partition_columns",
        fmt.alias("table_format"),
    )
    shared = (
        planned.filter(F.col("action") == "copy")
        .groupBy(F.col("target_location").alias("_target"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    collides = F.col("_target").isNotNull()
    return planned.join(shared, planned.target_location == shared._target, "left").select(
        "table_id", "table_name", "db_name", "source_location",
        F.when(collides, F.lit(None).cast("string")).otherwise(F.col("target_location")).alias("target_location"),
        F.when(collides, F.lit("failed")).otherwise(F.col("action")).alias("action"),
        F.when(collides, F.lit("target_collision")).otherwise(F.col("reason")).alias("reason"),
        "partition_columns", "table_format",
    )


PLAN_COLUMNS = ("table_name", "db_name", "source_location", "target_location", "action", "reason")


def relocation_plan(t: Tables, **params) -> DataFrame:
    return relocation_plan_rows(t, **params).select(*PLAN_COLUMNS)


def empty_databases(t: Tables, type_of_data: str = DEFAULT_TYPE_OF_DATA, schema_name: str = "") -> DataFrame:
    """Existing candidate databases without an eligible table, with their table count."""
    dbs = existing_databases(t, type_of_data, schema_name)
    catalog = t.catalog_databases
    in_scope = catalog.join(dbs, F.lower(catalog.db_name) == dbs.db_key, "left_semi")
    tables = catalog_rows(t).filter(~F.col("is_temporary")).withColumn("_key", F.lower("db_name"))
    per_db = tables.groupBy("_key").agg(
        F.countDistinct("table_id").alias("n_tables"),
        F.count_if(is_eligible_name()).alias("_eligible"),
    )
    joined = in_scope.join(per_db, F.lower(in_scope.db_name) == per_db._key, "left")
    return joined.filter(F.coalesce(F.col("_eligible"), F.lit(0)) == 0).select(
        "db_name", "db_location", F.coalesce(F.col("n_tables"), F.lit(0)).cast("bigint").alias("n_tables")
    )


def relocation_progress(t: Tables, **params) -> DataFrame:
    plan = relocation_plan(t, **params)
    state = ledger_state_rebuild(t).select(F.col("table_name").alias("_key"), F.col("status").alias("_status"))
    rows = plan.join(state, F.lower(plan.table_name) == state._key, "left")
    is_copy = F.col("action") == "copy"
    return (
        rows.groupBy("db_name")
        .agg(
            F.count_if(is_copy).alias("n_planned"),
            F.count_if(~is_copy).alias("n_blocked"),
            F.count_if(is_copy & (F.col("_status") == "copied")).alias("n_copied"),
            F.count_if(is_copy & (F.col("_status") == "failed")).alias("n_failed"),
            F.count_if(is_copy & (F.col("_status").isNull() | (F.col("_status") == "skipped"))).alias("n_pending"),
        )
        .withColumn("ready", (F.col("n_copied") == F.col("n_planned")) & (F.col("n_blocked") == 0))
    )


def resume_interrupted_run(t: Tables, run_date: str | None = None, run_time=None, **params) -> DataFrame:
    """Planned copy rows with no success recorded for the stopped run.

    The stopped run defaults to the latest one in the outcome log, under the
    smallest label it carries.
    """
    outcomes = t.clone_outcomes
    if run_time is None:
        run_time = outcomes.agg(F.max("run_time")).first()[0]
    if run_date is None:
        run_date = outcomes.filter(F.col("run_time") == F.lit(run_time)).agg(F.min("run_date")).first()[0]
    done = (
        outcomes.filter(
            (F.col("run_date") == F.lit(run_date)) & (F.col("run_time") == F.lit(run_time))
            & F.col("error_reason").isNull() & (F.col("source_location") != "")
            & F.col("source_count").isNotNull() & (F.col("source_count") == F.col("target_count"))
        )
        .select(F.lower("table_name").alias("_key"))
        .distinct()
    )
    plan = relocation_plan(t, **params).filter(F.col("action") == "copy")
    return plan.join(done, F.lower(plan.table_name) == done._key, "left_anti").select(
        "table_name", "db_name", "source_location", "target_location"
    )


def relocation_plan_query(spark: SparkSession, root: str) -> DataFrame:
    return relocation_plan(Tables(spark, root))


def empty_databases_query(spark: SparkSession, root: str) -> DataFrame:
    return empty_databases(Tables(spark, root))


def relocation_progress_query(spark: SparkSession, root: str) -> DataFrame:
    return relocation_progress(Tables(spark, root))


def resume_interrupted_run_query(spark: SparkSession, root: str) -> DataFrame:
    return resume_interrupted_run(Tables(spark, root))
