"""Waves of a large relocation: databases are moved whole, in waves of similar size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.operators.plan import relocation_plan_rows
from lakeshift.sources.tables import Tables


def copy_wave_plan(t: Tables, n_waves: int = 8, **params) -> DataFrame:
    """``db_name``, ``n_tables``, ``total_bytes`` and ``wave`` (1 to ``n_waves``) of each database to copy.

    The databases stand in a row by name, cut into ``n_waves`` parts of equal size; each
    belongs to the part in which it begins. So a wave exceeds its share by less than its
    last database.
    """
    sizes = t.catalog_tables.groupBy("table_id").agg(F.greatest(F.coalesce(F.max("size_bytes"), F.lit(0)), F.lit(0)).alias("bytes"))
    tables = relocation_plan_rows(t, **params).where("action = 'copy'").join(sizes, "table_id", "left")
    databases = tables.groupBy("db_name").agg(F.count("*").alias("n_tables"), F.sum("bytes").alias("total_bytes"))
    row = Window.orderBy("db_name")  # one short row per database
    exact = F.col("total_bytes").cast("decimal(38,0)")
    begins = F.sum(exact).over(row) - exact
    everything = F.sum(exact).over(row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    part = F.when(everything > 0, F.floor(begins * n_waves / everything)).otherwise(0)
    return databases.select("db_name", "n_tables", "total_bytes", F.least(part + 1, F.lit(n_waves)).cast("int").alias("wave"))


def copy_wave_plan_query(spark: SparkSession, root: str) -> DataFrame:
    return copy_wave_plan(Tables(spark, root))
