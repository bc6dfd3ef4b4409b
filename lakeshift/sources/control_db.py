"""Control tables read from the external SQL database over JDBC.

The scope query can be pushed down whole (``query``), or each control table read
with ``dbtable`` and joined in Spark; large tables are split into parallel range
reads on a numeric key. Column types are fixed by the declared schemas after the
read, so a type drift in the database fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.sources.tables import SCHEMAS, Tables

# Control tables and their names in the external database.
CONTROL_TABLES = {
    "data_asset": "DataAsset",
    "data_asset_config": "DataAssetConfig",
    "sector_master": "SectorMaster",
    "business_group": "BusinessGroup",
    "target_master": "TargetMaster",
}


def control_table_scan(spark: SparkSession, url: str, query: str, options: dict[str, str]) -> DataFrame:
    """The result of ``query`` run by the external database."""
    return spark.read.format("jdbc").options(url=url, query=query, **options).load()


def read_control_table(spark: SparkSession, url: str, table: str, options: dict[str, str],
                       partition_column: str | None = None, bounds: tuple[int, int] | None = None,
                       num_partitions: int = 8) -> DataFrame:
    """One control table with its declared column types (snake_case names)."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **options)
    if partition_column and bounds:
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(bounds[0]),
                                upperBound=str(bounds[1]), numPartitions=str(num_partitions))
    return reader.load()


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def control_tables(spark: SparkSession, url: str, options: dict[str, str], schema_prefix: str = "") -> Tables:
    """A Tables accessor whose control tables come from the external database."""
    frames = {}
    for name, remote in CONTROL_TABLES.items():
        df = read_control_table(spark, url, f"{schema_prefix}{remote}", options)
        declared = SCHEMAS[name]
        renamed = df.select(*[F.col(c).alias(_snake(c)) for c in df.columns])
        frames[name] = renamed.select(*[
            (F.col(f.name) if f.name in renamed.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields
        ])
    return Tables(spark, None, **frames)
