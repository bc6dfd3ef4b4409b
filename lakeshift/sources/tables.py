"""Declared schemas of the job's input tables and a reader that applies them.

Every input is read with its declared schema, never inferred, so that a type change
upstream fails loudly and partition values keep their declared types.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _B, _TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sector_master": _schema(("id", _L), ("sector_name", _S), ("is_active", _B), ("created_at", _TS)),
    "business_group": _schema(("id", _L), ("code", _S), ("group_name", _S), ("created_at", _TS)),
    "target_master": _schema(("id", _L), ("type_of_data", _S), ("description", _S)),
    "data_asset": _schema(
        ("id", _L), ("asset_name", _S), ("sector_id", _L), ("business_group_id", _L),
        ("target_id", _L), ("created_at", _TS),
    ),
    "data_asset_config": _schema(
        ("config_id", _L), ("data_asset_id", _L), ("adls_container_name", _S),
        ("storage_account", _S), ("updated_at", _TS),
    ),
    "catalog_databases": _schema(
        ("db_name", _S), ("db_location", _S), ("owner", _S), ("created_at", _TS), ("comment", _S),
    ),
    "catalog_tables": _schema(
        ("table_id", _L), ("db_name", _S), ("table_name", _S), ("is_temporary", _B),
        ("table_type", _S), ("table_format", _S), ("table_location", _S), ("describe_error", _S),
        ("partition_columns", T.ArrayType(_S)), ("size_bytes", _L), ("num_files", _L),
        ("listed_at", _TS),
    ),
    "catalog_after_cutover": _schema(
        ("table_id", _L), ("db_name", _S), ("table_name", _S), ("table_type", _S), ("table_format", _S),
        ("table_location", _S), ("describe_error", _S), ("listed_at", _TS),
    ),
    "file_manifest": _schema(
        ("file_path", _S), ("table_id", _L), ("table_location", _S), ("partition_path", _S),
        ("size_bytes", _L), ("num_records", _L), ("modified_at", _TS), ("manifest_at", _TS),
    ),
    "storage_listing": _schema(("path", _S), ("size_bytes", _L), ("modified_at", _TS), ("listed_at", _TS)),
    "clone_outcomes": _schema(
        ("db_name", _S), ("db_location", _S), ("table_name", _S), ("source_location", _S),
        ("target_location", _S), ("clone_query", _S), ("source_count", _L), ("target_count", _L),
        ("error_reason", _S), ("run_date", _S), ("run_time", _TS), ("recorded_at", _TS),
        ("num_copied_files", _L),
    ),
    "job_runs": _schema(
        ("run_id", _L), ("config_params", _S), ("schema_name", _S), ("tables_to_clone", _S),
        ("run_date", _S), ("target_container", _S), ("type_of_data", _S), ("submitted_at", _TS),
        ("submitted_by", _S),
    ),
    "asset_rows": _schema(
        ("payload_table_id", _L), ("record_key", _S), ("amount", T.DecimalType(18, 4)),
        ("event_ts", _TS), ("load_date", T.DateType()), ("tags", T.ArrayType(_S)),
        ("attrs", T.StructType([
            T.StructField("source", _S), T.StructField("score", T.DoubleType()),
            T.StructField("flags", T.ArrayType(T.IntegerType())),
        ])),
        ("note", _S), ("blob", T.BinaryType()),
    ),
}

# Schema of an outcome row; the success and failure ledgers use it too.
OUTCOME_SCHEMA = SCHEMAS["clone_outcomes"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the job's input tables.

    ``Tables(spark, root).clone_outcomes`` reads ``<root>/clone_outcomes.parquet``.
    Frames given as keyword arguments take precedence, so the same operators run on
    control tables read over JDBC, on a live catalog listing or on test rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        if name not in SCHEMAS:
            raise AttributeError(name)
        if self.root is None:
            raise ValueError(f"no frame and no folder given for table {name!r}")
        return read_table(self.spark, self.root, name)

    @classmethod
    def from_catalog(cls, spark: SparkSession, names: dict[str, str], root: str | None = None) -> "Tables":
        """Inputs read from catalog tables or views: ``{"clone_outcomes": "ops.outcomes", ...}``.

        Each is cast to its declared schema (by column name), so later steps see the
        same types whatever the catalog stores.
        """
        from pyspark.sql import functions as F

        frames = {}
        for name, table in names.items():
            df = spark.table(table)
            frames[name] = df.select(*[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in SCHEMAS[name].fields
            ])
        return cls(spark, root, **frames)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        return Tables(self.spark, self.root, **{**self._frames, **frames})
