"""Live catalog inventory: the session catalog read once into DataFrames.

The listing is metadata (one row per database or table) gathered with catalog
calls, in a few driver threads, and returned as DataFrames shaped like the catalog
snapshot tables, so every operator runs on a live catalog or a saved snapshot alike.
Describe failures become rows with an error; they never abort the listing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from lakeshift.sources.filesystem import parallel_map
from lakeshift.sources.tables import SCHEMAS


def stable_table_id(db_name: str, table_name: str) -> int:
    """A 63-bit id that is the same for a table in every run and process."""
    digest = hashlib.sha256(f"{db_name}\x00{table_name}".encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFFFFFFFFFFFFFF


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def database_inventory(spark: SparkSession) -> DataFrame:
    """(db_name, db_location, owner, created_at, comment) for every database."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def describe(db):
        try:
            info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE {_quote(db.name)}").collect()}
            return (db.name, info.get("Location", ""), info.get("Owner"), now, info.get("Comment"))
        except Exception:
            return (db.name, "", None, now, None)

    rows = parallel_map(describe, spark.catalog.listDatabases())
    return spark.createDataFrame(rows, SCHEMAS["catalog_databases"])


def table_inventory(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """One row per listed table or view with its location, format and any describe error."""
    if databases is None:
        databases = [d.name for d in spark.catalog.listDatabases()]
    listed = []
    for db in databases:
        listed.extend((db, t) for t in spark.catalog.listTables(db))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def describe(item):
        db, table = item
        db_name = "" if table.isTemporary else db
        kind = table.tableType or ""
        name = f"{_quote(db)}.{_quote(table.name)}" if not table.isTemporary else _quote(table.name)
        try:
            detail = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
            return (stable_table_id(db_name, table.name), db_name, table.name, bool(table.isTemporary),
                    kind, detail.get("provider"), detail.get("location"), None,
                    list(detail.get("partition_columns") or []), None, None, now)
        except Exception as error:
            return (stable_table_id(db_name, table.name), db_name, table.name, bool(table.isTemporary),
                    kind, None, None, str(error).split("\n")[0], [], None, None, now)

    rows = parallel_map(describe, listed)
    return spark.createDataFrame(rows, SCHEMAS["catalog_tables"])
