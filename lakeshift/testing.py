"""Helpers to compare a Spark result with reference SQL run by DuckDB.

Used by the test suite: both sides read the same Parquet tables, rows are
normalised (timestamps to naive UTC, lists to tuples, floats rounded) and compared
as multisets together with the column names.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import DataFrame

from lakeshift.sources.tables import SCHEMAS, table_path


def _norm(value, ndigits: int = 6):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, ndigits)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        # Structs arrive as dicts in field order from DuckDB and as Rows from Spark.
        return tuple(_norm(v, ndigits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, ndigits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, ndigits) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(df: DataFrame, sql: str, root: str, limit: int = 5) -> str | None:
    """Describe how the Spark result differs from the SQL result, or None."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (
        f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}\n"
        f"only in spark: {only_s}\nonly in sql: {only_d}"
    )
