"""Explicit parameters of the outcome-log operators, on rows built here."""

import datetime as dt

from lakeshift.operators.outcomes import merge_retry, retry_selection, run_report
from lakeshift.sources.tables import SCHEMAS, Tables

T1, T2 = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6)


def outcome(db, table, run_time, label, error=None, source="s", counts=(5, 5), recorded=None):
    return (db, "l", f"{db}.{table}", source, "t", "q", counts[0], counts[1], error, label, run_time,
            recorded or run_time, 1)


def tables(spark, rows):
    return Tables(spark, None, clone_outcomes=spark.createDataFrame(rows, SCHEMAS["clone_outcomes"]))


def test_retry_selection_modes_and_databases(spark):
    t = tables(spark, [
        outcome("db_a", "t1", T1, "L1", error="boom"),
        outcome("DB_B", "t2", T1, "L1", error="boom"),
        outcome("db_a", "t3", T1, "L1", error="boom"),
        outcome("db_a", "t3", T2, "L2"),                      # copied later, so no longer failed
        outcome("db_a", "t4", T1, "L1", counts=(5, 4)),       # counts differ: failed
    ])
    got = sorted(tuple(r) for r in retry_selection(t, "L1", tables_to_clone="UNCLONED").collect())
    assert got == [("db_a.t1", "db_a"), ("db_a.t4", "db_a"), ("db_b.t2", "db_b")]
    got = sorted(r.table_name for r in retry_selection(t, "L1", databases=["db_b"]).collect())
    assert got == ["db_b.t2"]
    assert retry_selection(t, "L1", tables_to_clone="uncloned ").count() == 0
    assert retry_selection(t, "L1", tables_to_clone="all").count() == 0


def test_run_report_keeps_one_run_and_repeats(spark):
    t = tables(spark, [
        outcome("db", "t1", T1, "L"), outcome("db", "t1", T1, "L"),
        outcome("db", "t2", T2, "L", error="boom"),
        outcome("db", "t3", T1, "L", source=""),             # skipped: left out
        outcome("other", "t4", T1, "L"),
    ])
    got = sorted((r.ledger, r.table_name) for r in run_report(t, "L", T1, databases=["db"]).collect())
    assert got == [("success", "db.t1"), ("success", "db.t1")]


def test_merge_retry_keeps_the_latest_success(spark):
    t = tables(spark, [
        outcome("db", "T1", T1, "L1"), outcome("db", "t1", T2, "L2", recorded=T2),
        outcome("db", "t2", T1, "L1"), outcome("db", "t2", T2, "L2", error="boom"),
    ])
    got = sorted((r.table_name, r.run_date) for r in merge_retry(t, T2).collect())
    assert got == [("db.t1", "L2"), ("db.t2", "L1")]
    got = sorted((r.table_name, r.run_date) for r in merge_retry(t, T1).collect())
    assert got == [("db.t1", "L1"), ("db.t2", "L1")]
