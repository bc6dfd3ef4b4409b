"""Streams resume from their checkpoint without losing or repeating rows."""

import datetime as dt

import duckdb

from lakeshift.operators.outcomes import LEDGER_STATE_REBUILD_SQL
from lakeshift.sources.tables import SCHEMAS, table_path
from lakeshift.streaming.ledger_stream import read_state, start_outcome_ledger_stream
from lakeshift.streaming.progress_stream import PROGRESS_STREAM_COUNTS_SQL, start_progress_stream
from lakeshift.testing import diff, duckdb_rows, spark_rows

from conftest import data_dir


def split_outcomes(root, folder, parts=3):
    """Copy the outcome log into ``parts`` files, late and repeated rows included."""
    src = table_path(root, "clone_outcomes")
    for i in range(parts):
        duckdb.sql(f"COPY (SELECT * FROM '{src}' WHERE hash(table_name, recorded_at) % {parts} = {i}) "
                   f"TO '{folder}/part{i}.outcomes.parquet' (FORMAT PARQUET)")


def test_ledger_stream_restarts_from_checkpoint(spark, scratch_dir):
    root = data_dir("odd")
    source = f"{scratch_dir}/incoming"
    import os
    os.makedirs(source)
    split_outcomes(root, source)
    out = f"{scratch_dir}/job"
    first = start_outcome_ledger_stream(spark, source, "part0.*.parquet", out)
    first.awaitTermination()
    # Restart with the same checkpoint on all files: only the new ones are read.
    second = start_outcome_ledger_stream(spark, source, "part*.outcomes.parquet", out)
    second.awaitTermination()
    cols, got = spark_rows(read_state(spark, out))
    _, expected = duckdb_rows(LEDGER_STATE_REBUILD_SQL, root)
    assert got == expected
    state = read_state(spark, out)
    for status, name in (("copied", "success"), ("failed", "failure")):
        ledger = spark.read.parquet(f"{out}/ledgers/{name}")
        keys = {r[0].lower() for r in ledger.select("table_name").collect()}
        assert keys == {r[0] for r in state.filter(f"status = '{status}'").select("table_name").collect()}


def test_progress_stream_counts_each_row_once_across_restarts(spark, scratch_dir):
    root = data_dir("odd")
    source = f"{scratch_dir}/incoming"
    import os
    os.makedirs(source)
    split_outcomes(root, source)
    out = f"{scratch_dir}/job"
    start_progress_stream(spark, source, "part0.*.parquet", out).awaitTermination()
    start_progress_stream(spark, source, "part*.outcomes.parquet", out).awaitTermination()
    problem = diff(spark.read.parquet(f"{out}/counts").select("window_start", "db_name", "n_rows", "n_copied", "n_failed"),
                   PROGRESS_STREAM_COUNTS_SQL, root)
    assert problem is None, problem


def test_new_file_stream_restarts_without_repeating_output(spark, scratch_dir):
    import os

    from lakeshift.sources.tables import read_table
    from lakeshift.streaming.listing_stream import NEW_SOURCE_FILES_STREAM_SQL, start_new_files_stream

    root = data_dir("odd")
    source = f"{scratch_dir}/incoming"
    os.makedirs(source)
    listing = table_path(root, "storage_listing")
    for i in range(2):
        duckdb.sql(f"COPY (SELECT * FROM '{listing}' WHERE hash(path) % 2 = {i}) "
                   f"TO '{source}/part{i}.listing.parquet' (FORMAT PARQUET)")
    manifest = read_table(spark, root, "file_manifest")
    out = f"{scratch_dir}/job"
    start_new_files_stream(spark, source, "part0.*.parquet", manifest, out).awaitTermination()
    start_new_files_stream(spark, source, "part*.listing.parquet", manifest, out).awaitTermination()
    found = spark.read.schema("path string, table_location string, size_bytes bigint, modified_at timestamp, "
                              "batch bigint").parquet(f"{out}/found")
    problem = diff(found.select("path", "table_location", "size_bytes", "modified_at"), NEW_SOURCE_FILES_STREAM_SQL, root)
    assert problem is None, problem


def folder_tables(spark, folder):
    """Small made-up tables for the streams, each stored as a folder of several files."""
    day = lambda n: dt.datetime(2024, 1, n)

    def save(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    def outcome(table, run, error=None):
        return ("DB", "x://db", f"DB.{table}", f"x://db/{table}", f"y://db/{table}", "COPY", 5, 5, error, "label", day(run), day(run), 1)

    save("clone_outcomes", [outcome("t1", 1, "boom"), outcome("t1", 2), outcome("t2", 1), outcome("t3", 2, "boom")])
    save("file_manifest", [("x://db/t1/a.parquet", 1, "x://db/t1", None, 9, 5, day(1), day(1)), ("x://db/t2/a.parquet", 2, "x://db/t2", None, 9, 5, day(1), day(1))])
    save("storage_listing", [(f"x://db/{path}", 9, day(1), day(2)) for path in ("t1/a.parquet", "t1/b.parquet", "t2/a.parquet", "t2/c.parquet", "t3/a.parquet")])


def test_new_file_stream_reads_a_folder_of_files(spark, scratch_dir):
    from lakeshift.streaming.listing_stream import new_source_files_stream_query

    folder_tables(spark, scratch_dir)
    found = new_source_files_stream_query(spark, scratch_dir).select("path", "table_location").collect()
    assert sorted(map(tuple, found)) == [("x://db/t1/b.parquet", "x://db/t1"), ("x://db/t2/c.parquet", "x://db/t2")]


def test_ledger_stream_reads_a_folder_of_files(spark, scratch_dir):
    from lakeshift.streaming.ledger_stream import outcome_stream_ledger_query

    folder_tables(spark, scratch_dir)
    state = outcome_stream_ledger_query(spark, scratch_dir).select("table_name", "status", "run_time").collect()
    assert sorted((r.table_name, r.status, r.run_time.day) for r in state) == [("db.t1", "copied", 2), ("db.t2", "copied", 1), ("db.t3", "failed", 2)]


def test_progress_stream_reads_a_folder_of_files(spark, scratch_dir):
    from lakeshift.streaming.progress_stream import progress_stream_counts_query

    folder_tables(spark, scratch_dir)
    counts = progress_stream_counts_query(spark, scratch_dir).collect()
    assert sorted((r.window_start.day, r.db_name, r.n_rows, r.n_copied, r.n_failed) for r in counts) == [(1, "db", 2, 1, 1), (2, "db", 2, 1, 1)]
