"""Catalog listing, storage listing, manifests and guarded scans on a scratch catalog."""

import os

import pytest
from pyspark.sql import functions as F
from lakeshift.sources.catalog import database_inventory, table_inventory
from lakeshift.sources.filesystem import FileSystem
from lakeshift.sources.storage import capture_manifest, guarded_scan, list_files


def test_catalog_inventory_lists_tables_views_and_errors(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS fdn_test_df_1_bronze")
    spark.range(3).withColumn("load_date", F.lit("007")).write.partitionBy("load_date").mode("overwrite") \
        .option("path", f"{scratch_dir}/t1").saveAsTable("fdn_test_df_1_bronze.tbl_one")
    spark.sql("CREATE OR REPLACE VIEW fdn_test_df_1_bronze.vw_one AS SELECT 1 AS x")
    spark.range(1).createOrReplaceTempView("tmp_view")
    dbs = {r.db_name: r for r in database_inventory(spark).collect()}
    assert "fdn_test_df_1_bronze" in dbs and dbs["fdn_test_df_1_bronze"].db_location
    tables = {(r.db_name, r.table_name): r for r in table_inventory(spark, ["fdn_test_df_1_bronze"]).collect()}
    one = tables[("fdn_test_df_1_bronze", "tbl_one")]
    assert one.table_format == "parquet" and one.table_location.endswith("/t1")
    assert list(one.partition_columns) == ["load_date"] and not one.is_temporary
    assert ("", "tmp_view") in tables and tables[("", "tmp_view")].is_temporary
    assert ("fdn_test_df_1_bronze", "vw_one") in tables


def test_listing_and_manifest(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(10).withColumn("p", (F.col("id") % 2).cast("string")).repartition(2).write.partitionBy("p").parquet(path)
    listing = list_files(spark, path).collect()
    data = [r for r in listing if r.path.endswith(".parquet")]
    assert data and all(r.size_bytes > 0 for r in data)
    manifest = capture_manifest(spark, 1, path).collect()
    assert sum(r.num_records for r in manifest) == 10
    assert {r.partition_path for r in manifest} == {"p=0", "p=1"}
    assert list_files(spark, f"{scratch_dir}/missing").count() == 0


def test_guarded_scan(spark, scratch_dir):
    assert guarded_scan(spark, f"{scratch_dir}/none", "parquet", "a long", missing_ok=True).count() == 0
    with pytest.raises(FileNotFoundError):
        guarded_scan(spark, f"{scratch_dir}/none", "parquet", "a long", missing_ok=False)


def test_table_ids_are_stable():
    from lakeshift.sources.catalog import stable_table_id

    import hashlib

    expected = int.from_bytes(hashlib.sha256(b"db\x00t").digest()[:8], "big") & (2 ** 63 - 1)
    assert stable_table_id("db", "t") == expected
    assert stable_table_id("db", "t") != stable_table_id("db", "u")
    assert 0 <= stable_table_id("db", "t") < 2 ** 63


def test_tables_from_catalog_views_get_declared_types(spark):
    from lakeshift.operators.outcomes import ledger_state_rebuild
    from lakeshift.sources.tables import SCHEMAS, Tables

    from conftest import data_dir

    spark.read.parquet(f"{data_dir('odd')}/clone_outcomes.parquet").createOrReplaceTempView("ops_outcomes")
    t = Tables.from_catalog(spark, {"clone_outcomes": "ops_outcomes"})
    assert t.clone_outcomes.schema == SCHEMAS["clone_outcomes"]
    assert ledger_state_rebuild(t).count() > 0


def test_paths_are_looked_up_together_whatever_their_names(spark, scratch_dir):
    fs = FileSystem(spark)
    names = ["plain", "user@host/k=v", "a b", "c,d", "e{f,g}", "h*", "ü", "50%", ".hidden", "x..y"]
    for name in names:
        os.makedirs(f"{scratch_dir}/{name}")
    here = [f"{scratch_dir}/{name}" for name in names] + [f"file:{scratch_dir}/plain", f"file://{scratch_dir}/plain/"]
    gone = [f"{scratch_dir}/{name}" for name in ("plai", "plain/x", "h", "e", "user@host/k")]
    assert fs.existing(here + gone) == set(here)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in here + gone:
        qualified = path(name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path(name)).toString()
        assert (fs.qualify(name), fs.uri(name)) == (qualified, path(qualified).toUri().toString())
