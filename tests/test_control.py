"""Control-table ingest writes clean rows and quarantined rows apart."""

from lakeshift.operators.control import control_table_problems, write_ingest
from lakeshift.sources.tables import Tables

from conftest import data_dir


def test_clean_and_quarantined_rows_partition_each_table(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    paths = write_ingest(t, scratch_dir)
    problems = spark.read.parquet(paths["quarantine"])
    assert problems.count() == control_table_problems(t).count() > 0
    for table, key in (("data_asset", "id"), ("data_asset_config", "config_id"), ("sector_master", "id")):
        clean = spark.read.parquet(paths[table])
        bad_ids = {r.row_id for r in problems.filter(f"source_table = '{table}'").collect()}
        clean_ids = {r[0] for r in clean.select(key).collect()}
        assert not (bad_ids & clean_ids)
        assert clean.count() + len(bad_ids) == getattr(t, table).count()
