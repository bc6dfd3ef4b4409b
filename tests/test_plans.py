"""Physical plan shapes: no cartesian or nested-loop joins, filters at the scan."""

import pytest
import lakeshift.operators.inventory as inventory
import lakeshift.operators.outcomes as outcomes
import lakeshift.operators.plan as plan
import lakeshift.operators.storage as storage

from conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    occupied = physical(inventory.occupied_targets_query(spark, data_dir("sf0.001")))
    assert "StringContains(path,://uc-managed@)" in occupied
    reconcile = physical(outcomes.reconcile_counts_query(spark, data_dir("sf0.001")))
    assert "IsNull(error_reason)" in reconcile


def test_scans_read_only_needed_columns(spark):
    text = physical(outcomes.run_label_reuse_query(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<table_name:string,run_date:string,run_time:timestamp>" in text
