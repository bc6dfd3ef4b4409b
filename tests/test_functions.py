"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F
from lakeshift.functions.errors import classify_message, error_action, error_class
from lakeshift.functions.locations import location_parts, target_location
from lakeshift.functions.names import equals_loosely, name_token
from lakeshift.functions.paths import ancestors, folders, is_data_file

H = "acct.dfs.core.windows.net"


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("location, expected", [
    (f"abfss://raw@{H}/a/b", f"abfss://new@{H}/raw/a/b"),
    (f"abfss://raw@{H}", f"abfss://new@{H}/raw"),
    (f"abfss://raw@{H}/a/my.network/t", f"abfss://new@{H}/raw/a/my.network/t"),
    (f"abfss://raw@{H}/a/x@y/t", f"abfss://new@{H}/raw/a/x@y/t"),
    (f"abfss://new@{H}/raw/a", None),
    (f"abfss://NEW@{H}/raw/a", None),
    ("s3://bucket/t", None),
    ("dbfs:/user/hive/warehouse/t", None),
    ("", None),
    (None, None),
])
def test_target_location(spark, location, expected):
    assert one(spark, lambda c: target_location(c, "new"), location) == expected


def test_location_parts(spark):
    row = one(spark, location_parts, f"abfss://raw@{H}/a/b.net/x")
    assert (row.scheme, row.container, row.account, row.host, row.path, row.parsed) == (
        "abfss", "raw", "acct", "dfs.core.windows.net", "/a/b.net/x", True)
    assert one(spark, location_parts, f"abfss://raw@{H}").path == ""
    bad = one(spark, location_parts, "s3://bucket/t")
    assert bad.parsed is False and bad.container is None


@pytest.mark.parametrize("raw, token", [
    ("Middle-East", "middle_east"), ("middle_east", "middle_east"), ("df-1 ", "df_1 "), ("DF-3", "df_3"),
])
def test_name_token(spark, raw, token):
    assert one(spark, name_token, raw) == token


def test_equals_loosely(spark):
    rows = spark.createDataFrame([("Non-Enterprise",), ("non-enterprise  ",), (" Non-Enterprise",), (None,)], "v string")
    got = [r[0] for r in rows.select(equals_loosely(F.col("v"), "Non-Enterprise")).collect()]
    assert got == [True, True, False, None]


@pytest.mark.parametrize("message, cls, action", [
    ("Tried to clone a version of the table where files have been deleted manually or by VACUUM. v3",
     "deleted_source_files", "repair_source"),
    ("tried to clone a version of the table where files have been deleted manually or by VACUUM", "other", "fail"),
    ("Changing column mapping mode from name to none", "column_mapping_change", "reset_target"),
    ("java.util.concurrent.ExecutionException: java.io.FileNotFoundException: x", "target_file_missing", "reset_target"),
    ("A concurrent transaction has written new data since the current transaction read the table at v1",
     "concurrent_write", "reset_target"),
    ("A concurrent transaction has written new data since the current transaction read the table.", "other", "fail"),
    ("Permission denied", "other", "fail"),
])
def test_error_rules(spark, message, cls, action):
    assert one(spark, error_class, message) == cls
    assert one(spark, error_action, message) == action
    assert classify_message(message) == (cls, action)


def test_spark_missing_file_is_recognised():
    assert classify_message("[FAILED_READ_FILE.FILE_NOT_EXIST] File x does not exist")[1] == "repair_source"


def test_ancestors_turn_prefix_tests_into_equality(spark):
    got = one(spark, ancestors, "abfss://c@h/x/y.parquet")
    assert got == ["abfss:", "abfss:/", "abfss://c@h", "abfss://c@h/x"]
    assert one(spark, ancestors, "noslash") == []


@pytest.mark.parametrize("relative, expected", [
    ("part-0.parquet", True), ("load_date=2024-01-01/part-0.parquet", True), ("_delta_log/0.json", False),
    ("_SUCCESS", False), (".hidden/part-0.parquet", False), ("a/_tmp/part.parquet", False),
    ("part-0.parquet.crc", False), (".part-0.parquet", False),
])
def test_data_file_pattern(spark, relative, expected):
    assert one(spark, is_data_file, relative) is expected


def test_folders(spark):
    got = one(spark, folders, "abfss://c@h/a/b/f.parquet")
    assert [(f.folder, f.depth) for f in got] == [("abfss://c@h", 0), ("abfss://c@h/a", 1), ("abfss://c@h/a/b", 2)]
    assert one(spark, folders, "/local/path/f") == []


def test_ancestors_at_chosen_depths(spark):
    got = one(spark, lambda c: ancestors(c, [3, 9]), "abfss://c@h/x/y.parquet")
    assert got == ["abfss://c@h"]
    assert one(spark, lambda c: ancestors(c, []), "abfss://c@h/x") == []
