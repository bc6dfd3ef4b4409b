"""Analytics over the outcome log of copy runs: ledger state, retries, reports.

The outcome log has one row per table attempt. A table is identified by its
lower-cased qualified name. Its current state is its latest row: greatest
``run_time``, then greatest ``recorded_at``, so a row recorded late never beats a
row of a later run.

"Latest row per table" is a grouped ``max`` over a struct whose first fields are the
two stamps. That is a hash aggregate with map-side partial aggregation: a table with
a third of all rows is reduced inside each input task before the shuffle, and no
window sort over a hot key is needed.

Exact repeats are removed on slim rows: only the columns a question needs plus a
32-byte digest of the whole row, so error texts of several kilobytes are never
shuffled just to find duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.errors import error_action, error_class
from lakeshift.functions.rows import row_digest
from lakeshift.functions.status import counts_differ, is_copied, is_skipped, outcome_status
from lakeshift.sources.tables import OUTCOME_SCHEMA, Tables

OUTCOME_COLUMNS = tuple(OUTCOME_SCHEMA.fieldNames())
RETRY_KEYWORD = "uncloned"
LATE_AFTER = "INTERVAL 24 HOURS"


def table_key() -> Column:
    return F.lower("table_name")


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Exact repeated rows counted once (whole rows kept)."""
    return outcomes.distinct()


def distinct_slim(outcomes: DataFrame, *columns) -> DataFrame:
    """Distinct rows reduced to ``columns``: one row per distinct whole row."""
    return outcomes.select(*columns, row_digest(OUTCOME_SCHEMA).alias("_row")).distinct().drop("_row")


def latest_rows(outcomes: DataFrame, *, within_run: bool = False) -> DataFrame:
    """The latest row of each table (of each run and table when ``within_run``).

    Returns the outcome columns plus ``table_key`` and ``status``. Ties on both
    stamps resolve deterministically on the remaining columns.
    """
    order = ("recorded_at",) if within_run else ("run_time", "recorded_at")
    rest = [c for c in OUTCOME_COLUMNS if c not in order]
    keys = [table_key().alias("table_key")] + ([F.col("run_time")] if within_run else [])
    latest = outcomes.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("r"))
    cols = ["table_key"] + [F.col(f"r.{c}").alias(c) for c in OUTCOME_COLUMNS]
    return latest.select(*cols).withColumn("status", outcome_status())


def ledger_state_rebuild(t: Tables) -> DataFrame:
    return latest_rows(t.clone_outcomes).select(
        F.col("table_key").alias("table_name"), F.lower("db_name").alias("db_name"), "status",
        "run_date", "run_time", "source_count", "target_count", "error_reason",
    )


def outcomes_of_run(outcomes: DataFrame, run_time) -> DataFrame:
    """Rows of one run; ``run_time`` is a timestamp or None for the latest run."""
    if run_time is None:
        last = outcomes.agg(F.max("run_time").alias("_run"))
        return outcomes.join(F.broadcast(last), outcomes.run_time == last._run).drop("_run")
    return outcomes.filter(F.col("run_time") == F.lit(run_time).cast("timestamp"))


def build_ledgers(t: Tables, run_time=None) -> DataFrame:
    rows = distinct_outcomes(outcomes_of_run(t.clone_outcomes, run_time))
    return rows.withColumn("status", outcome_status()).filter(F.col("status") != "skipped").select(
        F.when(F.col("status") == "copied", F.lit("success")).otherwise(F.lit("failure")).alias("ledger"),
        "db_name", "table_name", "source_location", "target_location", "source_count", "target_count",
        "error_reason", "run_date", "run_time", "recorded_at",
    )


def default_run_label(outcomes: DataFrame) -> str | None:
    """Label of the latest run (smallest label when a run carries several)."""
    row = outcomes.groupBy("run_time").agg(F.min("run_date").alias("run_date")).orderBy(
        F.col("run_time").desc()
    ).first()
    return None if row is None else row["run_date"]


def retry_selection(t: Tables, run_label: str | None = None, databases=None,
                    tables_to_clone: str = RETRY_KEYWORD) -> DataFrame:
    """Tables whose current state is a failure recorded under ``run_label``.

    Only ``tables_to_clone`` equal to 'uncloned' in any case (untrimmed) selects a
    retry; any other value means a full run and gives no rows.
    """
    state = ledger_state_rebuild(t)
    if tables_to_clone is None or tables_to_clone.lower() != RETRY_KEYWORD:
        return state.select("table_name", "db_name").limit(0)
    if run_label is None:
        run_label = default_run_label(t.clone_outcomes)
    chosen = state.filter((F.col("status") == "failed") & (F.col("run_date") == F.lit(run_label)))
    if databases is not None:
        wanted = t.spark.createDataFrame([(d.lower(),) for d in databases], "db_key string")
        chosen = chosen.join(F.broadcast(wanted), chosen.db_name == wanted.db_key, "left_semi")
    return chosen.select("table_name", "db_name")


def success_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(is_copied())


def merge_retry(t: Tables, run_time=None) -> DataFrame:
    """Latest success per table at or before ``run_time`` (default: latest run)."""
    outcomes = t.clone_outcomes
    if run_time is None:
        cutoff = outcomes.agg(F.max("run_time").alias("_cut"))
        rows = success_rows(outcomes).join(F.broadcast(cutoff), F.col("run_time") <= F.col("_cut")).drop("_cut")
    else:
        rows = success_rows(outcomes).filter(F.col("run_time") <= F.lit(run_time).cast("timestamp"))
    return latest_rows(rows).select(
        F.col("table_key").alias("table_name"), F.lower("db_name").alias("db_name"),
        "run_date", "run_time", "source_count", "target_count",
    )


def run_report(t: Tables, run_date: str | None = None, run_time=None, databases=None) -> DataFrame:
    """One run's rows, as stored, split into success and failure; skipped left out."""
    outcomes = t.clone_outcomes
    rows = outcomes_of_run(outcomes, run_time)
    if run_date is None:
        label = rows.agg(F.min("run_date").alias("_label"))
        rows = rows.join(F.broadcast(label), rows.run_date == label._label).drop("_label")
    else:
        rows = rows.filter(F.col("run_date") == F.lit(run_date))
    if databases is not None:
        rows = rows.filter(F.col("db_name").isin(list(databases)))
    counts_equal = (
        F.col("source_count").isNotNull() & F.col("target_count").isNotNull()
        & (F.col("source_count") == F.col("target_count"))
    )
    return rows.filter(~is_skipped()).select(
        F.when(F.col("error_reason").isNull() & counts_equal, F.lit("success")).otherwise(F.lit("failure")).alias("ledger"),
        "db_name", "table_name", "source_count", "target_count", "error_reason", "recorded_at",
    )


def database_summary(t: Tables) -> DataFrame:
    per_table = latest_rows(t.clone_outcomes, within_run=True)
    return per_table.groupBy("run_time", F.lower("db_name").alias("db_name")).agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.count_if(F.col("status") == "copied").alias("n_copied"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "skipped").alias("n_skipped"),
    )


def reconcile_counts(t: Tables) -> DataFrame:
    rows = t.clone_outcomes.filter(F.col("error_reason").isNull() & (F.col("source_location") != ""))
    match = F.coalesce(F.col("source_count") == F.col("target_count"), F.lit(False))
    return rows.select(
        table_key().alias("table_name"), "run_time", "recorded_at", "source_count", "target_count",
        match.alias("counts_match"), (F.col("target_count") - F.col("source_count")).alias("difference"),
    ).distinct()


def count_mismatch_tables(t: Tables) -> DataFrame:
    latest = latest_rows(t.clone_outcomes)
    keep = F.col("error_reason").isNull() & (F.col("source_location") != "") & counts_differ()
    return latest.filter(keep).select(
        F.col("table_key").alias("table_name"), F.lower("db_name").alias("db_name"), "run_time",
        "source_count", "target_count", (F.col("target_count") - F.col("source_count")).alias("difference"),
    )


def duplicate_success_rows(t: Tables) -> DataFrame:
    rows = distinct_slim(success_rows(t.clone_outcomes), "table_name", "run_time")
    return (
        rows.groupBy(table_key().alias("table_name"))
        .agg(
            F.count(F.lit(1)).alias("n_success_rows"), F.countDistinct("run_time").alias("n_runs"),
            F.min("run_time").alias("first_success"), F.max("run_time").alias("last_success"),
        )
        .filter(F.col("n_success_rows") >= 2)
    )


def _history(outcomes: DataFrame) -> DataFrame:
    """Per table: distinct attempts, runs, failures, first and last run, latest row."""
    slim = distinct_slim(
        outcomes.withColumn("status", outcome_status()), table_key().alias("table_name"), "run_time", "status"
    )
    counts = slim.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.countDistinct("run_time").alias("n_runs"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.min("run_time").alias("first_run"),
        F.max("run_time").alias("last_run"),
        F.max(F.when(F.col("status") == "failed", F.col("run_time"))).alias("last_failure"),
    )
    latest = latest_rows(outcomes).select(
        F.col("table_key").alias("table_name"),
        F.struct("run_time", "recorded_at", "status").alias("latest"),
    )
    return counts.join(latest, "table_name")


def attempt_history(t: Tables) -> DataFrame:
    return _history(t.clone_outcomes).select(
        "table_name", "n_attempts", "n_runs", "n_failed", "first_run", "last_run",
        F.col("latest.status").alias("final_status"),
    )


def stale_failures(t: Tables) -> DataFrame:
    return _history(t.clone_outcomes).filter(
        (F.col("latest.status") == "copied") & (F.col("n_failed") > 0)
    ).select(
        "table_name", "last_failure", F.col("latest.run_time").alias("last_success"),
        F.col("n_failed").alias("n_failures"),
    )


def run_history_summary(t: Tables) -> DataFrame:
    rows = distinct_slim(
        t.clone_outcomes.withColumn("status", outcome_status()),
        "run_time", "run_date", "table_name", "status", "target_count", "recorded_at",
    )
    late = F.col("recorded_at") >= F.col("run_time") + F.expr(LATE_AFTER)
    return rows.groupBy("run_time").agg(
        F.array_sort(F.collect_set("run_date")).alias("run_dates"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(table_key()).alias("n_tables"),
        F.count_if(F.col("status") == "copied").alias("n_copied"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "skipped").alias("n_skipped"),
        F.sum(F.when(F.col("status") == "copied", F.col("target_count"))).alias("rows_copied"),
        F.count_if(late).alias("n_late"),
    )


def next_runs(outcomes: DataFrame) -> DataFrame:
    """Each run start with the start of the following run.

    The window runs over the distinct run starts only, one row per run, which is the
    small dimension of the log; the outcome rows themselves are never sorted.
    """
    runs = outcomes.select("run_time").distinct()
    return runs.select(
        F.col("run_time").alias("_run"), F.lead("run_time").over(Window.orderBy("run_time")).alias("next_run")
    )


def late_outcome_rows(t: Tables) -> DataFrame:
    outcomes = t.clone_outcomes
    rows = outcomes.select("table_name", "run_time", "recorded_at")
    runs = next_runs(outcomes)
    joined = rows.join(runs, rows.run_time == runs._run)
    lag = F.floor((F.unix_micros("recorded_at") - F.unix_micros("run_time")) / F.lit(60_000_000)).cast("bigint")
    return joined.filter(F.col("next_run").isNotNull() & (F.col("recorded_at") > F.col("next_run"))).select(
        "table_name", "run_time", "recorded_at", "next_run", lag.alias("lag_minutes")
    ).distinct()


def run_label_reuse(t: Tables) -> DataFrame:
    return (
        t.clone_outcomes.groupBy("run_date")
        .agg(
            F.array_sort(F.collect_set("run_time")).alias("run_times"),
            F.countDistinct(table_key()).alias("n_tables"),
        )
        .withColumn("n_runs", F.size("run_times").cast("bigint"))
        .filter(F.col("n_runs") >= 2)
        .select("run_date", "n_runs", "run_times", "n_tables")
    )


def classify_errors(t: Tables) -> DataFrame:
    messages = t.clone_outcomes.select("error_reason").filter(F.col("error_reason").isNotNull()).distinct()
    return messages.select(
        "error_reason", error_class(F.col("error_reason")).alias("error_class"),
        error_action(F.col("error_reason")).alias("action"),
    )


def failure_breakdown(t: Tables) -> DataFrame:
    failed = ledger_state_rebuild(t).filter(F.col("status") == "failed")
    cls = F.when(F.col("error_reason").isNull(), F.lit("count_mismatch")).otherwise(error_class(F.col("error_reason")))
    return (
        failed.withColumn("error_class", cls)
        .groupBy("db_name", "error_class")
        .agg(
            F.count(F.lit(1)).alias("n_tables"),
            F.count_if(~F.col("error_class").isin("other", "count_mismatch")).alias("n_recoverable"),
        )
    )


def ledger_state_rebuild_query(spark: SparkSession, root: str) -> DataFrame:
    return ledger_state_rebuild(Tables(spark, root))


def build_ledgers_query(spark: SparkSession, root: str) -> DataFrame:
    return build_ledgers(Tables(spark, root))


def retry_selection_query(spark: SparkSession, root: str) -> DataFrame:
    return retry_selection(Tables(spark, root))


def merge_retry_query(spark: SparkSession, root: str) -> DataFrame:
    return merge_retry(Tables(spark, root))


def run_report_query(spark: SparkSession, root: str) -> DataFrame:
    return run_report(Tables(spark, root))


def database_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return database_summary(Tables(spark, root))


def reconcile_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_counts(Tables(spark, root))


def count_mismatch_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return count_mismatch_tables(Tables(spark, root))


def duplicate_success_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_success_rows(Tables(spark, root))


def stale_failures_query(spark: SparkSession, root: str) -> DataFrame:
    return stale_failures(Tables(spark, root))


def attempt_history_query(spark: SparkSession, root: str) -> DataFrame:
    return attempt_history(Tables(spark, root))


def run_history_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return run_history_summary(Tables(spark, root))


def late_outcome_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return late_outcome_rows(Tables(spark, root))


def run_label_reuse_query(spark: SparkSession, root: str) -> DataFrame:
    return run_label_reuse(Tables(spark, root))


def classify_errors_query(spark: SparkSession, root: str) -> DataFrame:
    return classify_errors(Tables(spark, root))


def failure_breakdown_query(spark: SparkSession, root: str) -> DataFrame:
    return failure_breakdown(Tables(spark, root))


# Reference SQL (DuckDB) over the outcome log, with default parameters.
STATUS_SQL = """CASE
  WHEN error_reason IS NULL AND source_location = '' THEN 'skipped'
  WHEN error_reason IS NULL AND source_location <> '' AND source_count IS NOT NULL
       AND target_count IS NOT NULL AND source_count = target_count THEN 'copied'
  ELSE 'failed' END"""

# Ties on the two stamps resolve on the remaining columns, largest first.
TIE_BREAK_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in OUTCOME_COLUMNS if c not in ("run_time", "recorded_at")
)

LATEST_SQL = f"""
SELECT * FROM (
  SELECT *, lower(table_name) AS table_key, {STATUS_SQL} AS status,
    row_number() OVER (PARTITION BY lower(table_name)
                       ORDER BY run_time DESC, recorded_at DESC, {TIE_BREAK_SQL}) AS rn
  FROM (SELECT DISTINCT * FROM clone_outcomes)
) WHERE rn = 1
"""

LEDGER_STATE_REBUILD_SQL = f"""
SELECT table_key AS table_name, lower(db_name) AS db_name, status, run_date, run_time,
       source_count, target_count, error_reason
FROM ({LATEST_SQL})
"""

BUILD_LEDGERS_SQL = f"""
SELECT CASE WHEN status = 'copied' THEN 'success' ELSE 'failure' END AS ledger,
  db_name, table_name, source_location, target_location, source_count, target_count,
  error_reason, run_date, run_time, recorded_at
FROM (SELECT DISTINCT *, {STATUS_SQL} AS status FROM clone_outcomes
      WHERE run_time = (SELECT max(run_time) FROM clone_outcomes))
WHERE status <> 'skipped'
"""

RETRY_SELECTION_SQL = f"""
WITH label AS (
  SELECT min(run_date) AS l FROM clone_outcomes WHERE run_time = (SELECT max(run_time) FROM clone_outcomes)
)
SELECT table_name, db_name FROM ({LEDGER_STATE_REBUILD_SQL})
WHERE status = 'failed' AND run_date = (SELECT l FROM label)
"""

MERGE_RETRY_SQL = f"""
SELECT table_key AS table_name, lower(db_name) AS db_name, run_date, run_time, source_count, target_count
FROM (
  SELECT *, lower(table_name) AS table_key, row_number() OVER (
    PARTITION BY lower(table_name) ORDER BY run_time DESC, recorded_at DESC, {TIE_BREAK_SQL}) AS rn
  FROM (SELECT DISTINCT * FROM clone_outcomes)
  WHERE {STATUS_SQL} = 'copied' AND run_time <= (SELECT max(run_time) FROM clone_outcomes)
) WHERE rn = 1
"""

RUN_REPORT_SQL = """
WITH run AS (SELECT max(run_time) AS t FROM clone_outcomes),
label AS (SELECT min(run_date) AS l FROM clone_outcomes WHERE run_time = (SELECT t FROM run))
SELECT CASE WHEN error_reason IS NULL AND source_count IS NOT NULL AND target_count IS NOT NULL
            AND source_count = target_count THEN 'success' ELSE 'failure' END AS ledger,
  db_name, table_name, source_count, target_count, error_reason, recorded_at
FROM clone_outcomes
WHERE run_time = (SELECT t FROM run) AND run_date = (SELECT l FROM label)
  AND NOT (error_reason IS NULL AND source_location = '')
"""

DATABASE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_time, lower(table_name)
                               ORDER BY recorded_at DESC, {TIE_BREAK_SQL}) AS rn
  FROM (SELECT DISTINCT *, {STATUS_SQL} AS status FROM clone_outcomes)
)
SELECT run_time, lower(db_name) AS db_name, count(*) AS n_tables,
  count(*) FILTER (WHERE status = 'copied') AS n_copied,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  count(*) FILTER (WHERE status = 'skipped') AS n_skipped
FROM r WHERE rn = 1 GROUP BY ALL
"""

RECONCILE_COUNTS_SQL = """
SELECT DISTINCT lower(table_name) AS table_name, run_time, recorded_at, source_count, target_count,
  coalesce(source_count = target_count, false) AS counts_match, target_count - source_count AS difference
FROM clone_outcomes WHERE error_reason IS NULL AND source_location <> ''
"""

COUNT_MISMATCH_TABLES_SQL = f"""
SELECT table_key AS table_name, lower(db_name) AS db_name, run_time, source_count, target_count,
  target_count - source_count AS difference
FROM ({LATEST_SQL})
WHERE error_reason IS NULL AND source_location <> '' AND source_count IS NOT NULL
  AND target_count IS NOT NULL AND source_count <> target_count
"""

DUPLICATE_SUCCESS_ROWS_SQL = f"""
SELECT lower(table_name) AS table_name, count(*) AS n_success_rows, count(DISTINCT run_time) AS n_runs,
  min(run_time) AS first_success, max(run_time) AS last_success
FROM (SELECT DISTINCT * FROM clone_outcomes) WHERE {STATUS_SQL} = 'copied'
GROUP BY 1 HAVING count(*) >= 2
"""

ATTEMPT_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT *, lower(table_name) AS table_key, {STATUS_SQL} AS status FROM clone_outcomes),
h AS (
  SELECT table_key, count(*) AS n_attempts, count(DISTINCT run_time) AS n_runs,
    count(*) FILTER (WHERE status = 'failed') AS n_failed, min(run_time) AS first_run,
    max(run_time) AS last_run
  FROM d GROUP BY 1
)
SELECT h.table_key AS table_name, n_attempts, n_runs, n_failed, first_run, last_run, l.status AS final_status
FROM h JOIN ({LATEST_SQL}) l ON h.table_key = l.table_key
"""

STALE_FAILURES_SQL = f"""
WITH d AS (SELECT DISTINCT *, lower(table_name) AS table_key, {STATUS_SQL} AS status FROM clone_outcomes),
f AS (SELECT table_key, max(run_time) AS last_failure, count(*) AS n_failures FROM d WHERE status = 'failed' GROUP BY 1)
SELECT l.table_key AS table_name, f.last_failure, l.run_time AS last_success, f.n_failures
FROM ({LATEST_SQL}) l JOIN f ON l.table_key = f.table_key WHERE l.status = 'copied'
"""

RUN_HISTORY_SUMMARY_SQL = f"""
SELECT run_time, list_sort(list(DISTINCT run_date)) AS run_dates, count(*) AS n_rows,
  count(DISTINCT lower(table_name)) AS n_tables,
  count(*) FILTER (WHERE status = 'copied') AS n_copied,
  count(*) FILTER (WHERE status = 'failed') AS n_failed,
  count(*) FILTER (WHERE status = 'skipped') AS n_skipped,
  CAST(sum(target_count) FILTER (WHERE status = 'copied') AS BIGINT) AS rows_copied,
  count(*) FILTER (WHERE recorded_at >= run_time + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT *, {STATUS_SQL} AS status FROM clone_outcomes) GROUP BY run_time
"""

LATE_OUTCOME_ROWS_SQL = """
WITH runs AS (SELECT run_time, lead(run_time) OVER (ORDER BY run_time) AS next_run
              FROM (SELECT DISTINCT run_time FROM clone_outcomes))
SELECT DISTINCT o.table_name, o.run_time, o.recorded_at, r.next_run,
  CAST(floor((epoch_us(o.recorded_at) - epoch_us(o.run_time)) / 60000000) AS BIGINT) AS lag_minutes
FROM clone_outcomes o JOIN runs r ON o.run_time = r.run_time
WHERE r.next_run IS NOT NULL AND o.recorded_at > r.next_run
"""

RUN_LABEL_REUSE_SQL = """
SELECT run_date, count(DISTINCT run_time) AS n_runs, list_sort(list(DISTINCT run_time)) AS run_times,
  count(DISTINCT lower(table_name)) AS n_tables
FROM clone_outcomes GROUP BY run_date HAVING count(DISTINCT run_time) >= 2
"""

ERROR_CLASS_SQL = """CASE
  WHEN contains(error_reason, 'Tried to clone a version of the table where files have been deleted manually or by VACUUM') THEN 'deleted_source_files'
  WHEN contains(error_reason, 'Changing column mapping mode from') THEN 'column_mapping_change'
  WHEN contains(error_reason, 'java.util.concurrent.ExecutionException: java.io.FileNotFoundException') THEN 'target_file_missing'
  WHEN contains(error_reason, 'A concurrent transaction has written new data since the current transaction read the table ') THEN 'concurrent_write'
  ELSE 'other' END"""

CLASSIFY_ERRORS_SQL = f"""
SELECT error_reason, {ERROR_CLASS_SQL} AS error_class,
  CASE {ERROR_CLASS_SQL} WHEN 'deleted_source_files' THEN 'repair_source' WHEN 'other' THEN 'fail'
       ELSE 'reset_target' END AS action
FROM (SELECT DISTINCT error_reason FROM clone_outcomes WHERE error_reason IS NOT NULL)
"""

FAILURE_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT db_name, CASE WHEN error_reason IS NULL THEN 'count_mismatch' ELSE {ERROR_CLASS_SQL} END AS error_class
  FROM ({LEDGER_STATE_REBUILD_SQL}) WHERE status = 'failed'
)
SELECT db_name, error_class, count(*) AS n_tables,
  count(*) FILTER (WHERE error_class NOT IN ('other', 'count_mismatch')) AS n_recoverable
FROM f GROUP BY ALL
"""
