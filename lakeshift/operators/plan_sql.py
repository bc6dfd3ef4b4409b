"""Reference SQL (DuckDB) for the planning operators with default parameters."""

from lakeshift.operators.inventory import LOCATION_REGEX
from lakeshift.operators.outcomes import LEDGER_STATE_REBUILD_SQL
from lakeshift.operators.scope import SCOPE_DISCOVERY_SQL

EXISTING_DATABASES_SQL = f"SELECT db_name AS db_key FROM ({SCOPE_DISCOVERY_SQL}) WHERE in_catalog"

RELOCATION_PLAN_SQL = f"""
WITH c AS (
  SELECT DISTINCT * FROM catalog_tables
  WHERE NOT is_temporary AND starts_with(lower(table_name), 'tbl_')
    AND lower(db_name) IN ({EXISTING_DATABASES_SQL})
),
p AS (
  SELECT c.*, regexp_full_match(coalesce(table_location, ''), '{LOCATION_REGEX}') AS ok,
    regexp_extract(table_location, '{LOCATION_REGEX}', ['scheme', 'container', 'account', 'host', 'path']) AS m
  FROM c
),
r AS (
  SELECT db_name || '.' || table_name AS table_name, db_name, table_location AS source_location,
    CASE WHEN describe_error IS NOT NULL OR table_format IS NULL THEN 'describe_error'
         WHEN lower(trim(table_format)) NOT IN ('delta') THEN 'format'
         WHEN table_location IS NULL OR NOT ok THEN 'unmapped_location'
         WHEN lower(m.container) = 'uc-managed' THEN 'already_moved' END AS reason,
    m.scheme || '://uc-managed@' || m.account || '.' || m.host || '/' || m.container || m.path AS tgt
  FROM p
),
a AS (
  SELECT table_name, db_name, source_location,
    CASE WHEN reason IS NULL THEN tgt END AS target_location,
    CASE WHEN reason IS NULL THEN 'copy' WHEN reason IN ('format', 'already_moved') THEN 'skipped'
         ELSE 'failed' END AS action, reason
  FROM r
),
shared AS (SELECT target_location FROM a WHERE action = 'copy' GROUP BY 1 HAVING count(*) > 1)
SELECT table_name, db_name, source_location,
  CASE WHEN target_location IN (SELECT target_location FROM shared) THEN NULL ELSE target_location END AS target_location,
  CASE WHEN target_location IN (SELECT target_location FROM shared) THEN 'failed' ELSE action END AS action,
  CASE WHEN target_location IN (SELECT target_location FROM shared) THEN 'target_collision' ELSE reason END AS reason
FROM a
"""

EMPTY_DATABASES_SQL = f"""
WITH d AS (SELECT * FROM catalog_databases WHERE lower(db_name) IN ({EXISTING_DATABASES_SQL})),
t AS (SELECT DISTINCT * FROM catalog_tables WHERE NOT is_temporary)
SELECT d.db_name, d.db_location,
  (SELECT count(DISTINCT table_id) FROM t WHERE lower(t.db_name) = lower(d.db_name)) AS n_tables
FROM d
WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE lower(t.db_name) = lower(d.db_name)
    AND (NOT contains(lower(t.db_name), 'bronze') OR starts_with(lower(t.table_name), 'tbl_'))
)
"""

RELOCATION_PROGRESS_SQL = f"""
WITH p AS ({RELOCATION_PLAN_SQL}),
s AS ({LEDGER_STATE_REBUILD_SQL}),
j AS (SELECT p.db_name, p.action, s.status FROM p LEFT JOIN s ON lower(p.table_name) = s.table_name)
SELECT db_name,
  count(*) FILTER (WHERE action = 'copy') AS n_planned,
  count(*) FILTER (WHERE action <> 'copy') AS n_blocked,
  count(*) FILTER (WHERE action = 'copy' AND status = 'copied') AS n_copied,
  count(*) FILTER (WHERE action = 'copy' AND status = 'failed') AS n_failed,
  count(*) FILTER (WHERE action = 'copy' AND (status IS NULL OR status = 'skipped')) AS n_pending,
  count(*) FILTER (WHERE action = 'copy' AND status = 'copied') = count(*) FILTER (WHERE action = 'copy')
    AND count(*) FILTER (WHERE action <> 'copy') = 0 AS ready
FROM j GROUP BY db_name
"""

RESUME_INTERRUPTED_RUN_SQL = f"""
WITH run AS (SELECT max(run_time) AS t FROM clone_outcomes),
label AS (SELECT min(run_date) AS l FROM clone_outcomes WHERE run_time = (SELECT t FROM run)),
done AS (
  SELECT DISTINCT lower(table_name) AS k FROM clone_outcomes
  WHERE run_date = (SELECT l FROM label) AND run_time = (SELECT t FROM run)
    AND error_reason IS NULL AND source_location <> '' AND source_count IS NOT NULL
    AND target_count IS NOT NULL AND source_count = target_count
)
SELECT table_name, db_name, source_location, target_location
FROM ({RELOCATION_PLAN_SQL}) p
WHERE action = 'copy' AND lower(table_name) NOT IN (SELECT k FROM done)
"""
