"""Reference SQL (DuckDB) for the cutover statements with default parameters."""

from lakeshift.operators.inventory import LOCATION_REGEX
from lakeshift.operators.outcomes import LATEST_SQL
from lakeshift.operators.plan_sql import EMPTY_DATABASES_SQL, RELOCATION_PROGRESS_SQL


def _ident(expr: str) -> str:
    return f"'`' || replace({expr}, '`', '``') || '`'"


def _literal(expr: str) -> str:
    return f"'''' || regexp_replace({expr}, '([\\\\''])', '\\\\\\1', 'g') || ''''"


_DB = "split_part(table_name, '.', 1)"
_TBL = "substr(table_name, strpos(table_name, '.') + 1)"

COPIED_SQL = f"SELECT * FROM ({LATEST_SQL}) WHERE status = 'copied'"

TABLE_CUTOVER_SQL = f"""
SELECT table_key AS table_name, target_location,
  'ALTER TABLE ' || {_ident(_DB)} || '.' || {_ident(_TBL)} || ' SET LOCATION ' || {_literal('target_location')} AS statement
FROM ({COPIED_SQL}) WHERE target_location <> ''
"""

CUTOVER_DATABASES_SQL = f"""
SELECT lower(db_name) AS db_name, min(CASE WHEN db_location <> '' THEN db_location END) AS db_location,
  count(*) AS n_copied
FROM ({COPIED_SQL}) GROUP BY 1
"""

_DB_TARGET = f"""CASE WHEN regexp_full_match(db_location, '{LOCATION_REGEX}')
  AND lower(regexp_extract(db_location, '{LOCATION_REGEX}', 2)) <> 'uc-managed'
  THEN regexp_extract(db_location, '{LOCATION_REGEX}', 1) || '://uc-managed@'
    || regexp_extract(db_location, '{LOCATION_REGEX}', 3) || '.'
    || regexp_extract(db_location, '{LOCATION_REGEX}', 4) || '/'
    || regexp_extract(db_location, '{LOCATION_REGEX}', 2)
    || regexp_extract(db_location, '{LOCATION_REGEX}', 5) END"""

DATABASE_CUTOVER_SQL = f"""
WITH c AS (SELECT db_name, 'copied' AS origin, db_location FROM ({CUTOVER_DATABASES_SQL})),
e AS (SELECT DISTINCT ON (lower(db_name)) lower(db_name) AS db_name, 'empty' AS origin, db_location
      FROM ({EMPTY_DATABASES_SQL}) WHERE lower(db_name) NOT IN (SELECT db_name FROM c)),
a AS (SELECT * FROM c UNION ALL SELECT * FROM e),
t AS (SELECT *, {_DB_TARGET} AS target_location FROM a)
SELECT db_name, origin, db_location, target_location,
  CASE WHEN target_location IS NOT NULL THEN
    'ALTER DATABASE ' || {_ident('db_name')} || ' SET LOCATION ' || {_literal('target_location')} END AS statement
FROM t
"""

PARTITION_CUTOVER_STATEMENTS_SQL = f"""
WITH c AS (SELECT table_key, table_name, target_location FROM ({COPIED_SQL}) WHERE target_location <> ''),
k AS (SELECT DISTINCT table_id, lower(db_name || '.' || table_name) AS table_key FROM catalog_tables
      WHERE len(partition_columns) > 0),
p AS (SELECT DISTINCT table_id, partition_path FROM file_manifest WHERE partition_path IS NOT NULL),
j AS (SELECT DISTINCT c.table_key, c.table_name, c.target_location, p.partition_path
      FROM c JOIN k ON c.table_key = k.table_key JOIN p ON k.table_id = p.table_id),
s AS (
  SELECT j.*, (
    SELECT string_agg(split_part(kv, '=', 1) || '=' || {_literal("substr(kv, strpos(kv, '=') + 1)")}, ', ' ORDER BY i)
    FROM (SELECT unnest(string_split(j.partition_path, '/')) AS kv, generate_subscripts(string_split(j.partition_path, '/'), 1) AS i)
  ) AS spec
  FROM j
)
SELECT DISTINCT table_key AS table_name, partition_path,
  'ALTER TABLE ' || {_ident(_DB)} || '.' || {_ident(_TBL)} || ' PARTITION (' || spec || ') SET LOCATION '
    || {_literal("target_location || '/' || partition_path")} AS statement
FROM s
"""

CUTOVER_PLAN_SQL = f"""
WITH p AS (SELECT lower(db_name) AS db, bool_and(ready) AS ready FROM ({RELOCATION_PROGRESS_SQL}) GROUP BY 1)
SELECT 'table' AS kind, table_name AS object_name, statement, true AS ready FROM ({TABLE_CUTOVER_SQL})
UNION ALL
SELECT 'database', d.db_name, d.statement, p.ready
FROM ({DATABASE_CUTOVER_SQL}) d LEFT JOIN p ON d.db_name = p.db
"""
