"""Reference SQL (DuckDB) for the storage audits with default parameters."""

from lakeshift.operators.inventory import LOCATION_REGEX
from lakeshift.operators.outcomes import LATEST_SQL

MANIFEST_SQL = "SELECT DISTINCT * FROM file_manifest"
DATA_FILE_REGEX = r"^(([^/_.][^/]*)?/)*[^/_.][^/]*\.parquet$"

MISSING_FILES_SQL = f"""
SELECT file_path, table_id, table_location, size_bytes, manifest_at FROM ({MANIFEST_SQL}) m
WHERE file_path NOT IN (SELECT path FROM storage_listing)
"""

SOURCE_CHANGED_FILES_SQL = f"""
SELECT m.file_path, m.table_location, m.size_bytes AS manifest_size, m.modified_at AS manifest_modified,
  l.size_bytes AS listed_size, l.modified_at AS listed_modified
FROM ({MANIFEST_SQL}) m JOIN storage_listing l ON m.file_path = l.path
WHERE l.size_bytes <> m.size_bytes OR l.modified_at > m.manifest_at
"""

_TARGET = f"""CASE WHEN regexp_full_match(table_location, '{LOCATION_REGEX}')
  AND lower(regexp_extract(table_location, '{LOCATION_REGEX}', 2)) <> 'uc-managed'
  THEN regexp_extract(table_location, '{LOCATION_REGEX}', 1) || '://uc-managed@'
    || regexp_extract(table_location, '{LOCATION_REGEX}', 3) || '.'
    || regexp_extract(table_location, '{LOCATION_REGEX}', 4) || '/'
    || regexp_extract(table_location, '{LOCATION_REGEX}', 2)
    || regexp_extract(table_location, '{LOCATION_REGEX}', 5) END"""

COPIED_FILES_SQL = f"""
WITH loc AS (
  SELECT table_location, {_TARGET} AS target_location, count(DISTINCT file_path) AS n_source_files
  FROM file_manifest GROUP BY 1, 2
),
files AS (
  SELECT g.target_location, count(*) AS n, sum(l.size_bytes) AS b
  FROM (SELECT DISTINCT target_location FROM loc WHERE target_location IS NOT NULL) g
  JOIN storage_listing l ON starts_with(l.path, g.target_location || '/')
  WHERE regexp_full_match(substr(l.path, length(g.target_location) + 2), '{DATA_FILE_REGEX}')
  GROUP BY 1
)
SELECT loc.table_location, loc.target_location, loc.n_source_files,
  coalesce(files.n, 0) AS n_target_files, CAST(coalesce(files.b, 0) AS BIGINT) AS target_bytes
FROM loc LEFT JOIN files ON loc.target_location = files.target_location
WHERE loc.target_location IS NOT NULL
"""

MANIFEST_LISTING_DIFF_SQL = f"""
WITH m AS ({MANIFEST_SQL}),
c AS (
  SELECT m.table_location, count(*) AS n_manifest,
    count(*) FILTER (WHERE l.path IS NULL) AS n_missing,
    count(*) FILTER (WHERE l.path IS NOT NULL AND (l.size_bytes <> m.size_bytes OR l.modified_at <> m.modified_at)) AS n_changed
  FROM m LEFT JOIN storage_listing l ON m.file_path = l.path GROUP BY 1
),
n AS (
  SELECT c.table_location, count(*) AS n_new
  FROM c JOIN storage_listing l ON starts_with(l.path, c.table_location || '/')
  WHERE regexp_full_match(substr(l.path, length(c.table_location) + 2), '{DATA_FILE_REGEX}')
    AND l.path NOT IN (SELECT file_path FROM m)
  GROUP BY 1
)
SELECT c.table_location, n_manifest, n_missing, n_changed, coalesce(n.n_new, 0) AS n_new
FROM c LEFT JOIN n ON c.table_location = n.table_location
"""

FAILED_COPY_LEFTOVERS_SQL = f"""
WITH f AS (SELECT table_key AS table_name, target_location FROM ({LATEST_SQL})
           WHERE status = 'failed' AND target_location <> '')
SELECT f.table_name, f.target_location, count(*) AS n_files, CAST(sum(l.size_bytes) AS BIGINT) AS total_bytes,
  max(l.modified_at) AS newest
FROM f JOIN storage_listing l ON starts_with(l.path, f.target_location || '/')
GROUP BY 1, 2
"""

TRANSACTION_LOG_TABLES_SQL = """
WITH loc AS (
  SELECT table_location, bool_or(table_format IS NULL OR lower(trim(table_format)) <> 'delta') AS format_mismatch
  FROM catalog_tables WHERE NOT is_temporary AND table_location IS NOT NULL GROUP BY 1
)
SELECT loc.table_location, count(*) AS n_log_files, max(l.modified_at) AS latest_log, loc.format_mismatch
FROM loc JOIN storage_listing l ON starts_with(l.path, loc.table_location || '/_delta_log/')
GROUP BY loc.table_location, loc.format_mismatch
"""

CONTAINER_MOVE_VOLUME_SQL = f"""
SELECT regexp_extract(table_location, '{LOCATION_REGEX}', 2) AS container,
  count(DISTINCT table_location) AS n_tables, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
  CAST(sum(num_records) AS BIGINT) AS total_records, count(*) FILTER (WHERE num_records IS NULL) AS n_unknown_records
FROM ({MANIFEST_SQL})
WHERE regexp_full_match(table_location, '{LOCATION_REGEX}')
  AND lower(regexp_extract(table_location, '{LOCATION_REGEX}', 2)) <> 'uc-managed'
GROUP BY 1
"""

FOLDER_SIZE_ROLLUP_SQL = """
WITH s AS (SELECT path, size_bytes, string_split(path, '/') AS seg FROM storage_listing
           WHERE regexp_matches(path, '^[^/]*://')),
f AS (
  SELECT array_to_string(seg[1:k], '/') AS folder, CAST(k - 3 AS INT) AS depth, size_bytes
  FROM s, range(3, len(seg)) AS r(k)
)
SELECT folder, depth, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM f GROUP BY 1, 2
"""
