"""Parameter parsing against a plain-Python statement, and the approximate queries."""

import math

import duckdb
import pytest
from lakeshift.operators.inventory import approx_table_size_quantiles_query
from lakeshift.operators.storage import approx_distinct_files_per_container_query
from lakeshift.sources.tables import table_path

from conftest import data_dir


def job_rows(root):
    cur = duckdb.sql(f"SELECT * FROM '{table_path(root, 'job_runs')}'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_files_within_five_percent(spark, scale):
    root = data_dir(scale)
    exact = dict(duckdb.sql(f"""
        SELECT regexp_extract(table_location, '^([a-z0-9]+)://([^@/]+)@([^./]+)\\.([^/]+)(/.*)?$', 2),
               count(DISTINCT file_path)
        FROM '{table_path(root, 'file_manifest')}'
        WHERE regexp_full_match(table_location, '^([a-z0-9]+)://([^@/]+)@([^./]+)\\.([^/]+)(/.*)?$')
        GROUP BY 1""").fetchall())
    got = {r.container: r.n_files_estimate for r in approx_distinct_files_per_container_query(spark, root).collect()}
    assert set(got) == set(exact)
    for container, n in exact.items():
        assert abs(got[container] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_size_quantiles_within_rank_tolerance(spark, scale):
    root = data_dir(scale)
    sizes = {}
    for db, size in duckdb.sql(f"""
        SELECT db_name, size_bytes FROM (SELECT DISTINCT * FROM '{table_path(root, 'catalog_tables')}')
        WHERE NOT is_temporary AND size_bytes IS NOT NULL""").fetchall():
        sizes.setdefault(db, []).append(size)
    got = {r.db_name: r for r in approx_table_size_quantiles_query(spark, root).collect()}
    assert set(got) == set(sizes)
    for db, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[db]
        assert row.n_tables == n
        for p, value in ((0.5, row.p50_bytes), (0.95, row.p95_bytes)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (db, p)
