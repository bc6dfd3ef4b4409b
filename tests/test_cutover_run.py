"""Cutovers carried out on a scratch catalog, copy waves and throughput, on small tables built here."""

import datetime as dt
import os
from lakeshift.operators.waves import copy_wave_plan
from lakeshift.sources.tables import Tables

from conftest import data_dir


def test_no_wave_exceeds_its_share_by_more_than_one_database(spark):
    for n_waves in (1, 3, 8):
        rows = copy_wave_plan(Tables(spark, data_dir("sf0.01")), n_waves).collect()
        sizes = {}
        for r in rows:
            sizes[r.wave] = sizes.get(r.wave, 0) + r.total_bytes
        assert set(sizes) <= set(range(1, n_waves + 1)) and len({r.db_name for r in rows}) == len(rows)
        assert max(sizes.values()) <= sum(sizes.values()) / n_waves + max(r.total_bytes for r in rows)
