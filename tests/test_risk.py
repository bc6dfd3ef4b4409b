"""The risk model learns a planted signal and is evaluated on held-out tables."""

import datetime as dt

from lakeshift.operators.risk import fit_risk_model
from lakeshift.sources.tables import SCHEMAS, Tables


def test_model_learns_that_missing_files_predict_failure(spark):
    # Made-up catalog, manifest and outcomes: tables with a vanished file fail.
    catalog, manifest, listing, outcomes = [], [], [], []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(400):
        name, loc = f"tbl_{i}", f"abfss://c@a.h/db/tbl_{i}"
        catalog.append((i, "db", name, False, "EXTERNAL", "delta", loc, None, [], 1000 + i, 2, t0))
        broken = i % 3 == 0
        for j in range(2):
            path = f"{loc}/part-{j}.parquet"
            manifest.append((path, i, loc, None, 10, 5, t0, t0))
            if not (broken and j == 0):
                listing.append((path, 10, t0, t0))
        error = "boom" if broken else None
        outcomes.append(("db", "l", f"db.{name}", loc, "t", "q", 5, None if broken else 5, error, "r", t0, t0, 1))
    frames = {
        "catalog_tables": catalog, "file_manifest": manifest, "storage_listing": listing, "clone_outcomes": outcomes,
    }
    t = Tables(spark, None, **{k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})
    _, auc, n_train, n_test = fit_risk_model(t)
    assert n_train + n_test == 400 and n_test > 0
    assert auc > 0.95


def test_model_scores_every_planned_copy_on_odd_rows(spark):
    from lakeshift.operators.plan import relocation_plan
    from lakeshift.operators.risk import failure_risk_model

    from conftest import data_dir

    t = Tables(spark, data_dir("odd"))
    scored = failure_risk_model(t).collect()
    planned = relocation_plan(t).filter("action = 'copy'").count()
    assert len(scored) == planned
    assert all(0.0 <= r.failure_probability <= 1.0 for r in scored)


def test_manifest_is_joined_once(spark, monkeypatch):
    """However often training reads its examples: each read of a manifest row is counted."""
    from lakeshift.operators import risk

    from conftest import data_dir

    t = Tables(spark, data_dir("sf0.001"))
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for batch in rows:
            reads.add(batch.num_rows)
            yield batch

    files = risk.manifest_files(t)
    monkeypatch.setattr(risk, "manifest_files", lambda t: files.mapInArrow(counted, files.schema))
    assert risk.failure_risk_model(t).count() > 0
    assert reads.value == files.count()
