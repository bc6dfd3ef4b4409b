"""Failure risk: learn from past outcomes which planned tables are likely to fail.

Each table with a settled outcome (its latest row is copied or failed) becomes one
training example. Features come from the catalog (size, file count, partition
count, format), the outcome history before the latest attempt (earlier attempts and
failures), and the plan-time manifest against the storage listing (files gone or
rewritten). A Spark ML logistic regression is trained on a random 80% of tables and
scored on the other 20% (area under the ROC curve, reported with every row), then
applied to every planned copy, so the next run can order or pre-check by risk.

Training and evaluation read the examples many times. They are therefore stored first, with
one row per table, so that the manifest and the listing are joined only once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.names import strip_space
from lakeshift.operators.inventory import catalog_rows
from lakeshift.operators.outcomes import latest_rows
from lakeshift.operators.plan import relocation_plan
from lakeshift.operators.storage import manifest_files
from lakeshift.sources.ledger_store import materialise
from lakeshift.sources.tables import Tables

FEATURES = (
    "log_size", "log_files", "partition_count", "is_delta", "prior_attempts", "prior_failures",
    "missing_files", "changed_files",
)
SEED = 7


def table_features(t: Tables) -> DataFrame:
    """One row per catalog table (lower-cased qualified name) with numeric features."""
    catalog = catalog_rows(t).select(
        F.lower(F.concat_ws(".", "db_name", "table_name")).alias("table_key"), "table_id",
        F.log1p(F.coalesce("size_bytes", F.lit(0))).alias("log_size"),
        F.log1p(F.coalesce("num_files", F.lit(0))).alias("log_files"),
        F.coalesce(F.size("partition_columns").cast("double"), F.lit(0.0)).alias("partition_count"),
        F.coalesce((F.lower(strip_space(F.col("table_format"))) == "delta").cast("double"), F.lit(0.0)).alias("is_delta"),
    ).dropDuplicates(["table_key"])
    manifest = manifest_files(t)
    listing = t.storage_listing.select(F.col("path").alias("_path"), F.col("size_bytes").alias("_size"),
                                       F.col("modified_at").alias("_modified"))
    files = manifest.join(listing, manifest.file_path == listing._path, "left").groupBy("table_id").agg(
        F.count_if(F.col("_path").isNull()).cast("double").alias("missing_files"),
        F.count_if(F.col("_path").isNotNull() & ((F.col("_size") != F.col("size_bytes"))
                                                 | (F.col("_modified") > F.col("manifest_at")))).cast("double").alias("changed_files"),
    )
    return catalog.join(files, "table_id", "left").fillna(0.0, ["missing_files", "changed_files"])


def training_examples(t: Tables) -> DataFrame:
    """Settled tables with their label (1.0 = latest attempt failed) and history."""
    outcomes = t.clone_outcomes.distinct()
    latest = latest_rows(outcomes).filter(F.col("status") != "skipped").select(
        "table_key", (F.col("status") == "failed").cast("double").alias("label"),
        F.col("run_time").alias("_last"),
    )
    history = outcomes.withColumn("table_key", F.lower("table_name")).join(latest, "table_key")
    prior = history.filter(F.col("run_time") < F.col("_last")).groupBy("table_key").agg(
        F.count(F.lit(1)).cast("double").alias("prior_attempts"),
        F.count_if(F.col("error_reason").isNotNull()).cast("double").alias("prior_failures"),
    )
    return latest.join(prior, "table_key", "left").fillna(0.0, ["prior_attempts", "prior_failures"])


def fit_risk_model(t: Tables):
    return fit_examples(training_examples(t), table_features(t))


def fit_examples(settled: DataFrame, features: DataFrame):
    """The model, its held-out AUC, and the numbers of training and held-out tables."""
    examples = materialise(settled.join(features, "table_key").fillna(0.0, list(FEATURES)))
    train, test = examples.randomSplit([0.8, 0.2], seed=SEED)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc, train.count(), test.count()


def failure_risk_model(t: Tables, **plan_params) -> DataFrame:
    """Planned copies with their predicted failure probability and the model's held-out AUC."""
    settled, features = materialise(training_examples(t)), materialise(table_features(t))
    model, auc, n_train, n_test = fit_examples(settled, features)
    plan = relocation_plan(t, **plan_params).filter(F.col("action") == "copy").withColumn(
        "table_key", F.lower("table_name")
    )
    history = settled.select("table_key", "prior_attempts", "prior_failures")
    planned = plan.join(features, "table_key", "left").join(history, "table_key", "left").fillna(
        0.0, list(FEATURES)
    )
    scored = model.transform(planned)
    probability = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select(
        "table_name", "db_name", probability.alias("failure_probability"),
        F.lit(float(auc)).alias("holdout_auc"), F.lit(n_train).alias("n_train"), F.lit(n_test).alias("n_test"),
    )


def failure_risk_model_query(spark: SparkSession, root: str) -> DataFrame:
    return failure_risk_model(Tables(spark, root))
