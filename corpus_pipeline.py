"""A corpus pipeline: from raw documents to sharded training text.

STAGES lists the steps in order. Each takes (spark, docs, folder), where ``folder`` holds
the other tables, and works on the whole result of the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.llm.importance_sampling import labelled_targets, resampled
from lakeshift.llm.sharding import sharded_documents
from lakeshift.llm.similarity_join import one_of_each_group
from lakeshift.llm.source_mixing import mixed_documents
from lakeshift.llm.tables import read_corpus, saved
from lakeshift.llm.template_match import decontaminated


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resampling towards good text draws."""
    drawn = resampled(docs, labelled_targets(read_corpus(spark, folder, "labels")))
    return drawn.select(*[f"`{c}`" for c in docs.columns])


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontaminated(docs, read_corpus(spark, folder, "benchmark"))


def mixed_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share; documents taken twice are there twice."""
    return mixed_documents(docs)


def sharded_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents into shards of equal size."""
    return sharded_documents(docs)


STAGES = [
    ("good text", good_text),
    ("distinct text", distinct_text),
    ("unseen text", unseen_text),
    ("mixed text", mixed_text),
    ("sharded text", sharded_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written before the next."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
