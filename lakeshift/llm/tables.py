"""Reading corpus tables, and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.sources.filesystem import run_folder

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and
# carriage return; SPACES lists those.
SPACES = " \t\n\x0b\f\r"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work behind it nor depend on the executors
    that did it. Column names must be unique.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as one struct column ``row``, so that columns added beside
    it can't clash with the caller's, whatever those are named."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def single_spaced(text: Column) -> Column:
    """``text`` with every space character as a plain space; runs keep their length."""
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The words of a single-spaced ``text`` as an array. Splitting at one literal
    character is the quickest way."""
    return F.array_remove(F.split(text, " "), "")


WINDOW = 8


def with_windows(df: DataFrame, words: str, windows: str) -> DataFrame:
    """Add ``windows``: the 64-bit hash of every run of WINDOW elements in the array ``words``."""
    # Hashes of two elements, of two such pairs, and of two fours.
    pair = lambda name, apart: F.transform(name, lambda h, i: F.xxhash64(h, F.get(name, i + apart)))
    df = df.withColumn("hashed_2", pair(words, 1)).withColumn("hashed_4", pair("hashed_2", 2))
    eights = pair("hashed_4", 4)
    whole = F.greatest(F.size("hashed_4") - WINDOW + 1, F.lit(0))
    return df.withColumn(windows, F.slice(eights, F.lit(1), whole)).drop("hashed_2", "hashed_4")
