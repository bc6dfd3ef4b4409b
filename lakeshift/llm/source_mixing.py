"""Mix sources to target weights, dealt over output shards by exact quotas.

Each source's documents are dealt into blocks by a hash, which puts them in a random but
fixed order. A source's target says how many of its words the mix takes: whole passes
over its blocks, then part of one more. The block counts of all sources are split over
the output shards by a tree: at each node the blocks of the left half are drawn at
random without replacement, so the counts per source follow the multivariate
hypergeometric distribution and every quota is met exactly. Each shard then takes the
next blocks of each source in their order, and shuffles its documents. Everything is
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.tables import packed, read_corpus, saved, single_spaced, words_of

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
BLOCKS = 64
SLICES = 256
SHARDS = 8


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) that depends on the columns' values alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *columns), 11) + 0.5) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``; one row per source).

    Sources in code-point order, null last, take the weights in turn and share ``share``
    times all words. None gets more than ``passes`` times its size; what it can't use goes
    to the others by weight. So a target is the smaller of its cap and a common level times
    its weight: with the sources ordered by cap over weight, that level is the first at
    which the next source stays below its cap. The windows see one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    df = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(passes))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before, onwards = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    df = df.withColumn("level", left / F.sum("weight").over(onwards))
    open_level = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    df = df.withColumn("level", F.max(open_level).over(everything))
    return df.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def drawn_counts(node: Column, counts: Column, draws: Column) -> Column:
    """How many of each entry of ``counts`` are among ``draws`` items drawn at random
    without replacement from all of them. Items are looked at one by one: each is drawn
    with the chance of the draws left over the items left."""
    total = F.aggregate(counts, F.lit(0), lambda s, n: s + n)
    start = F.struct(total.alias("items"), draws.cast("int").alias("draws"), F.array().cast("array<int>").alias("taken"))

    def entry(state: Column, n: Column) -> Column:
        begin = F.struct(state["items"].alias("items"), state["draws"].alias("draws"), F.lit(0).alias("hits"))

        def item(s: Column, _: Column) -> Column:
            hit = F.when(uniform(node, s["items"]) * s["items"] < s["draws"], 1).otherwise(0)
            return F.struct((s["items"] - 1).alias("items"), (s["draws"] - hit).alias("draws"), (s["hits"] + hit).alias("hits"))

        each = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(each, begin, item, lambda s: F.struct(
            s["items"].alias("items"), s["draws"].alias("draws"), F.concat(state["taken"], F.array(s["hits"])).alias("taken")))

    return F.aggregate(counts, start, entry, lambda s: s["taken"])


def shard_quotas(blocks: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``source``, ``shard``, ``first``, ``last``: which of a source's ``n_blocks`` draws
    each shard takes. The tree's rows hold one number per source, never documents."""
    node = blocks.agg(F.sort_array(F.collect_list(F.struct("source_id", F.col("n_blocks").cast("int").alias("n_blocks")))).alias("all"))
    tree = node.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("all.source_id").alias("ids"), F.col("all.n_blocks").alias("counts"))
    for _ in range(math.ceil(math.log2(max(shards, 1)))):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("counts", F.lit(0), lambda s, n: s + n)
        draws = F.round(total * (middle - F.col("low")) / (F.col("high") - F.col("low")))
        tree = saved(tree.withColumn("middle", middle).withColumn("left", drawn_counts(F.concat_ws("-", "low", "high"), F.col("counts"), draws)), "quota-tree")
        rest = F.zip_with("counts", "left", lambda n, t: n - t)
        tree = tree.where("high - low > 1").select("low", F.col("middle").alias("high"), "ids", F.col("left").alias("counts")).unionByName(
            tree.where("high - low > 1").select(F.col("middle").alias("low"), "high", "ids", rest.alias("counts"))).unionByName(
            tree.where("high - low <= 1").select("low", "high", "ids", "counts"))
    leaf = tree.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("ids", "counts")).alias("q"))
    leaf = leaf.select("shard", F.col("q.ids").alias("source_id"), F.col("q.counts").alias("n"))
    last = F.sum("n").over(Window.partitionBy("source_id").orderBy("shard"))
    return leaf.select("source_id", "shard", (last - F.col("n")).alias("first"), last.alias("last")).where("last > first")


def mixed(docs: DataFrame, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """The mix as (places, sources).

    ``places``: one row per document taken and pass, with ``key`` (hash of doc_id and
    text), ``shard`` and ``place`` (order within the shard). ``sources``: ``source``, its
    ``source_size`` and ``target``. A null text has no words; documents without words are
    taken with their block. Rows equal in all of doc_id, text and source share a key and
    are counted by ``copies``. An empty table gives empty results.
    """
    size = F.size(words_of(single_spaced(F.coalesce("text", F.lit("")))))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("source").cast("string").alias("source"), size.cast("long").alias("size"))
    rows = saved(rows.groupBy("key", "source").agg(F.first("size").alias("size"), F.count("*").alias("copies"))
                 .withColumn("source_id", F.xxhash64(F.lit("source"), "source"))
                 .withColumn("block", F.floor(uniform(F.col("key"), F.col("source_id")) * BLOCKS).cast("int")), "document-sizes")
    blocks = rows.groupBy("source_id", "source", "block").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    sizes = blocks.groupBy("source_id", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"))
    sources = saved(targets.withColumn("source_id", F.xxhash64(F.lit("source"), "source"))
                    .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
                    .withColumn("part", F.greatest(F.col("target") - F.col("full") * F.col("source_size"), F.lit(0.0))), "source-targets")

    # The last pass takes blocks in order until its share is reached, the one across the edge in part.
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("before", before).drop("source").join(sources.drop("source"), "source_id")
    blocks = blocks.withColumn("rest", F.greatest(F.least(F.col("part") - F.col("before"), F.col("words")), F.lit(0.0)))
    blocks = saved(blocks.select("source_id", "block", "words", "full", "rest"), "blocks")
    passes = F.col("full") + F.when(F.col("rest") > 0, 1).otherwise(0)
    quotas = shard_quotas(blocks.groupBy("source_id").agg(F.sum(passes).alias("n_blocks")), shards)
    draws = blocks.select("source_id", "block", "words", "full", "rest", F.explode(F.when(passes > 0, F.sequence(F.lit(1), passes))).alias("pass"))
    order = Window.partitionBy("source_id").orderBy("pass", "block")
    draws = draws.withColumn("draw", F.row_number().over(order) - 1).join(quotas, "source_id").where("draw >= first and draw < last")
    draws = saved(draws.select("source_id", "block", F.col("pass"), "shard", "words", (F.col("pass") > F.col("full")).alias("partly"), "rest"), "block-draws")

    taken = rows.join(draws, ["source_id", "block"])
    whole = taken.where(~F.col("partly") | (F.col("rest") >= F.col("words")))
    edge = taken.where(F.col("partly") & (F.col("rest") < F.col("words")))
    # A block across the edge gives its documents in a fixed order while their middle lies
    # before it. They are summed by slices of that order, so that no task sorts a whole block.
    amount, order = F.col("size") * F.col("copies"), uniform(F.lit("edge"), F.col("key"))
    edge = edge.withColumn("slice", F.floor(order * SLICES).cast("int"))
    slices = edge.groupBy("source_id", "block", "slice").agg(F.sum(amount).alias("words_in"))
    earlier = F.sum("words_in").over(Window.partitionBy("source_id", "block").orderBy("slice")) - F.col("words_in")
    edge = edge.join(slices.select("source_id", "block", "slice", earlier.alias("earlier")), ["source_id", "block", "slice"])
    upto = F.col("earlier") + F.sum(amount).over(Window.partitionBy("source_id", "block", "slice").orderBy(order, "key"))
    edge = edge.withColumn("upto", upto).where(F.col("upto") - amount / 2 <= F.col("rest")).drop("upto", "slice", "earlier")
    places = whole.unionByName(edge).select("key", "source_id", "copies", "pass", "shard", uniform(F.lit("place"), F.col("key"), F.col("pass")).alias("place"))
    return places, sources


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document is taken."""
    places, _ = mixed(docs)
    times = places.groupBy("key", "source_id").agg(F.count("*").cast("int").alias("times"))
    rows = packed(docs).withColumn("key", F.xxhash64("row.doc_id", "row.text")).withColumn("source_id", F.xxhash64(F.lit("source"), F.col("row.source").cast("string")))
    rows = rows.join(times, ["key", "source_id"]).withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return rows.select("row.*")


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken of it."""
    docs = read_corpus(spark, folder, "documents")
    places, sources = mixed(docs)
    times = places.groupBy("key", "source_id").agg(F.count("*").alias("times"))
    size = F.size(words_of(single_spaced(F.coalesce("text", F.lit(""))))).cast("long")
    rows = docs.select("doc_id", size.alias("size"), F.xxhash64("doc_id", "text").alias("key"), F.xxhash64(F.lit("source"), F.col("source").cast("string")).alias("source_id"))
    rows = rows.join(sources.select("source_id", "source_size", "target"), "source_id").join(times, ["key", "source_id"], "left")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).cast("long").alias("taken"))
