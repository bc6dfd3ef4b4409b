"""Benchmark decontamination that also catches questions with changed values.

Numbers, names and units are replaced by typed placeholders, so a question keeps its
template when only its values change. Windows of eight template words of the documents
are hash-joined with those of the benchmark. A window matches unless one name in the
question stands for two in the document; numbers and units may be equal by chance.
A capitalised word that opens a sentence may be a name or not, so each text has two
templates. Everything is DataFrame expressions.

A bitmap of fixed size tells which windows may be in the benchmark. Only those leave a
document's row, with the values behind their placeholders; no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import WINDOW, packed, read_corpus, saved, single_spaced, with_windows, words_of

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ml l liter liters litre litres "
         "second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degrees").split()
# Words other than placeholders that a window must have to say anything about its source.
LITERALS = 4
# Texts are worked on in pieces with the windows of so many words, so memory doesn't grow
# with the longest text.
PIECE = 4096

# The bitmap of benchmark windows has so many entries of 64 bits: 2 MB. A larger benchmark
# lets more windows through to the join, which decides.
BITMAP = 1 << 18


def any_of(words: list[str]) -> str:
    """A pattern for all of ``words`` in which each letter is compared once, as in a tree."""
    rest: dict[str, list[str]] = {}
    for word in filter(None, words):
        rest.setdefault(word[0], []).append(word[1:])
    branches = "|".join(letter + any_of(ends) for letter, ends in rest.items())
    return f"(?:{branches})" + "?" * ("" in words) if rest else ""


A_UNIT = f"(?<= )(?=[{''.join(sorted({unit[0] for unit in UNITS}))}]){any_of(UNITS)}(?= )"


def template(words: Column, openers: bool) -> Column:
    """One template word for each of ``words``. Capitalised words after a small letter or
    comma are names, and with ``openers`` all capitalised words; case and punctuation are
    dropped from all others."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    text = F.regexp_replace(text, r"(?<= )\p{Lu}[\p{L}'’-]*" if openers else r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}'’-]*", NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    text = F.lower(F.regexp_replace(text, r"""[.,;:!?"'()]+""", ""))
    text = F.regexp_replace(text, A_UNIT, UNIT)
    return F.split(F.substring(text, 2, F.length(text) - 2), " ")


def with_templates(texts: DataFrame, openers: bool) -> DataFrame:
    """Replace ``text`` by pieces with their first word's place ``begin``, ``words``,
    ``template`` and ``windows``; a null text has no windows.

    A piece begins with the last window of the one before, as a name is told by the word
    before it; see :func:`by_window`."""
    kept = [c for c in texts.columns if c != "text"]
    df = texts.select(*kept, words_of(single_spaced(F.coalesce("text", F.lit("")))).alias("words"))
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    pieces = F.transform(begins, lambda at: F.struct(at.alias("begin"), F.slice("words", at + 1, PIECE + WINDOW).alias("words")))
    df = df.select(*kept, F.explode_outer(pieces).alias("piece")).select(*kept, "piece.begin", "piece.words")
    return with_windows(df.withColumn("template", template(F.col("words"), openers)), "template", "windows")


def by_window(pieces: DataFrame) -> DataFrame:
    """One row for each ``window``, with its ``place`` in the piece and ``at`` in the text."""
    # The outer form of posexplode: the plain one adds a filter on the windows, which Spark
    # would move below their computation, repeating it for every word.
    rows = pieces.select(*[c for c in pieces.columns if c != "windows"], F.posexplode_outer("windows").alias("place", "window"))
    return rows.where((F.col("place") > 0) | (F.col("begin") == 0)).withColumn("at", F.col("begin") + F.col("place"))


def bitmap(windows: DataFrame) -> Column:
    """One value, an array of BITMAP numbers of 64 bits, with a bit set for each ``window``."""
    bits = windows.select(F.pmod("window", F.lit(64 * BITMAP)).alias("bit"))
    bits = bits.groupBy(F.floor(F.col("bit") / 64).alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
    every = windows.sparkSession.range(BITMAP).join(bits, "id", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))), lambda b: b["bits"]).alias("bits")).scalar()


def may_hold(bits: Column, window: Column) -> Column:
    bit = F.pmod(window, F.lit(64 * BITMAP))
    return F.call_function("getbit", F.get(bits, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1


def slots(at: Column) -> Column:
    """Placeholders of the window that begins at ``at`` in its piece, with the words behind them in
    small letters, without punctuation around them or a possessive ending."""
    part = F.slice("template", at + 1, WINDOW)
    bare = lambda word: F.regexp_replace(F.lower(word), r"""^[.,;:!?"'()]+|(?:['’]s)?[.,;:!?"'’()]*$""", "")
    return F.transform(part, lambda t, i: F.when(t.rlike(f"[{NAME}{NUMBER}{UNIT}]"), F.struct(
        t.contains(NAME).alias("name"), bare(F.get("words", at + i)).alias("value"))))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_windows: int = 1) -> DataFrame:
    """Matches of documents with benchmark items: ``key``, ``doc_id``, ``item_id``,
    ``position`` (of the first matched word), ``n_windows`` and ``n_changed`` (slots whose
    value differs from the benchmark's).

    ``key`` is the hash of doc_id and text, since doc_ids may be null or repeated; rows
    equal in both give one match. Null and empty texts match nothing, and neither do items
    or documents under eight words. ``benchmark`` has ``item_id`` and ``text``.
    """
    def known(openers: bool) -> DataFrame:
        items = by_window(with_templates(benchmark.select("item_id", "text").distinct(), openers))
        return items.select("item_id", F.col("at").alias("item_at"), "window", slots(F.col("place")).alias("item_slots"))

    # Where no name opens a sentence, both templates give the same windows.
    items = known(False).unionByName(known(True)).distinct()
    items = saved(items.where(F.size(F.filter("item_slots", lambda s: s.isNull())) >= LITERALS), "benchmark-windows")
    bits = bitmap(items)

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    def met(openers: bool) -> DataFrame:
        windows = by_window(with_templates(keyed, openers)).where(may_hold(bits, F.col("window")))
        return windows.select("key", "doc_id", "at", "window", slots(F.col("place")).alias("doc_slots"))

    hit = saved(met(False).unionByName(met(True)).distinct(), "template-hits")
    pairs = hit.join(items, "window").select(
        "key", "doc_id", "item_id", "at", (F.col("at") - F.col("item_at")).alias("shift"),
        F.filter(F.arrays_zip("item_slots", "doc_slots"), lambda p: p["item_slots"].isNotNull()).alias("pairs"))
    names = F.filter("pairs", lambda p: p["item_slots"]["name"])
    one_name = F.size(F.array_distinct(names)) == F.size(F.array_distinct(F.transform(names, lambda p: p["item_slots"])))
    lined_up = pairs.where(one_name).groupBy("key", "doc_id", "item_id", "shift").agg(
        F.min("at").alias("position"), F.count("*").alias("n_windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    changed = F.size(F.filter("pairs", lambda p: p["item_slots"] != p["doc_slots"]))
    lined_up = lined_up.where(F.col("n_windows") >= least_windows)
    return (lined_up.withColumn("n_changed", changed).groupBy("key", "doc_id", "item_id")
            .agg(F.min("position").alias("position"), F.sum("n_windows").alias("n_windows"), F.min("n_changed").alias("n_changed")))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that match no benchmark item, with all their columns."""
    found = contaminated(docs, benchmark).select("key").distinct()
    return packed(docs).join(found, F.xxhash64("row.doc_id", "row.text") == F.col("key"), "left_anti").select("row.*")


def contaminated_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    found = contaminated(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", F.col("position").cast("long").alias("position"), "n_windows", "n_changed")
