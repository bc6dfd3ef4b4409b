"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a document: its characters by class, and its most common words.
Each is compared with the histogram of all documents in the same language by the
Jensen-Shannon distance (square root of the divergence to base 2, from 0 to 1). Short
texts have noisy histograms, so each comparison asks for a minimum length. Everything
is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import SPACES, WINDOW, read_corpus, saved, single_spaced, with_windows, words_of

# The most frequent words of written English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to a in is it that for was with on as be at by this are or an from not have has",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er",
    "fr": "de la le et les des en un une du que est pour qui dans a par plus pas au sur ne se ce",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}

# Character classes, listed one by one because ranges make Java's patterns slow.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÀÂÇÈÉÊËÎÏÔÙÛÁÍÓÚÑ"
DIGITS = "0123456789"
POINTS = r""".,;:!?'"()\-"""
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """Largest distances a document may have, and the least text needed to judge it."""

    characters: float = 0.25
    words: float = 0.27
    min_characters: int = 400
    min_words: int = 150


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in windows of WINDOW words that
    occur twice or more in the text."""
    df = with_windows(df, "words", "windows")
    places = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    # Only texts with a repeated window are sorted; for the others these columns are null.
    df = df.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(places)))
    twice = F.filter("sorted", lambda x, i: same(x, F.get("sorted", i - 1)) | same(x, F.get("sorted", i + 1)))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    reach = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    covered = F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0))
    return df.withColumn("n_repeat_words", covered.cast("long")).drop("windows", "sorted", "starts")


def document_counts(docs: DataFrame) -> DataFrame:
    """Per document: sizes, repetition counts, and the two histograms.

    A null text counts as empty. ``characters`` counts capitals, digits, white space,
    punctuation, symbols and all else, mostly small letters. ``common`` counts each
    common word of the document's language and, last, all its other words; it is null
    for other languages.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count_of = lambda chars: (F.length("rare") - F.length(F.regexp_replace("rare", f"[{chars}]+", ""))).cast("long")
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    words_in = lambda lang: F.array(*[F.lit(w) for w in COMMON_WORDS[lang].split()])
    only = lambda listed: F.regexp_extract_all(F.concat(F.lit(" "), "spaced", F.lit(" ")), F.lit(f" ({'|'.join(listed)})(?= )"), F.lit(1))
    listed = F.when(F.lit(False), words_in("en"))
    found = F.when(F.lit(False), F.col("words"))
    for lang, words in COMMON_WORDS.items():
        listed = listed.when(F.col("lang") == lang, words_in(lang))
        found = found.when(F.col("lang") == lang, only(words.split()))
    df = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("t"))
    df = df.withColumn("spaced", single_spaced(F.col("t"))).withColumn("words", words_of(F.col("spaced")))
    # Other characters make up most of a text; the listed classes are counted in what is left.
    df = df.withColumn("rare", F.regexp_replace("t", f"[^{CAPITALS}{DIGITS}{POINTS}{SYMBOLS}]+", ""))
    df = df.select(
        "doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.length("t").cast("long").alias("n_chars"),
        count_of(SYMBOLS).alias("n_symbols"), count_of(CAPITALS).alias("upper"), count_of(DIGITS).alias("digits"),
        count_of(POINTS).alias("points"), lines.alias("lines"), found.alias("found"), listed.alias("listed"))
    df = with_repeated_words(df)
    rest = F.col("word_chars") - F.col("upper") - F.col("digits") - F.col("points") - F.col("n_symbols")
    spaces = F.col("n_chars") - F.col("word_chars")
    common = F.transform("listed", lambda w: (F.size("found") - F.size(F.array_remove("found", w))).cast("long"))
    return df.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array("upper", "digits", spaces, "points", "n_symbols", F.greatest(rest, F.lit(0).cast("long"))).alias("characters"),
        F.concat(common, F.array(F.col("n_words") - F.size("found"))).alias("common"))


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance between two arrays of counts; null if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    plogp = lambda p: F.when(p > 0, p * F.log2(p)).otherwise(0.0)
    shares = F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    terms = lambda n, m: F.transform(shares, lambda v: plogp(v["x"] / n) / 2 + plogp(v["y"] / m) / 2 - plogp((v["x"] / n + v["y"] / m) / 2))
    # The totals are bound once, as the fields of a one-element array.
    bound = F.transform(F.array(F.struct(total(a).alias("n"), total(b).alias("m"))),
                        lambda t: F.when((t["n"] > 0) & (t["m"] > 0), F.sqrt(F.greatest(total(terms(t["n"], t["m"])), F.lit(0.0)))))
    return F.get(bound, F.lit(0))


def language_references(counts: DataFrame) -> DataFrame:
    """Summed histograms of all documents per language; null ``lang`` is one of them."""
    n, m = 6, max(len(w.split()) for w in COMMON_WORDS.values()) + 1
    sums = counts.groupBy("lang").agg(
        *[F.sum(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(n)],
        *[F.sum(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(m)])
    return sums.select("lang", F.array(*[f"c{i}" for i in range(n)]).alias("all_characters"),
                       F.filter(F.array(*[f"w{i}" for i in range(m)]), lambda v: v.isNotNull()).alias("all_common"))


def judged_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts of every document with ``character_distance``, ``word_distance`` and ``typical``.

    A distance is null where the text is too short for it, or (for words) where the
    language has no word list; a null distance never counts against a document.
    Repeated rows are judged alike, each on its own row.
    """
    counts = saved(document_counts(docs), "document-counts")
    references = language_references(counts)
    far = counts.join(references, counts["lang"].eqNullSafe(references["lang"]), "left").drop(references["lang"])
    far = far.select(
        "*",
        F.when(F.aggregate("characters", F.lit(0).cast("long"), lambda s, v: s + v) >= limits.min_characters,
               distance(F.col("characters"), F.col("all_characters"))).alias("character_distance"),
        F.when(F.col("n_words") >= limits.min_words, distance(F.col("common"), F.col("all_common"))).alias("word_distance"))
    near = lambda c, most: F.coalesce(F.col(c) <= most, F.lit(True))
    return far.withColumn("typical", near("character_distance", limits.characters) & near("word_distance", limits.words))


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated windows.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged_documents(read_corpus(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"),
                         "character_distance", "word_distance")
