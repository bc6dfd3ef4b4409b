"""Find credentials in documents, and drop false alarms with a random forest.

Long runs of letters, digits and key characters are candidates. The forest judges each
by its length, changes of character class, how much of it is dictionary words, the path
it came from and the words beside it. It learns from findings that were already labelled.
Everything is DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import saved, single_spaced, words_of

# A name and "=" before a long enough value are not part of the candidate.
RUN = "[A-Za-z0-9+/_-]"
CANDIDATE = f"{RUN}{{16,}}(?:=+(?!{RUN}))?|(?![A-Za-z0-9+/_=-]*={RUN}{{16}}){RUN}[A-Za-z0-9+/_=-]{{15,}}"
# Characters of each neighbour that are looked at.
NEAR = 40
KEY_WORDS = "token|secret|key|password|passwd|pwd|credential|auth|bearer|apikey"
# Fragments that natural words are made of and random strings are not.
FRAGMENTS = "ation|tion|ment|ness|able|ing|the|and|ent|ion|ers|est|ver|und|sch|ein|ich|che|que|les|eur|ado|con|est|http|www|example|com"
FEATURES = ["length", "changes", "digits", "capitals", "covered", "path_digits", "path_depth", "key_before", "assigned", "quoted", "words_beside"]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (word number), ``part`` (number within the word), ``candidate``
    and FEATURES of each candidate.

    The path is the document's ``source``; a null one has no digits and no depth. Null and
    empty texts have no candidates. Repeated rows give their candidates each time.
    """
    near = lambda i, k: F.right(F.coalesce(F.get("words", i + k), F.lit("")), F.lit(NEAR))
    found = F.filter(
        F.transform("words", lambda w, i: F.when((F.length(w) >= 16) & w.rlike(CANDIDATE), F.struct(
            i.alias("position"), w.alias("word"), F.concat_ws(" ", near(i, -2), near(i, -1)).alias("before"), F.left(F.coalesce(F.get("words", i + 1), F.lit("")), F.lit(NEAR)).alias("after")))),
        lambda f: f.isNotNull())
    rows = docs.select("doc_id", F.col("source").cast("string").alias("path"), words_of(single_spaced(F.coalesce("text", F.lit("")))).alias("words"))
    rows = rows.select("doc_id", "path", F.explode_outer(found).alias("f")).where("f is not null").select("doc_id", "path", "f.*")
    # What stands between the candidates of a word is one longer than their list.
    rows = rows.withColumn("all", F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))).withColumn("between", F.split("word", CANDIDATE))
    parts = F.transform("all", lambda c, i: F.struct(
        i.alias("part"), c.alias("candidate"), F.right(F.get("all", i - 1), F.lit(NEAR)).alias("last"), F.right(F.get("between", i), F.lit(NEAR)).alias("gap")))
    rows = rows.select("doc_id", "path", "position", "before", "after", F.explode_outer(parts).alias("p")).where("p is not null")
    rows = rows.select("doc_id", "path", "position", F.concat_ws(" ", "before", "after").alias("beside"), "p.part", "p.candidate", "p.gap",
                       F.concat(F.coalesce("p.last", F.concat("before", F.lit(" "))), "p.gap").alias("before"))
    size = F.length("candidate")
    without = lambda c, pattern: F.length(F.regexp_replace(c, pattern, ""))
    share = lambda pattern: 1 - without("candidate", pattern) / size
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    flag = lambda c: c.cast("double")
    path = F.coalesce("path", F.lit(""))
    return rows.select(
        "doc_id", F.col("position").cast("long").alias("position"), F.col("part").cast("long").alias("part"), "candidate", "before",
        size.cast("double").alias("length"), (F.length(classes) / size).alias("changes"), share("[0-9]+").alias("digits"), share("[A-Z]+").alias("capitals"),
        (1 - F.length(F.regexp_replace(F.lower("candidate"), FRAGMENTS, "")) / size).alias("covered"),
        flag(F.length(path) - without(path, "[0-9]+")).alias("path_digits"), flag(F.length(path) - without(path, "/+")).alias("path_depth"),
        flag(F.lower("before").rlike(KEY_WORDS)).alias("key_before"), flag(F.col("before").rlike("[=:][ \"'`]*$")).alias("assigned"),
        flag(F.col("gap").rlike("[\"'`]$")).alias("quoted"),
        flag(F.size(F.filter(F.split("beside", " "), lambda w: w.rlike(r"^\p{L}+[.,]?$")))).alias("words_beside"))


def secrets(docs: DataFrame, labelled: DataFrame, most: int = 20_000, trees: int = 20, threshold: float = 0.5) -> DataFrame:
    """All candidates of ``docs`` with the forest's ``probability`` and ``is_secret``.

    ``labelled``: rows as from ``candidates`` with ``is_secret``; at most ``most`` of them,
    chosen by hash, train the forest. Without labels of both kinds there is nothing to
    learn: ``probability`` is null and every candidate stays a finding.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = labelled.where("is_secret is not null").select(*FEATURES, "candidate", F.col("is_secret").cast("double").alias("label"))
    known = saved(known.orderBy(F.xxhash64("candidate", *FEATURES)).limit(most), "labelled-findings")
    found = candidates(docs)
    if known.select("label").distinct().count() < 2:
        return found.select("doc_id", "position", "part", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7).fit(assembler.transform(known))
    judged = forest.transform(assembler.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "position", "part", "candidate", "probability", (F.col("probability") >= threshold).alias("is_secret"))
