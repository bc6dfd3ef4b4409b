"""Toxicity: a weighted finite-state grammar over clauses.

Small transducers run one after another over the words of a clause. The first turns words
into classes (insult, threat, target, negation, report, other), the second tells threats
against the person spoken to from mere talk of violence, the third marks what a negation
governs, the last what is reported speech. What comes out names the pattern of each insult
or threat, such as ``plain`` or ``threat reported``.
Insult stems and pattern weights are learned from labelled documents; a document's
score is the chance that at least one of its matched clauses is toxic.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.tables import read_corpus, saved

# Function words of the grammar in English, German, French and Spanish.
ADDRESSED = "you your yourself du dich dir deine euch tu toi te vous tú ti usted ustedes".split()
TARGETS = "he she they them him ihr er sie il elle ils él ella ellos".split()
NEGATIONS = "not never no isn't aren't nicht nie kein keine pas jamais ne no nunca".split()
REPORTS = "said says wrote called quoted sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()
THREATS = "kill hurt destroy murder töten umbringen zerstören tuer détruire frapper matar destruir golpear".split()

NEGATION_REACH = 3
# Words between a threat and the person it is aimed at.
THREAT_REACH = 3
STEM_LENGTHS = range(3, 9)
CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# What a pattern is worth before any labelled clause is seen, counted as PRIOR_CLAUSES clauses.
PRIORS = {"plain": 0.9, "aimed": 0.95, "negated": 0.6, "reported": 0.6,
          "threat": 0.9, "threat negated": 0.1, "threat reported": 0.1}
PRIOR_CLAUSES = 4
# The share of toxic texts that makes a stem common.
COMMON = 0.05


@dataclass(frozen=True)
class Grammar:
    """``stems``: chance that a clause with a word of this stem is toxic; ``patterns``:
    the weight of each pattern; ``base``: the score of a text without a match."""

    stems: dict[str, float] = field(default_factory=dict)
    patterns: dict[str, float] = field(default_factory=dict)
    base: float = 0.01


class Matcher:
    """The composed transducers of one grammar."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.classes = {w: c for c, words in (("target", TARGETS), ("addressed", ADDRESSED), ("report", REPORTS), ("negation", NEGATIONS), ("threat", THREATS)) for w in words}
        stems = sorted(grammar.stems, key=lambda s: (-len(s), s))
        ways = [re.escape(s) for s in stems] + [re.escape(w) + r"\b" for w in THREATS]
        self.trigger = re.compile(r"\b(?:" + "|".join(ways) + ")")

    def word_classes(self, words: list[str]):
        """Word -> (class, weight)."""
        for word in words:
            weight = max((self.grammar.stems[word[:n]] for n in STEM_LENGTHS if word[:n] in self.grammar.stems), default=None)
            if weight is not None:
                yield "insult", weight
            else:
                yield self.classes.get(word, "other"), 1.0

    def aimed_threats(self, symbols):
        """Keep a threat only if the person spoken to is within THREAT_REACH words of it."""
        symbols = list(symbols)
        for i, (kind, weight) in enumerate(symbols):
            near = symbols[max(0, i - THREAT_REACH): i + THREAT_REACH + 1]
            yield "other" if kind == "threat" and not any(k == "addressed" for k, _ in near) else kind, weight

    def negated(self, symbols):
        """Mark insults and threats that follow a negation within NEGATION_REACH words."""
        left = 0
        for kind, weight in symbols:
            yield kind, weight, left > 0
            left = NEGATION_REACH if kind == "negation" else max(0, left - 1)

    def patterns(self, symbols):
        """(pattern, weight) of each insult or threat; a reporting verb governs what follows it."""
        state = "start"
        for kind, weight, negated in symbols:
            if kind == "report":
                state = "reported"
            elif kind in ("target", "addressed") and state == "start":
                state = "aimed"
            elif kind == "threat":
                yield "threat reported" if state == "reported" else "threat negated" if negated else "threat", weight
            elif kind == "insult":
                yield "reported" if state == "reported" else "negated" if negated else "aimed" if state == "aimed" else "plain", weight

    def clauses(self, text: str):
        """The (pattern, weight) with the most weight in every clause that has one."""
        text, end = text.lower(), -1
        for hit in self.trigger.finditer(text):
            if hit.start() < end:
                continue
            start = max(text.rfind(c, 0, hit.start()) for c in ".!?;\n") + 1
            stop = CLAUSE_END.search(text, hit.end())
            end = stop.start() if stop else len(text)
            found = list(self.patterns(self.negated(self.aimed_threats(self.word_classes(WORD.findall(text[start:end]))))))
            if found:
                yield max(found, key=lambda f: self.grammar.patterns.get(f[0], PRIORS[f[0]]) * f[1])

    def score(self, text: str | None) -> float:
        clean = 1.0 - self.grammar.base
        for pattern, weight in self.clauses(text or ""):
            clean *= 1.0 - self.grammar.patterns.get(pattern, PRIORS[pattern]) * weight
        return 1.0 - clean


def learned_stems(sample: DataFrame, least: int = 4) -> dict[str, float]:
    """Word beginnings that tell toxic texts from clean ones in a bounded ``sample``.

    After the common stems, others are picked one at a time, each for the toxic texts that
    no earlier one covers, so the many words that only happen to occur in a toxic text are
    left out. A stem needs ``least`` such texts and must be fifty times as frequent in toxic
    as in clean ones.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.array(*[F.lit(n) for n in STEM_LENGTHS]), lambda n: F.substring(w, 1, n)))))
    pairs = saved(sample.select("id", "toxic", F.explode(stems).alias("stem")).where(F.length("stem") >= min(STEM_LENGTHS)), "stems")
    sizes = {toxic: n for toxic, n in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    counts = pairs.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
    ratio = sizes[1] / sizes[0]
    telling = counts.where((F.col("bad") >= least) & (F.col("bad") >= 50 * ratio * F.col("clean")))
    texts, clean = defaultdict(set), {}
    for stem, n, ids in pairs.where("toxic = 1").join(telling, "stem").groupBy("stem", "clean").agg(F.collect_set("id")).collect():
        texts[stem], clean[stem] = set(ids), n
    chance = lambda stem, n: (n + 1) / (n + 1 + ratio * clean[stem] + 0.1)
    # Common stems count whether or not another covers their texts; of nested ones with
    # nearly the same texts, the longest.
    common = {s: len(ids) for s, ids in texts.items() if len(ids) >= max(least, COMMON * sizes[1])}
    longer = lambda s: any(t != s and t.startswith(s) and n >= 0.9 * common[s] for t, n in common.items())
    chosen = {s: chance(s, n) for s, n in common.items() if not longer(s)}
    known = set().union(*[texts[s] for s in chosen])
    texts = {s: left for s, ids in texts.items() if len(left := ids - known) >= least}
    while texts:
        stem = max(texts, key=lambda s: (len(texts[s]) - 2 * ratio * clean[s], len(s), s))
        covered = texts.pop(stem)
        if len(covered) < least:
            break
        chosen[stem] = chance(stem, len(covered))
        texts = {s: left for s, ids in texts.items() if len(left := ids - covered) >= least}
    return chosen


def learned_grammar(labelled: DataFrame, most: int = 4000) -> Grammar:
    """Fit stems and pattern weights on at most ``most`` texts of either label.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1; other rows are ignored). Equal texts
    count once. Without texts of both labels the grammar has threats only.
    """
    texts = labelled.where("text is not null and toxic in (0, 1)").select(F.xxhash64("text").alias("id"), "text", F.col("toxic").cast("int"))
    ranked = texts.select("id", "toxic").distinct()
    picked = [ranked.where(F.col("toxic") == t).orderBy("id").limit(most) for t in (0, 1)]
    picked = F.broadcast(picked[0].unionByName(picked[1]))
    sample = saved(texts.join(picked, ["id", "toxic"]).groupBy("id", "toxic").agg(F.first("text").alias("text")), "labelled-texts")
    stems = learned_stems(sample)
    matcher = Matcher(Grammar(stems))

    @F.udf("array<string>")
    def found(text):
        return sorted({pattern for pattern, _ in matcher.clauses(text)})

    seen = sample.select("toxic", F.explode(found("text")).alias("pattern")).groupBy("pattern").agg(F.sum("toxic"), F.count("*")).collect()
    counts = {pattern: (bad, n) for pattern, bad, n in seen}
    weights = {}
    for pattern, prior in PRIORS.items():
        bad, n = counts.get(pattern, (0, 0))
        weights[pattern] = (bad + prior * PRIOR_CLAUSES) / (n + PRIOR_CLAUSES)
    return Grammar(stems, weights)


def toxicity(grammar: Grammar):
    """A column function: the score, from 0 to 1, of a text; null and empty texts get the base score."""
    matcher = Matcher(grammar)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([matcher.score(t.as_py()) for t in texts], pa.float64())

    return score


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from labels of two thirds of the doc_ids; the rest is held out."""
    most = 4000
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_corpus(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
    # The labels choose which texts are read for learning, so no others are moved.
    chosen = [labels.where(F.col("toxic") == t).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    labelled = saved(docs.join(chosen, "doc_id"), "labelled-documents")
    score = toxicity(learned_grammar(labelled, most))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
