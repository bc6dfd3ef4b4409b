"""License notices against a plain search of every block and every word."""

import random
import re

from lakeshift.llm import license_blocks

TEMPLATES = [("mit", "released under the mit license"), ("long", "one two three four five six seven eight nine ten")]
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license")]


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for label, phrase in PHRASES:
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i: i + len(p)] == p]
        places += found
        labels |= {label} if found else set()
    for label, template in TEMPLATES:
        t = set(template.split())
        if any(len(t & set(words[i: i + 20])) >= 0.9 * len(t) for i in range(0, max(len(words), 1), 10)):
            labels.add(label)
    return len(words), sorted(places), sorted(labels)


def test_matches_equal_a_plain_search(spark):
    # Made-up texts: words of the templates in random order among others, and odd rows.
    rng = random.Random(3)
    pool = " ".join(t for _, t in TEMPLATES + PHRASES).split() + ["CC-BY", "General", "Öl", "x"]
    texts = [" ".join(rng.choice(pool) for _ in range(n % 90)) for n in range(150)] + [
        None, "", "...", "Released under the MIT License.", "CC BY" * 3, "general public license " * 40, "x " * 28 + "cc by", "One-two,three four five six seven eight nine"]
    df = spark.createDataFrame([(i if i % 50 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs, matches = license_blocks.license_matches(df, TEMPLATES, PHRASES)
    found = {r.row: [r.n_words, [], set()] for r in docs.collect()}
    for r in matches.collect():
        found[r.row][1] += r.places or []
        found[r.row][2].add(r.label)
        assert 0.9 <= r.containment <= 1
    assert sorted((n, sorted(p), sorted(s)) for n, p, s in found.values()) == sorted(map(expected, texts))


def test_an_empty_table_has_no_matches(spark):
    docs, matches = license_blocks.license_matches(spark.createDataFrame([], "doc_id long, text string"))
    assert docs.count() == matches.count() == 0
