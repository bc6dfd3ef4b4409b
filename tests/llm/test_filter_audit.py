"""The filter audit against counting every document through every order."""

import re
from itertools import permutations

from lakeshift.llm import filter_audit

# Made-up texts, odd ones included.
TEXTS = ["", None, "a b c", "a a a a a", "SHOUT it OUT", "cost: 5$ & more", "Ünï cödé \x0b words\x0chere", "A", " \n ", "word " * 250,
         " ".join(f"w{i}" for i in range(210)), " ".join(f"w{i}" for i in range(210)) + " #", "ß" * 300, "a a a a a"]


def fails(rows):
    """The failed filters of each (doc_id, text), worked out one character at a time."""
    out = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""), "D": bool(re.search(r"[#$%&*|]", text or "")),
                 "E": any((t or "") == (text or "") and doc_id is not None and i < doc_id if i is not None else False for i, t in rows)
                      or (doc_id is None and any((t or "") == (text or "") and i is not None for i, t in rows))}
        out.append("".join(k for k, v in tests.items() if v))
    return out


def test_failed_filters_match_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "a b c"), (None, "only here"), (None, "only here"), (3, "a a a a a")]
    df = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    found = filter_audit.failed_filters(df, df.lang).collect()
    key = lambda r: (str(r[0]), r[1])
    assert sorted([(r.doc_id, r.failed) for r in found], key=key) == sorted(zip([i for i, _ in rows], fails(rows)), key=key)


def test_words_that_cross_slices_are_counted_once(monkeypatch):
    monkeypatch.setattr(filter_audit, "SLICE", 7)
    text = "one two THREE four$ one fünfhundertfünfundfünfzig  two\nend"
    words = re.findall(r"\S+", text)
    assert filter_audit.measures_of(text.encode()) == (len(words), len(set(words)), 5, len(text), 1)
    assert filter_audit.measures_of(b"") == (0, 0, 0, 0, 0)


def test_every_order_matches_counting_documents_one_by_one(spark):
    letters, docs = "ABC", [("x", f, i % 2 == 0, i % 3 == 0) for i, f in enumerate(["", "A", "AB", "ABC", "C", "BC", "", "B", "AC", "ABC"])] + [("", "B", None, True)]
    found = filter_audit.order_effects(spark.createDataFrame(docs, "part string, failed string, good boolean, toxic boolean"), letters).collect()
    expected, shapley = [], {}
    for part in ("x", ""):
        own = [d for d in docs if d[0] == part]
        for order in permutations(letters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                expected.append((part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in own) - len(gone),
                                 sum(d[1] == f for d in own), sum(bool(d[2]) for d in gone), sum(bool(d[3]) for d in gone)))
    assert sorted(tuple(r)[:-1] for r in found) == sorted(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_audit.order_effects(spark.createDataFrame([], "part string, failed string, good boolean, toxic boolean"), letters).count() == 0
