"""Spelling variants against comparing all pairs of words."""

import random

import numpy as np
import pytest

from lakeshift.llm import spelling_variants as spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    rows, forms = {}, {}
    for w, n in words.items():
        others = sorted((o for o in words if near(w, o)), key=lambda o: (-words[o], o))
        form = others[0] if others and words[others[0]] >= 10 * n else None
        forms[w] = form
        rows[w] = (form, n, len(others), words[form] if form else None)
    for w in rows:
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (rows[w][0], root, *rows[w][1:])
    return rows


@pytest.mark.parametrize("box", [spelling.BOX, 40])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    monkeypatch.setattr(spelling, "LEAF", 8)
    rng = random.Random(box)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(6, 10)))
        n = 5000
        while n > 1:
            counts[word] = n
            at, n = rng.randrange(len(word)), n // rng.choice([3, 11, 40])
            word = word[:at] + rng.choice(["", "x", word[at] + "a"]) + word[at + 1:]
    counts |= {"z" * 300: 50, "z" * 301: 4, "y" * 70: 2, "once" * 2: 1}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 3)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)
    assert len({len(w) for w in counts}) > 5 and any(r.root not in (r.form, r.word) for r in found)


def test_words_of_documents(spark, monkeypatch):
    monkeypatch.setattr("lakeshift.llm.words.PIECE_BYTES", 10)
    rows = [(1, "Ähnliche ähnliche STRASSEN, strassen-Strassen short œuvres1abcdefg"), (2, None), (3, ""), (None, "strassen")]
    found = spelling.document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "Ähnliche", 1), (1, "ähnliche", 1), (1, "strassen", 3), (1, "abcdefg", 1), (None, "strassen", 1)}
    assert spelling.spelling_variants(spelling.document_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_a_tree_reaches_every_box_within_one_edit():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 3, (300, 90)).astype(np.float32)
    tree = spelling.grown(counts, 5)
    asked = counts.copy()
    asked[:, 3] += 1
    asked[:, 5] = np.maximum(asked[:, 5] - 1, 0)
    seen = {(int(i), int(j)) for leaf, rows in spelling.reached(tree, asked, True, True) for i in rows for j in leaf}
    assert all((i, i) in seen for i in range(300)) and len(seen) < 300 * 300 / 2
