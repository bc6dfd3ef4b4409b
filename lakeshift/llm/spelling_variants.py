"""Spelling variants: words that differ by one letter, grouped under the common spelling.

One inserted, deleted or replaced letter adds at most one letter to a word's letter counts
and takes at most one away, so near words lie within a distance of two. For each word
length, a k-d tree splits the count vectors into boxes. A small tree, grown from a sample,
deals the words to tasks: every word lives in one box and is looked up in all boxes that it
can reach by such a change. Within a box a second tree does the same down to a few words,
whose letters are then compared in order. The sample only balances the boxes; every word
is indexed and looked up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import saved
from lakeshift.llm.words import word_lists

# Latin letters as single bytes; A-Z are lower-cased before.
LETTERS = rb"a-z\xC0-\xFF"
LEAST_LETTERS = 7
# A spelling is a variant of one that occurs so many times as often.
TIMES = 10
# Words that the dealing trees are grown from, and the words wanted in a box.
SAMPLE = 200_000
BOX = 20_000
# Longer words are few; they have one box per length.
LONGEST_DEALT = 64
# Words of a leaf that are compared one by one, and look-ups made at once.
LEAF = 48
LOOKUPS = 50_000

_LETTER = np.full(256, -1)
_LETTER[97:123] = np.arange(26)
_LETTER[192:256] = np.arange(26, 90)


def document_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id``, ``word`` and ``n``: how often each word of ``least`` letters or more occurs
    in a document. Null and empty texts have no words; repeated rows give theirs each time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, numbers = [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                found = Counter()
                # Letters beyond Latin-1 become "?" and so end a word.
                for some in word_lists((text.as_py() or "").encode("latin-1", "replace").lower(), LETTERS, least):
                    found.update(some)
                ids.append(pa.repeat(doc_id, len(found)))
                words += [w.decode("latin-1") for w in found]
                numbers += found.values()
            if words:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(ids), pa.array(words), pa.array(numbers, pa.int64())], ["doc_id", "word", "n"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, word string, n long")


def letter_matrix(words: pa.Array) -> np.ndarray:
    """One row of bytes for each word; all must have the same length."""
    return np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of the 90 letters occurs in each row."""
    n = len(letters)
    at = _LETTER[letters] + 90 * np.arange(n)[:, None]
    return np.bincount(at.ravel(), minlength=90 * n).reshape(n, 90).astype(np.float32)


def grown(counts: np.ndarray, most: int, rows: np.ndarray | None = None):
    """A k-d tree over the rows of ``counts``: nested (letter, cut, low side, high side), where
    the low side has at most ``cut`` of the letter. Leaves are row numbers: ``most`` at most,
    unless all their counts are equal."""
    rows = np.arange(len(counts)) if rows is None else rows
    if len(rows) <= most:
        return rows
    own = counts[rows]
    middle = np.floor(np.median(own, axis=0))
    best = None
    for cut in (middle - 1, middle):
        uneven = np.abs((own <= cut).mean(axis=0) - 0.5)
        letter = int(uneven.argmin())
        if best is None or uneven[letter] < best[0]:
            best = uneven[letter], letter, cut[letter]
    uneven, letter, cut = best
    if uneven >= 0.5:
        return rows
    low = own[:, letter] <= cut
    return letter, cut, grown(counts, most, rows[low]), grown(counts, most, rows[~low])


def reached(tree, counts: np.ndarray, more: bool, fewer: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that lie in its box, or that come to lie there
    with one letter ``more``, one ``fewer``, or both."""
    n = len(counts)
    stack = [(tree, np.arange(n), np.full(n, more), np.full(n, fewer))]
    while stack:
        node, rows, more, fewer = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, np.ndarray):
            yield node, rows
            continue
        letter, cut, low, high = node
        own = counts[rows, letter]
        above = own > cut
        into_low, into_high = ~above | (fewer & (own == cut + 1)), above | (more & (own == cut))
        stack.append((low, rows[into_low], more[into_low], (fewer & ~above)[into_low]))
        stack.append((high, rows[into_high], (more & above)[into_high], fewer[into_high]))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced, inserted or deleted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1)
    return (before | (short == long[:, 1:])).all(axis=1)


def near_words(home: np.ndarray, tree, home_counts: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``asked``: how many of ``home`` are near, and the first such row."""
    number, first = np.zeros(len(asked), np.int64), np.full(len(asked), len(home))
    counts = letter_counts(asked)
    squares, home_squares = (counts ** 2).sum(axis=1), (home_counts ** 2).sum(axis=1)
    for leaf, rows in reached(tree, counts, asked.shape[1] <= home.shape[1], asked.shape[1] >= home.shape[1]):
        # Counts that differ by one at most have equal sums of differences and of their squares.
        apart = squares[rows, None] + home_squares[leaf] - 2 * counts[rows] @ home_counts[leaf].T
        i, j = np.nonzero(apart < 2.5)
        i, j = rows[i], leaf[j]
        near = one_edit_apart(asked[i], home[j])
        number += np.bincount(i[near], minlength=len(asked))
        np.minimum.at(first, i[near], j[near])
    return number, first


def _boxes(sample: pa.Array, total: int) -> dict[int, object]:
    """The dealing tree of each word length that the sample holds."""
    lengths = np.array([len(w) for w in sample.to_pylist()])
    most = max(1, BOX * len(sample) // max(total, 1))
    return {int(n): grown(letter_counts(letter_matrix(sample.filter(pa.array(lengths == n)))), most) for n in np.unique(lengths)}


def near_spellings(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``letters``: Latin-1 bytes, ``n``) that has near words:
    ``letters``, ``n_near``, and the most frequent one as ``near`` and ``near_n``."""
    sample = words.where(F.length("letters") <= LONGEST_DEALT).select("letters").orderBy(F.xxhash64("letters")).limit(SAMPLE).toArrow()
    trees = _boxes(sample.column("letters").combine_chunks(), words.count())
    one_box = np.zeros(1, np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w.as_py()) for w in batch.column("letters")])
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                counts = letter_counts(letter_matrix(own.column("letters")))
                for other in (length - 1, length, length + 1):
                    tree = trees.get(other, one_box)
                    for lookup in (True, False) if other == length else (True,):
                        for leaf, rows in reached(tree, counts, lookup and length <= other, lookup and length >= other):
                            some = own.take(pa.array(rows))
                            n = pa.nulls(len(rows), pa.int64()) if lookup else some.column("n")
                            yield pa.RecordBatch.from_arrays(
                                [pa.repeat(other, len(rows)), pa.repeat(int(leaf[0]), len(rows)), some.column("letters"), n], ["length", "box", "letters", "n"])

    def search(table: pa.Table) -> pa.Table:
        length, letters, n = table.column("length")[0].as_py(), table.column("letters").combine_chunks(), table.column("n").combine_chunks()
        known = n.is_valid()
        home, often, asked = letters.filter(known), n.filter(known).to_numpy(), letters.filter(known.cast(pa.int8()).to_numpy(zero_copy_only=False) == 0)
        out = []
        if len(home):
            matrix = letter_matrix(home)
            # The most frequent word first; of equally frequent ones, the first in letter order.
            order = np.lexsort((*matrix.T[::-1], -often))
            matrix, often = matrix[order], often[order]
            counts = letter_counts(matrix)
            tree = grown(counts, LEAF)
            lengths = np.array([len(w) for w in asked.to_pylist()])
            for other in np.unique(lengths).tolist():
                some = asked.filter(pa.array(lengths == other))
                for at in range(0, len(some), LOOKUPS):
                    part = some.slice(at, LOOKUPS)
                    number, first = near_words(matrix, tree, counts, letter_matrix(part))
                    found = np.flatnonzero(number)
                    near = [matrix[i].tobytes() for i in first[found]]
                    out.append(pa.table([part.take(pa.array(found)), pa.array(number[found]), pa.array(near, pa.binary()), pa.array(often[first[found]])], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.binary(), pa.int64(), pa.binary(), pa.int64())], names)

    names = ["letters", "n_near", "near", "near_n"]
    dealt = words.mapInArrow(deal, "length long, box long, letters binary, n long")
    found = dealt.groupBy("length", "box").applyInArrow(search, "letters binary, n_near long, near binary, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("letters").agg(F.sum("n_near").alias("n_near"), best).select("letters", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``forms`` (``word``, ``form``) from each word ends.

    A form occurs TIMES as often as its word, so there are no circles and all paths are
    short. Each round doubles how far a word has got.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        step = saved(roots.join(ahead, F.col("root") == F.col("via"), "left").select("word", F.coalesce("further", "root").alias("root"), F.col("via").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word that occurs at least twice, with the spelling it is a variant of.

    ``words`` has ``word`` (small Latin letters) and ``n``; equal words are added up, and
    null ones left out. Returns ``word``, ``form`` (its most frequent near word, if that
    occurs TIMES as often), ``root`` (where following forms ends; the word itself without a
    form), ``n``, ``n_near`` and ``form_n``. An empty table gives an empty result.
    """
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where("n >= 2")
    counted = saved(counted.select(F.encode("word", "ISO-8859-1").alias("letters"), "n"), "spellings")
    rows = counted.join(near_spellings(counted), "letters", "left")
    text = lambda c: F.decode(c, "ISO-8859-1")
    common = F.col("near_n") >= TIMES * F.col("n")
    rows = saved(rows.select(text("letters").alias("word"), F.when(common, text("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(common, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = last_forms(rows.where("form is not null").select("word", "form"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
