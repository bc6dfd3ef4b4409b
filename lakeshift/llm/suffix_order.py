"""Suffix sorting by induction, with queues and texts kept in files.

The suffixes that begin a rise after a fall (LMS) are put in order first: by the text
between them, and where that repeats, by the order of the shorter string of its ranks.
All other suffixes follow by induction. Each character has a queue of suffixes in their
final order; taking a queue's entries in turn puts the suffixes one place to their left
at the end of the queues of their own first characters. The queues together are the
suffix array. They lie in memory-mapped scratch files, so a text may exceed memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

# A text of up to so many characters is sorted in memory.
IN_MEMORY = 1 << 24
# Passes over a whole order take so many entries at a time.
IN_SLICE = 1 << 20


def scratch(n: int, dtype) -> np.ndarray:
    """An array in an unnamed file that vanishes with it, or in memory if it is small."""
    if n <= IN_MEMORY:
        return np.empty(n, dtype)
    with tempfile.TemporaryFile() as file:
        return np.memmap(file, dtype, "w+", shape=(n,))


def places(n: int) -> type:
    """The smallest integer type that holds every place in a text of ``n`` characters."""
    return np.int32 if n < 2**31 else np.int64


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. The last character must be the
    smallest and occur once."""
    up = np.ones(len(text), bool)
    for begin in reversed(range(0, len(text) - 1, IN_SLICE)):
        part = text[begin: begin + IN_SLICE + 1]
        own = up[begin: begin + len(part) - 1]
        own[:] = up[begin + len(part) - 1]
        differs = np.flatnonzero(part[1:] != part[:-1])
        if len(differs):
            # A run of equal characters rises or falls with the first one that differs after it.
            runs = np.diff(differs, prepend=-1)
            own[: differs[-1] + 1] = np.repeat(part[differs + 1] > part[differs], runs)
    return up


def induced(text: np.ndarray, up: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that the LMS suffixes ``seeds`` induce, in the order they are given."""
    n_chars = int(text.max()) + 1
    sizes = sum(np.bincount(text[a: a + IN_SLICE], minlength=n_chars) for a in range(0, len(text), IN_SLICE))
    first = np.concatenate([[0], np.cumsum(sizes)])
    used = np.flatnonzero(sizes).tolist()
    order = scratch(len(text), places(len(text)))

    by_char = seeds[np.argsort(text[seeds], kind="stable")]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[seeds], minlength=len(sizes)))])

    def left_of(batch: np.ndarray, rises: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left = batch[batch > 0] - 1
        left = left[up[left] == rises]
        chars = text[left]
        sort = np.argsort(chars, kind="stable")
        left, chars = left[sort], chars[sort]
        cuts = np.concatenate([[0], np.flatnonzero(chars[1:] != chars[:-1]) + 1, [len(chars)]]) if len(chars) else np.zeros(1, np.int64)
        return left, chars, cuts

    head = first[:-1].copy()
    for c in used:
        done = first[c]
        seeded = False
        while done < head[c] or not seeded:
            if done < head[c]:
                batch, done = np.array(order[done: head[c]]), head[c]
            else:
                batch, seeded = by_char[ends[c]: ends[c + 1]], True
            left, chars, cuts = left_of(batch, False)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                at = head[chars[a]]
                order[at: at + b - a] = left[a:b]
                head[chars[a]] += b - a

    tail = first[1:].copy()
    for c in reversed(used):
        done = first[c + 1]
        falling = False
        while done > tail[c] or not falling:
            if done > tail[c]:
                batch, done = np.array(order[tail[c]: done])[::-1], tail[c]
            else:
                batch, falling = np.array(order[first[c]: head[c]])[::-1], True
            left, chars, cuts = left_of(batch, True)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                at = tail[chars[a]]
                order[at - (b - a): at] = left[a:b][::-1]
                tail[chars[a]] -= b - a
    order[0] = len(text) - 1
    return order


def settled(order: np.ndarray, same: np.ndarray, depth: int) -> np.ndarray:
    """Put the suffixes of a string of ranks in order of their first ``depth`` ranks or more.

    ``order`` has them by their first rank, and ``same`` tells which have that of the one
    before. Doubling the length compared, only those that are still equal are sorted again.
    """
    at = np.arange(len(order), dtype=order.dtype)
    rank = np.empty_like(at)
    rank[order] = np.maximum.accumulate(np.where(same, 0, at))
    equal, reach = at[same | np.append(same[1:], False)], 1
    while reach < depth and len(equal):
        own = order[equal]
        ahead = own.astype(np.int64) + reach
        both = rank[own].astype(np.int64) * (len(order) + 1) + np.where(ahead < len(order), rank[np.minimum(ahead, len(order) - 1)] + 1, 0)
        sort = np.argsort(both, kind="stable")
        own, both = own[sort], both[sort]
        same = np.concatenate([[False], both[1:] == both[:-1]])
        order[equal] = own
        rank[own] = np.maximum.accumulate(np.where(same, 0, equal))
        equal = equal[same | np.append(same[1:], False)]
        reach *= 2
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``text`` in order of their first ``depth`` characters or more.

    ``text`` holds small unsigned integers; the last is 0 and occurs nowhere else.
    """
    up = rising(text)
    lms = (np.flatnonzero(up[1:] & ~up[:-1]) + 1).astype(places(len(text)))
    if len(lms) < 2:
        return induced(text, up, lms)
    order = induced(text, up, lms)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    ordered = np.concatenate([part[is_lms[part]] for part in np.array_split(order, len(order) // IN_SLICE + 1)])
    del order, is_lms
    numbers = np.empty(len(text), lms.dtype)
    numbers[lms] = np.arange(len(lms))
    number = numbers[ordered]
    del numbers
    # The text from one LMS suffix to the next, compared between neighbours in the order.
    sizes = (np.diff(lms, append=lms.dtype.type(len(text) - 1)) + 1)[number]
    same = np.concatenate([[False], sizes[1:] == sizes[:-1]])
    longest, left = int(sizes.max()), np.flatnonzero(same).astype(lms.dtype)
    for k in range(longest):
        left = left[sizes[left] > k]
        if not len(left):
            break
        differ = text[ordered[left] + k] != text[ordered[left - 1] + k]
        same[left[differ]] = False
        left = left[~differ]
    del sizes, left
    if same.any():
        del ordered
        # LMS suffixes are two characters apart at least.
        ordered = lms[settled(number, same, (depth + 1) // 2)]
    return induced(text, up, ordered)
