"""Words of long byte strings, a bounded list at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20


def word_lists(raw: bytes, letters: bytes, least: int = 1) -> Iterator[list[bytes]]:
    """Maximal runs of ``letters`` (what stands between the brackets of a pattern) of
    ``least`` bytes or more, in order. Each list covers about PIECE_BYTES of ``raw``."""
    word, rest = re.compile(b"[%b]{%d,}" % (letters, least)), re.compile(b"[%b]*" % letters)
    at = 0
    while at < len(raw):
        end = rest.match(raw, min(at + PIECE_BYTES, len(raw))).end()
        yield word.findall(raw, at, end)
        at = end
