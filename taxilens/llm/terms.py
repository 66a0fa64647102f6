"""Terms of whole texts: runs of letters or digits, where every character beyond ASCII counts as a letter.

Only A-Z turn into a-z.  Terms are UTF-8 bytes, which Spark and Python order alike.
"""

from __future__ import annotations

from collections.abc import Iterator

PIECE_BYTES = 1 << 20

_LETTERS = {*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_DIGITS = {*b"0123456789"}


def _table(kept: set[int]) -> bytes:
    lower = bytes(range(256)).lower()
    return bytes(b if b in kept else 32 for b in lower)


LETTER_TERMS = _table(_LETTERS)
WORD_TERMS = _table(_LETTERS | _DIGITS)
# Keeps every byte but turns ASCII white space into blanks.
SPACED_WORDS = bytes(32 if b in b"\t\n\v\f\r" else b for b in range(256))


def term_lists(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists that hold about ``PIECE_BYTES`` of it each; none for null."""
    data = (text or b"").translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
