"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z count as a-z.  Hashes come from prefix sums of a
polynomial over the bytes, so no Python object is made per word and memory
stays a small multiple of one piece of text, however long a document is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

PIECE_BYTES = 1 << 16
SLICE_BYTES = 1 << 23


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """Words of several texts in order: hash, row of the text, last two bytes."""

    hashes: np.ndarray
    rows: np.ndarray
    endings: np.ndarray


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slices(batch: pa.RecordBatch, text: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``slice_bytes`` of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    """Words of every text of an Arrow string column; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    hashes, starts, endings, a = [], [], [], 0
    up, down = _powers(_BASE, PIECE_BYTES + 1), _powers(_BASE_INVERSE, PIECE_BYTES + 1)
    while a < len(data):
        b = min(len(data), a + PIECE_BYTES)
        if b < len(data):
            gaps = np.flatnonzero(space[a:b])
            if len(gaps):
                b = a + int(gaps[-1]) + 1
            else:
                more = np.flatnonzero(space[b:])
                b = b + int(more[0]) + 1 if len(more) else len(data)
        if b - a > len(up) - 1:
            up, down = _powers(_BASE, b - a + 1), _powers(_BASE_INVERSE, b - a + 1)
        gap = space[a:b]
        before = np.concatenate(([True], gap[:-1])) | first[a:b]
        after = np.concatenate((gap[1:], [True])) | first[a + 1 : b + 1]
        start, end = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_CODE[data[a:b]] * up[: b - a], out=total[1:])
        hashes.append(mix((total[end + 1] - total[start]) * down[start]))
        starts.append(start + a)
        last = _CODE_LOWER[data[a:b][end]].astype(np.int64)
        endings.append(last + 256 * np.where(end > start, _CODE_LOWER[data[a:b][np.maximum(end - 1, 0)]], 0))
        a = b
    start = np.concatenate(starts)
    rows = np.searchsorted(bounds, start, "right") - 1
    return Words(np.concatenate(hashes), rows, np.concatenate(endings))


_CODE_LOWER = np.arange(256, dtype=np.int64)
_CODE_LOWER[ord("A") : ord("Z") + 1] += 32


def by_row(rows: np.ndarray, n: int) -> np.ndarray:
    """Bounds of each row's run in a sorted ``rows`` array: ``n + 1`` positions."""
    return np.searchsorted(rows, np.arange(n + 1))
