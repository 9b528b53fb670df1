"""Word hashes of whole batches of texts, computed on their UTF-8 bytes.

Every function works on one Arrow column at a time inside a Spark task. A word
hash is a polynomial over the word's bytes, read off a running sum, so a batch
costs a few vector operations however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def utf8_slabs(column: pa.Array, slab_bytes: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slab_bytes``.

    Yields the first row's number, the run's bytes, and the offset of each row
    in them (one more than rows). Null texts are empty. A longer text makes a
    run of its own, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + slab_bytes, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below n."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes, and the first word of each row.

    Runs never reach over a row's end.
    """
    n = len(inside)
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    firsts = at[:-1][at[:-1] < n]
    before[firsts] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    lasts = at[1:][at[1:] > 0] - 1
    after[lasts] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, at)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of byte values; equal spans have equal hashes."""
    size = max(SLAB_BYTES * 2, 1 << int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each ``width`` words in a row (also over the ends of rows)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = (total + words[k : k + n]) * np.uint64(BASE)
    return mixed(total)


def shingle_sets(data: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's set of word shingles as sorted distinct hashes.

    Words are runs without ASCII white space, compared with A-Z as a-z. A row
    with fewer than ``width`` words has its whole sequence as its one shingle;
    a row without words has none.
    """
    starts, ends, first = word_spans(~WHITE_SPACE[data], at)
    words = span_hashes(LOWER_ASCII[data], starts, ends)
    windows = window_hashes(words, width)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(windows[a : b - width + 1])
        else:
            yield window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
