"""Words of Arrow text columns as 64-bit hashes, computed for a whole batch at once.

A word's hash is a polynomial of its bytes, read off prefix sums over the batch's
byte buffer, so no Python object is made per word. Two different words share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
ALNUM = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
NOT_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())
_STEP = 0x9E3779B97F4A7C15
_PIECE = 1 << 20
#: Bytes of text that are worked on at once where equal words are put together: a batch can hold far more.
SLICE = 1 << 21
#: The same where every text is worked on by itself; the arrays for it take up to a hundred times as much.
ROW_SLICE = 1 << 18


class Words(NamedTuple):
    """Words of a batch: ``hashes``, byte ranges ``starts``/``ends`` in ``data``, and
    ``bounds``: text i has the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's offsets in it; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
    for s in steps:
        s[:1] = 1
        np.multiply.accumulate(s, out=s)
    return steps


def split_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = False) -> Words:
    """Split every text at the separator bytes; ``lower`` reads A-Z as a-z in the hashes."""
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if lower:
        values[65:91] = values[97:123]
    hashes = np.empty(len(starts), np.uint64)
    powers = inverse = np.zeros(0, np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
        size = int(ends[to - 1] - low)
        if size > len(powers):
            powers, inverse = _powers(max(size, min(_PIECE, len(data))))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * powers[:size], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = mix((sums[b] - sums[a]) * inverse[a])
        at = to
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the bounds of each text's runs."""
    n = max(0, len(words.hashes) - width + 1)
    runs = words.hashes[:n].copy()
    for i in range(1, width):
        runs = mix(runs * np.uint64(_STEP) + words.hashes[i : n + i])
    counts = np.maximum(0, np.diff(words.bounds) - width + 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if n:
        keep = np.zeros(n + 1, np.int64)
        some = counts > 0
        np.add.at(keep, words.bounds[:-1][some], 1)
        np.add.at(keep, words.bounds[:-1][some] + counts[some], -1)
        runs = runs[np.cumsum(keep[:n]) > 0]
    return runs, bounds


def word_strings(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow string column."""
    raw = words.data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(words.starts[which].tolist(), words.ends[which].tolist())], pa.binary()).cast(pa.string())


def slices(*columns: pa.Array, size: int = SLICE) -> Iterator[tuple[pa.Array, ...]]:
    """The rows in order, in parts of about ``size`` bytes of the first column; a longer text is a part by itself."""
    _, offsets = text_bytes(columns[0])
    at = 0
    while at < len(columns[0]) or at == 0:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield tuple(c.slice(at, to - at) for c in columns)
        at = to


def text_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes of their first column."""
    for batch in batches:
        for columns in slices(*batch.columns, size=size):
            yield pa.RecordBatch.from_arrays(list(columns), batch.schema.names)


def sliced(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """The function applied slice by slice, so that its memory doesn't grow with the batch."""

    @wraps(function)
    def apply(*columns):
        return pa.concat_arrays([function(*part) for part in slices(*columns, size=ROW_SLICE)])

    return apply
