"""Words of many texts at once, as 64-bit hashes held in numpy arrays.

Every corpus operator that compares words works on the arrays made here, so
tasks never hold a Python object per word. A text column arrives as an Arrow
array; :func:`text_slices` cuts it into runs of whole texts of a quarter of a megabyte
and :func:`split_words` finds the words of such a run and hashes them.

A word's hash is a polynomial over its bytes, read off one running sum over
the run, then mixed. Two different words share a hash with a chance of about
2**-64, which the operators accept.

A null text has no words, like an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SPACES = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass(frozen=True)
class Alphabet:
    """What each of the 256 byte values means: its code, and whether it parts words."""

    codes: np.ndarray
    parts: np.ndarray


def alphabet(separators: bytes = SPACES, fold_case: bool = False) -> Alphabet:
    """``fold_case`` gives A-Z the codes of a-z; other letters keep their case."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    parts = np.zeros(256, bool)
    parts[list(separators)] = True
    return Alphabet(codes, parts)


@dataclass(frozen=True)
class Words:
    """``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte places in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` neighbouring hashes; ``len - width + 1`` of them."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mix(out)


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's place in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the number of the first, their bytes, and each text's bounds in these."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def split_words(data: np.ndarray, bounds: np.ndarray, letters: Alphabet) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(letters.parts[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power("up", len(data)), _power("down", len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters.codes[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(hashes, np.searchsorted(start, bounds), start, end, data)


def _power(kind: str, n: int) -> np.ndarray:
    """Powers of the base, or of its inverse modulo 2**64, grown on demand."""
    if len(_powers[kind]) < n + 1:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n + 1, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]
