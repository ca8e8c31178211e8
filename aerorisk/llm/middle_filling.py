"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a row of units: each run of letters A-Z is one, and so is every other
code point. Two cuts between units, drawn from the document's id, part it into
prefix, middle and suffix, and the middle moves to the end behind markers:

    psm:  <P>prefix<S>suffix<M>middle
    spm:  <S>suffix<P>prefix<M>middle

Some texts stay plain, among them all that are empty or hold a marker, so that
every output can be turned back.

Cuts are given in units but made in bytes. The text is therefore divided into
blocks of fixed length, and a Fenwick tree over the blocks holds how many units
and code points begin in each. Walking down the tree finds the block of a cut
and the code points before it; only that block is then searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.words import text_slices

BLOCK = 256  # bytes
MARKERS = (b"<P>", b"<S>", b"<M>")
RESULT = "n long, form string, output string, prefix_chars long, middle_chars long"

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
FIRST_BYTE = np.arange(256) & 0xC0 != 0x80  # of a code point in UTF-8


class BlockCounts:
    """Counts of (units, code points) per block as a Fenwick tree.

    ``tree[i]`` is the sum over the blocks from ``i - (i & -i)`` to ``i - 1``.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.code_points = FIRST_BYTE[text]
        letters = LETTER[text]
        self.units = self.code_points.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        starts = np.arange(0, len(text), BLOCK)
        blocks = np.array([np.add.reduceat(c, starts, dtype=np.int64) for c in (self.units, self.code_points)]).T
        before = np.zeros((len(starts) + 1, 2), np.int64)
        np.cumsum(blocks, axis=0, out=before[1:])
        at = np.arange(len(before))
        self.tree = before - before[at - (at & -at)]
        self.n, self.n_chars = map(int, before[-1])

    def cut(self, unit: int) -> tuple[int, int]:
        """The byte and the code point at which a unit begins, counted from 0; the text's end if it is the one after the last."""
        if unit >= self.n:
            return len(self.units), self.n_chars
        block, left, chars = 0, unit, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step, 0] <= left:
                block += step
                left -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
        begin = block * BLOCK
        byte = int(np.flatnonzero(self.units[begin : begin + BLOCK])[left])
        return begin + byte, chars + int(np.count_nonzero(self.code_points[begin : begin + byte]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed alone; a missing id counts as empty text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(doc_id: int | None, text: bytes, seed: int, plain_percent: int, spm_percent: int) -> tuple:
    """The columns of RESULT for one text."""
    if not text:
        return 0, "plain", text, None, None
    counts = BlockCounts(np.frombuffer(text, np.uint8))
    one, other, keeps, order = draws(doc_id, seed)
    if keeps % 100 >= 100 - plain_percent or any(m in text for m in MARKERS):
        return counts.n, "plain", text, None, None
    low, high = sorted((one % (counts.n + 1), other % (counts.n + 1)))
    (begin, prefix_chars), (end, both_chars) = counts.cut(low), counts.cut(high)
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    form = "spm" if order % 100 < spm_percent else "psm"
    parts = (b"<S>", suffix, b"<P>", prefix) if form == "spm" else (b"<P>", prefix, b"<S>", suffix)
    return counts.n, form, b"".join((*parts, b"<M>", middle)), prefix_chars, both_chars - prefix_chars


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id and

    * n: the text's units,
    * form: plain, psm or spm,
    * output: the text in that form,
    * prefix_chars, middle_chars: code points, null if plain.

    A null text counts as empty. Rows with the same id are cut by the same draws.
    """
    names = ["doc_id", *(c.split()[0] for c in RESULT.split(", "))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in text_slices(batch["text"]):
                ids, held = batch["doc_id"].slice(at, len(bounds) - 1), data.tobytes()
                found = [rearrange(i, held[a:b], seed, plain_percent, spm_percent) for i, a, b in zip(ids.to_pylist(), bounds, bounds[1:], strict=False)]
                n, form, output, prefix, middle = zip(*found, strict=True)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(output, pa.binary()).cast(pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, {RESULT}")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged.

    A text with a marker stays plain, and no marker can arise where two parts
    meet, so the markers found are the three that were put in.
    """
    parts = F.split(output, "<[PSM]>")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
