"""Packing texts into token sequences of fixed capacity.

Only texts longer than a sequence are cut. All others are packed whole by
minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum table, held as a bitset, finds the fullest feasible combination of
the lengths that remain.

The packing needs only how many pieces have each length, at most ``capacity``
numbers however large the corpus, so it is solved for the whole corpus at
once. Spark tokenizes, ranks the pieces within their length, and places each
by its rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep
from aerorisk.llm.tokens import chunk_tokenizer
from aerorisk.llm.words import text_slices

END_OF_TEXT = 0
PIECES_PER_GROUP = 100_000  # ranked together in one task

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Place every text of ``documents`` (doc_id, text) in as few sequences as it can.

    Returns one row per piece: its place in the document (``piece``,
    ``start``), ``length``, ``ids_crc32`` and, with ``keep_ids``, the ids
    themselves; then the sequence and the place there. Each text ends with
    id 0, so a null or empty text is one piece of length 1. Repeated rows are
    packed as often as they occur. Other columns are ignored.
    """
    pieces = keep(cut(documents, tokenizer_file, capacity, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = Slots(counts, capacity)

    groups = sum(counts.values()) // PIECES_PER_GROUP + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = pieces.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("rank", within).join(earlier, ["length", "group"]).withColumn("rank", F.col("rank") - 1 + F.col("earlier")).drop("group", "earlier")
    names = [c for c in pieces.columns if c != "group"]
    schema = ", ".join(f"{c} {t}" for c, t in ranked.select(names).dtypes) + ", sequence_id long, offset long"
    return ranked.select(*names, "rank").mapInArrow(slots.place, schema)


def cut(documents: DataFrame, tokenizer_file: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize each text and cut it into pieces of at most ``capacity`` ids."""
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    schema = PIECES + (", ids array<long>" if keep_ids else "")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_tokenizer(definition.value).encode
        for batch in batches:
            rows, doc_ids = [], batch["doc_id"].to_pylist()
            for first, data, bounds in text_slices(batch["text"]):
                ids, ends = encode(data, bounds)
                ids = np.insert(ids, ends[1:], END_OF_TEXT).astype("<u4", copy=False)
                for doc_id, (begin, end) in zip(doc_ids[first:], pairwise((ends + np.arange(len(ends))).tolist()), strict=False):
                    for k, at in enumerate(range(begin, end, capacity)):
                        piece = ids[at : min(at + capacity, end)]
                        rows.append((doc_id, k, at - begin, len(piece), zlib.crc32(piece), *([piece.astype(np.int64)] if keep_ids else [])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            columns = list(zip(*rows, strict=True)) or [[]] * (5 + keep_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], [f.split()[0] for f in schema.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def fill_patterns(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths, and how many sequences to fill with each, until no piece is left."""
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    while left:
        longest = next(iter(left))
        pattern = {longest: 1}
        for n in fullest({n: c - (n == longest) for n, c in left.items()}, capacity - longest):
            pattern[n] = pattern.get(n, 0) + 1
        times = min(left[n] // m for n, m in pattern.items())
        yield pattern, times
        for n, m in pattern.items():
            left[n] -= m * times
            if not left[n]:
                del left[n]


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths whose sum comes closest to ``room`` without exceeding it.

    Bit ``s`` of ``reach`` says that some of the lengths seen so far sum to
    ``s``. Lengths come in falling order and the search ends at a perfect
    fill, so short pieces stay for the gaps that only they can fill.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for n, count in counts.items():
        most, block = min(count, room // n), 1
        while most > 0:
            block = min(block, most)
            steps.append((reach, n, block))
            reach |= (reach << (n * block)) & mask
            most, block = most - block, block * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, n, block in reversed(steps):
        if not before >> total & 1:
            chosen += [n] * block
            total -= n * block
    return chosen


class Slots:
    """Where the piece with a given length and rank goes."""

    def __init__(self, counts: dict[int, int], capacity: int):
        used = dict.fromkeys(counts, 0)
        rows, sequence = [], 0
        for pattern, times in fill_patterns(counts, capacity):
            offset = 0
            for n, m in pattern.items():
                rows.append((n, used[n], m, sequence, offset))
                used[n] += m * times
                offset += m * n
            sequence += times
        self.sequences = sequence
        self._length, self._from, self._each, self._sequence, self._offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Swap each piece's ``rank`` for its sequence and the offset there."""
        starts = self._length << 48 | self._from
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            row = np.searchsorted(starts, length << 48 | rank, "right") - 1
            turn, nth = np.divmod(rank - self._from[row], self._each[row])
            names = [n for n in batch.schema.names if n != "rank"]
            places = [pa.array(self._sequence[row] + turn), pa.array(self._offset[row] + nth * length)]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *places], [*names, "sequence_id", "offset"])
