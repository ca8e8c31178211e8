"""Removing passages that repeat an earlier document, found by recompression.

Recompression shortens a word sequence in rounds. In each round every symbol
falls into a left or a right class by its name, and each left symbol followed
by a right one becomes a single new symbol, named by the two. Names are hashes,
so all tasks give the same pair the same name. Whether two symbols join
depends on nothing but the symbols next to them: inside equal passages,
whatever surrounds these, the same high-level symbols appear.

:func:`anchors` picks for each window of words the longest symbol that the
window alone determines. Two documents can share a window only if they share
its symbol. So Spark deals the windows out by their symbols, several to a row,
and looks at single windows only where two documents meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep
from aerorisk.llm.words import Words, alphabet, combine, mix, split_words, text_slices

WORDS = alphabet()
ROUNDS = 6

RUNS = "anchor long, doc_id long, start int, many int"
KEPT = "doc_id long, n_words long, n_removed long, kept string"


def anchors(words: Words, width: int) -> np.ndarray:
    """For the window that starts at each word, the name of its anchor; windows that leave the text get 0.

    A symbol may serve the windows that hold all words its making depended on
    (``low`` to ``high``). The longest wins, then the one with the largest
    name. Names start with the symbol's length. A window without any joined
    symbol, such as a run of one word, is named as a whole.
    """
    n = len(words.hashes)
    if n < width:
        return np.zeros(n, np.uint64)
    name, size = words.hashes, words.end - words.start
    low, high = np.arange(n), np.arange(n) + 1
    text = words.text_of
    best = np.zeros((width + 1, n + width), np.uint64)  # by number of words depended on, and the first of them
    for turn in range(ROUNDS):
        right = (mix(name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        joined = np.r_[~right[:-1] & right[1:] & (text[:-1] == text[1:]), False]
        taken = np.r_[False, joined[:-1]]
        pair = np.flatnonzero(joined)
        # A left symbol stayed alone because of what follows it, a right one because of what comes before.
        after, before = np.r_[high[1:], n + width], np.r_[-width, low[:-1]]
        edge_after, edge_before = np.r_[text[1:] != text[:-1], True], np.r_[True, text[1:] != text[:-1]]
        new_high = np.where(right, high, np.where(edge_after, high + width, after))
        new_low = np.where(right, np.where(edge_before, low - width, before), low)
        name = name.copy()
        name[pair] = mix(name[pair] * np.uint64(0x9E3779B97F4A7C15) + name[pair + 1])
        size = size.copy()
        size[pair] += size[pair + 1]
        new_low[pair], new_high[pair] = low[pair], high[pair + 1]
        span = new_high[pair] - new_low[pair]
        fits = pair[(span <= width) & (new_low[pair] >= 0)]
        np.maximum.at(best, (new_high[fits] - new_low[fits], new_low[fits]), np.minimum(size[fits], 255).astype(np.uint64) << np.uint64(56) | name[fits] >> np.uint64(8))
        left = ~taken
        name, size, low, high, text = name[left], size[left], new_low[left], new_high[left], text[left]
    found = np.zeros(n, np.uint64)
    reach = np.zeros(n + width, np.uint64)
    for span in range(2, width + 1):
        np.maximum(reach, best[span], out=reach)
        shift = width - span
        np.maximum(found, reach[shift : shift + n], out=found)
    whole = np.r_[combine(words.hashes, width), np.zeros(width - 1, np.uint64)]
    found = np.where(found == 0, whole >> np.uint64(8), found)
    found[np.arange(n) + width > np.repeat(words.first[1:], words.counts)] = 0
    return found


def runs(documents: DataFrame, width: int) -> DataFrame:
    """Neighbouring windows with the same anchor, as one row with the first one's place and their number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for at, data, bounds in text_slices(batch["text"]):
                words = split_words(data, bounds, WORDS)
                name = anchors(words, width)
                starts = np.flatnonzero(name)
                if not len(starts):
                    continue
                name, text = name[starts], words.text_of[starts]
                begins = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]) | (starts[1:] != starts[:-1] + 1)])
                many = np.diff(np.r_[begins, len(starts)])
                columns = [name[begins].view(np.int64), ids[at + text[begins]], (starts - words.first[text])[begins].astype(np.int32), many.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], [c.split()[0] for c in RUNS.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(rows, RUNS)


def windows_at(documents: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """(doc_id, start, window): the hash of each window at ``places`` (doc_id, starts, many)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in text_slices(batch["text"]):
                words = split_words(data, bounds, WORDS)
                hashes, some, found = combine(words.hashes, width), batch.slice(at, len(bounds) - 1), []
                for i, doc_id in enumerate(some["doc_id"].to_pylist()):
                    first, many = some["starts"][i].values.to_numpy(), some["many"][i].values.to_numpy()
                    start = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
                    start = start[start <= words.counts[i] - width]
                    found.append((np.full(len(start), doc_id), start, hashes[words.first[i] + start].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["doc_id", "start", "window"])

    return documents.select("doc_id", "text").join(places, "doc_id").select("doc_id", "text", "starts", "many").mapInArrow(rows, "doc_id long, start long, window long")


def repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, starts): where windows stand whose words also occur in a document with a smaller doc_id.

    Only the places of windows travel with the anchors. What the windows say is
    read again, as hashes of 64 bits, where documents meet in an anchor.
    """
    by_anchor = Window.partitionBy("anchor")
    met = runs(documents, width).withColumn("least", F.min("doc_id").over(by_anchor)).withColumn("most", F.max("doc_id").over(by_anchor)).where("least < most")
    places = keep(met.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("many").alias("many")), "shared-anchors")
    first = F.min("doc_id").over(Window.partitionBy("window"))
    repeats = windows_at(documents, places, width).withColumn("first", first).where("doc_id > first")
    return repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(documents: DataFrame, width: int = 13) -> DataFrame:
    """``documents`` (doc_id, text) without the passages that an earlier document has.

    A word goes if any window of ``width`` words around it also occurs in a
    document with a smaller doc_id, as the texts were before any removal.
    Returns doc_id, n_words, n_removed and ``kept``, the other words joined by
    single spaces. Null texts have no words; texts shorter than a window stay.
    Rows that share a doc_id are one document: what goes from one of them goes
    from the same places of the others.
    """
    starts = keep(repeated_windows(documents, width), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"].cast(pa.large_binary()), batch["starts"], strict=True):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    at = np.unique(found.values.to_numpy())
                    at = at[at <= len(words) - width]
                    gone[at] += 1
                    gone[at + width] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if found.is_valid else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], [c.split()[0] for c in KEPT.split(", ")])

    return documents.select("doc_id", "text").join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(cut, KEPT)
