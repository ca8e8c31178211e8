"""Finding test passages in training texts with a positional inverted index.

:func:`positional_index` stores, for every run of whole documents, each term's
positions. The index is split by document, as search engines do, so a phrase
is looked up inside one row of it and nothing is shuffled. It can be kept and
asked again when another benchmark appears.

:func:`find_passages` asks it for every window of every test item. A window
starts from its rarest term's positions, shifted to where the window would
begin, and intersects these with the other terms' positions, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep
from aerorisk.llm.words import alphabet, split_words, text_slices

# Letters of any script and digits make words; case is folded for A-Z.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
GAP = 64  # positions left free between documents, so that no passage spans two
ITEM_BYTES = 32 << 20  # of test text asked for at once; more text takes more rounds

INDEX = "doc_ids array<long>, first array<long>, terms array<long>, ends array<int>, positions array<int>"
PASSAGES = "doc_id long, item_id long, exact boolean, start long, stop long"


def positional_index(documents: DataFrame) -> DataFrame:
    """Term positions of ``documents`` (doc_id, text), about a megabyte of text a row.

    ``terms`` are sorted word hashes; term ``i`` stands at ``positions`` from
    ``ends[i - 1]`` to ``ends[i]``. Document ``j`` has the words from
    ``first[j]`` to ``first[j + 1]``, at that number plus ``GAP * j``.
    Null and empty texts are documents without words.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in text_slices(batch["text"]):
                words = split_words(data, bounds, LETTERS)
                order = np.argsort(words.hashes, kind="stable")
                terms = words.hashes[order]
                ends = np.flatnonzero(np.r_[terms[1:] != terms[:-1], True][: len(terms)]) + 1
                places = (np.arange(len(terms)) + GAP * words.text_of)[order]
                columns = [batch["doc_id"][at : at + len(bounds) - 1], words.first, terms[ends - 1].view(np.int64), ends.astype(np.int32), places.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([_one_list(c) for c in columns], [f.split()[0] for f in INDEX.split(", ")])

    return documents.select("doc_id", "text").mapInArrow(shards, INDEX)


def _one_list(values) -> pa.ListArray:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def find_passages(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """Where windows of ``width`` words of ``items`` (item_id, text) stand in the indexed documents.

    An item of fewer words is one window; one without words has none. Returns
    runs of words (``start`` to ``stop``, counted from 0 in the document) that
    overlapping windows of one item cover. ``exact`` runs repeat the item word
    for word; in the others each word may be up to ``slack`` places off, as
    after small edits. Test items are asked for in rounds of bounded size.
    """
    spark = index.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = size // ITEM_BYTES + 1
    found = []
    for turn in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == turn).select("item_id", "text").toArrow()
        windows = spark.sparkContext.broadcast(item_windows(part, width))

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    shard = Shard(*(batch[c][row].values.to_numpy(zero_copy_only=False) for c in range(5)))
                    for ids, terms in windows.value:
                        yield shard.passages(ids, terms, slack)

        found.append(index.mapInArrow(search, PASSAGES))
    return reduce(DataFrame.unionAll, found)


def item_windows(items: pa.Table, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Item ids and term rows of all windows, those of each length together."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    items = items.filter(pc.is_valid(items["item_id"])).combine_chunks()
    ids = items["item_id"].to_numpy()
    for at, data, bounds in text_slices(items["text"]) if len(items) else ():
        words = split_words(data, bounds, LETTERS)
        for k, (begin, end) in enumerate(zip(words.first, words.first[1:], strict=False)):
            if n := min(width, int(end - begin)):
                rows = np.lib.stride_tricks.sliding_window_view(words.hashes[begin:end], n)
                by_length.setdefault(n, []).append((np.full(len(rows), ids[at + k]), rows))
    return [(np.concatenate([i for i, _ in part]), np.concatenate([t for _, t in part])) for part in by_length.values()]


class Shard:
    """One row of the index."""

    def __init__(self, doc_ids, first, terms, ends, positions):
        self.doc_ids, self.first = doc_ids, first
        self.terms, self.ends = terms.view(np.uint64), ends.astype(np.int64)
        self.begins = np.r_[0, self.ends[:-1]][: len(ends)]
        # Sorted by term and position, so that one search finds a term's posting nearest to a place.
        self.postings = np.repeat(np.arange(len(ends)), self.ends - self.begins) << 40 | positions

    def passages(self, ids: np.ndarray, windows: np.ndarray, slack: int) -> pa.RecordBatch:
        window, start, exact = self._matches(windows, slack)
        width = windows.shape[1]
        document = np.searchsorted(self.first[:-1] + GAP * np.arange(len(self.doc_ids)), start, "right") - 1
        order = np.lexsort((start, document, ids[window], exact))
        item, start, exact, document = ids[window][order], start[order], exact[order], document[order]
        same = (item[1:] == item[:-1]) & (exact[1:] == exact[:-1]) & (document[1:] == document[:-1]) & (start[1:] <= start[:-1] + width)
        begins = np.flatnonzero(np.r_[True, ~same][: len(item)])
        last = np.r_[begins[1:] - 1, len(item) - 1][: len(begins)]
        words_before = (self.first[:-1] + GAP * np.arange(len(self.doc_ids)))[document]
        columns = [self.doc_ids[document[begins]], item[begins], exact[begins], (start - words_before)[begins], (start - words_before)[last] + width]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PASSAGES.split(", ")])

    def _matches(self, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window number, first position, and whether all words stand exactly in place."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        if not len(self.terms):
            return nothing
        term = np.minimum(np.searchsorted(self.terms, windows), len(self.terms) - 1)
        window = np.flatnonzero((self.terms[term] == windows).all(axis=1))
        if not len(window):
            return nothing
        term = term[window]
        rarest = np.argsort((self.ends - self.begins)[term], axis=1, kind="stable")
        anchor = np.take_along_axis(term, rarest[:, :1], 1)[:, 0]
        many = (self.ends - self.begins)[anchor]
        row = np.repeat(np.arange(len(window)), many)
        posting = np.arange(len(row)) + np.repeat(self.begins[anchor] - np.r_[0, np.cumsum(many)[:-1]], many)
        start = (self.postings[posting] & (1 << 40) - 1) - rarest[row, 0]
        exact = np.ones(len(row), bool)
        row, start, exact = (x[start >= 0] for x in (row, start, exact))
        for k in range(1, windows.shape[1]):
            place = rarest[row, k]
            sought = term[row, place] << 40 | (start + place)
            at = np.searchsorted(self.postings, sought)
            after = self.postings[np.minimum(at, len(self.postings) - 1)] - sought
            before = sought - self.postings[np.maximum(at - 1, 0)]
            exact &= after == 0
            near = ((after >= 0) & (after <= slack)) | ((before >= 0) & (before <= slack))
            row, start, exact = row[near], start[near], exact[near]
        return window[row], start, exact


def contamination(documents: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """One row per document: its words, those inside test passages, and the items found.

    ``n_hit`` counts the words that exact passages cover, ``items`` lists the
    items with such passages in rising order, ``near_items`` those with exact
    or slightly edited ones. Documents with the same id share their findings.
    """
    index = keep(positional_index(documents), "positions")
    lengths = index.select(F.explode(F.arrays_zip("doc_ids", F.slice("first", 1, F.size("doc_ids")).alias("begin"), F.slice("first", 2, F.size("doc_ids")).alias("end"))).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), (F.col("d.end") - F.col("d.begin")).alias("n_words")
    )
    covered = F.array_distinct(F.flatten(F.collect_list(F.when(F.col("exact"), F.sequence("start", F.col("stop") - 1)))))
    hits = (
        find_passages(index, items, width, slack)
        .groupBy("doc_id")
        .agg(
            F.size(covered).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.array_sort(F.collect_set("item_id")).alias("near_items"),
        )
    )
    none = F.array().cast("array<long>")
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")
    )
