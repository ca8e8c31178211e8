"""The trie of conversation openings, and what sharing them would save.

A node stands for one sequence of first turns; conversations that start with
it are its members. ``turn_paths`` turns conversations into paths, one key a
turn. ``prefix_nodes`` counts equal paths once, sorts all paths and cuts them
into shards of equal size, so that no opening, however common, fills a task.

Each shard becomes a double-array trie. Turns are numbered without gaps; the
child of the node in slot s by turn t lies in slot BASE[s] + t, and CHECK there
names s. Children of different nodes fill each other's gaps.

Neighbouring shards share the openings that the last path of one and the first
of the next have in common, and only these. Sums over shards count what lies on
such a border twice, which is put right when the shared nodes are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep

SHARD_TURNS = 2_000_000
FREE = -1
COUNTS = ["n_convs", "n_children", "n_leaves", "saved"]
NODES = "shared binary, parent_shared binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, path_id string"


class DoubleArray:
    """A trie over numbered turns; slot 0 is its root."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.array([0])
        self._low = 1  # no slot below is free

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each slot by each turn, or FREE if there is none."""
        at = self.base[slots] + turns
        inside = (at > 0) & (at < len(self.check))
        at = np.where(inside, at, 0)
        return np.where(inside & (self.check[at] == slots), at, FREE)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give childless parents their children, which are sorted by parent, then turn."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        many = np.diff(np.r_[first, len(parents)])
        for i in np.flatnonzero(many > 1):
            own = turns[first[i] : first[i] + many[i]]
            self._place(parents[first[i]], own[0], self._fit(own - own[0]) + own - own[0])
        single = first[many == 1]
        slots = self._free(len(single))
        self.base[parents[single]], self.check[slots] = slots - turns[single], parents[single]

    def _place(self, parent: int, turn: int, slots: np.ndarray) -> None:
        self.base[parent], self.check[slots] = slots[0] - turn, parent

    def _fit(self, gaps: np.ndarray) -> int:
        """The first slot from which all ``gaps`` lead to free slots."""
        found, some = 0, max(1, 4096 // len(gaps))
        while True:
            starts = self._free(found + some)[found:]
            self._grow(int(starts[-1] + gaps[-1]) + 1)
            fits = (self.check[starts[:, None] + gaps] == FREE).all(axis=1)
            if fits.any():
                return int(starts[np.argmax(fits)])
            found, some = found + some, some * 2

    def _free(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        window = 2 * n + 64
        while True:
            self._grow(self._low + window)
            free = np.flatnonzero(self.check[self._low : self._low + window] == FREE)[:n] + self._low
            if len(free) == n:
                self._low = int(free[0]) if n else self._low
                return free
            window *= 2

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.r_[self.base, np.zeros(more, np.int64)], np.r_[self.check, np.full(more, FREE)]


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turn, role, text) as one row each: conv_id and turns (key, chars).

    Turns are ordered by number, missing ones first, then by role and text. A
    null role or text counts as empty. Rows without a conv_id are left out;
    repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")))
    turns = rows.select("conv_id", F.struct(place.alias("place"), key.alias("key"), F.length("text").cast("long").alias("chars")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars"))).alias("turns"))


def with_path_id(paths: DataFrame) -> DataFrame:
    """Add path_id, equal for equal turns."""
    return paths.withColumn("path_id", F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "")))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the conversations ``paths`` (conv_id, turns, path_id):

    * conv_id: its smallest member, depth: its turns, parent_conv_id: the smallest member of its parent,
    * n_convs: members, n_children, n_leaves: nodes without children among it and all below,
    * saved: code points not repeated if each turn among it and all below is kept once,
    * path_id: that of the members that end here, null if none does.

    Conversations without turns are members of the root alone. Without any
    conversation there is no root.
    """
    unique = paths.groupBy("path_id").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    unique = keep(unique, "unique-paths")
    turns = unique.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    sharded = keep(unique.repartitionByRange(shards, "turns").withColumn("shard", F.spark_partition_id()), "path-shards")

    path = F.struct("turns", "path_id")
    ends = sharded.groupBy("shard").agg(F.min(path).alias("first"), F.max(path).alias("last"))
    # One row per shard.
    order = Window.orderBy("shard")
    borders = ends.withColumns({"before": F.lag("last").over(order), "after": F.lead("first").over(order)})
    borders = keep(borders.withColumns({"left": _common("before", "first"), "right": _common("last", "after")}), "shard-borders")
    limits = borders.select("shard", F.array(F.struct(F.col("first.path_id"), F.col("left").alias("depth")), F.struct(F.col("last.path_id"), F.col("right").alias("depth"))).alias("limits"))
    nodes = keep(sharded.join(F.broadcast(limits), "shard").groupBy("shard").applyInArrow(shard_nodes, NODES), "shard-nodes")

    twice = borders.where("left >= 0").select(F.slice("first.turns", F.lit(1), F.col("left")).alias("path"), (F.size("before.turns") == F.col("left")).alias("ended"))
    fixes = twice.mapInArrow(border_fixes, "shared binary, n_children long, n_leaves long, saved long")
    parts = nodes.where("shared IS NOT NULL").unionByName(fixes, allowMissingColumns=True)
    upper = parts.groupBy("shared").agg(
        *(F.max(c).alias(c) for c in ("parent_shared", "depth", "path_id")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS)
    )
    # As many rows as there are shards, times the turns that neighbours share.
    upper = keep(upper, "shared-nodes")
    parents = F.broadcast(upper.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("upper_conv_id")))
    merged = nodes.where("shared IS NULL").unionByName(upper, allowMissingColumns=True).join(parents, "parent_shared", "left")
    return merged.select("conv_id", "depth", F.coalesce("upper_conv_id", "parent_conv_id").alias("parent_conv_id"), *COUNTS, "path_id")


def _common(a: str, b: str) -> Column:
    """How many first turns two paths share; -1 if one is missing."""
    equal = F.zip_with(f"{a}.turns", f"{b}.turns", lambda x, y: F.coalesce(x["key"] == y["key"], F.lit(False)))
    differ = F.array_position(equal, False)
    return F.when(differ > 0, differ - 1).when(differ == 0, F.size(equal)).otherwise(-1).cast("int")


def opening_keys(turns: Iterator[bytes]) -> list[bytes]:
    """A key for each number of first turns, from none to all."""
    keys = [hashlib.md5(b"").digest()]
    for turn in turns:
        keys.append(hashlib.md5(keys[-1] + turn).digest())
    return keys


def border_fixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the sums over two neighbouring shards have too much or too little for the openings that both hold."""
    names = ["shared", "n_children", "n_leaves", "saved"]
    for batch in batches:
        for row in batch.to_pylist():
            keys = opening_keys(t["key"] for t in row["path"])
            chars = np.array([0, *(t["chars"] for t in row["path"])])
            children = -(np.arange(len(keys)) < len(keys) - 1).astype(np.int64)
            leaves = np.full(len(keys), -int(row["ended"]))
            columns = [pa.array(keys, pa.binary()), pa.array(children), pa.array(leaves), pa.array(np.cumsum(chars[::-1])[::-1])]
            yield pa.RecordBatch.from_arrays(columns, names)


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of a shard's paths, which are distinct. Those on a border carry the key of their opening as ``shared``."""
    turns = shard["turns"].combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    flat, begin = turns.flatten(), turns.offsets.to_numpy().astype(np.int64) - turns.offsets[0].as_py()
    keys = np.frombuffer(b"".join(flat.field("key").to_pylist()), "S16")
    chars, size = flat.field("chars").to_numpy(), np.diff(begin)
    depth = np.arange(len(keys)) - np.repeat(begin[:-1], size)
    by_depth = np.argsort(depth, kind="stable")
    _, seen, turn = np.unique(keys[by_depth], return_index=True, return_inverse=True)
    number = np.empty(len(seen), np.int64)
    number[np.argsort(seen)] = np.arange(len(seen))
    turn_at = np.empty(len(keys), np.int64)
    turn_at[by_depth] = number[turn]

    n, conv = shard["n"].to_numpy(), shard["conv_id"].to_numpy()
    path_ids = np.array(shard["path_id"].to_pylist(), object)
    trie, slot, node = DoubleArray(), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    levels = [{"parent": np.array([-1]), "n_convs": np.array([n.sum()]), "conv_id": np.array([conv.min()]), "chars": np.array([0])}]
    total = 1
    for d in range(int(size.max(initial=0))):
        going = np.flatnonzero(size > d)
        at = begin[going] + d
        pairs = np.lexsort((turn_at[at], slot[going]))
        going, at = going[pairs], at[pairs]
        parent, taken = slot[going], turn_at[at]
        first = np.flatnonzero(np.r_[True, (parent[1:] != parent[:-1]) | (taken[1:] != taken[:-1])])
        trie.add(parent[first], taken[first])
        levels.append({"parent": node[going[first]], "n_convs": np.add.reduceat(n[going], first), "conv_id": np.minimum.reduceat(conv[going], first), "chars": chars[at[first]]})
        slot[going] = trie.step(parent, taken)
        node[going] = total + np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(going)]))
        total += len(first)

    columns = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    parent, counts = columns["parent"], columns["n_convs"]
    children = np.bincount(parent[1:], minlength=total)
    leaves, saved = (children == 0).astype(np.int64), (counts - 1) * columns["chars"]
    edge = np.cumsum([0, *(len(level["parent"]) for level in levels)])
    for low, high in zip(edge[-2:0:-1], edge[:1:-1], strict=True):
        np.add.at(leaves, parent[low:high], leaves[low:high])
        np.add.at(saved, parent[low:high], saved[low:high])
    ends = np.full(total, None, object)
    ends[node] = path_ids

    shared = np.full(total, None, object)
    for limit in shard["limits"][0].as_py():
        if limit["depth"] >= 0:
            path = int(np.flatnonzero(path_ids == limit["path_id"])[0])
            at, line = int(node[path]), []
            while at >= 0:
                line.append(at)
                at = int(parent[at])
            openings = opening_keys(flat.field("key")[int(begin[path]) + i].as_py() for i in range(limit["depth"]))
            shared[line[::-1][: len(openings)]] = openings
    up = np.maximum(parent, 0)
    under = np.where(parent >= 0, shared[up], None)
    levels_of = np.repeat(np.arange(len(levels)), np.diff(edge))
    return pa.table(
        {
            "shared": pa.array(shared, pa.binary()),
            "parent_shared": pa.array(under, pa.binary()),
            "depth": levels_of,
            "conv_id": columns["conv_id"],
            "parent_conv_id": pa.array(columns["conv_id"][up], mask=parent < 0),
            "n_convs": counts,
            "n_children": children,
            "n_leaves": leaves,
            "saved": saved,
            "path_id": pa.array(ends, pa.string()),
        }
    )
