"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length 1 and rotated so that their leading coordinates
carry most of them. Two tiles of vectors are compared coordinate block by
coordinate block: what is still missing from a product is at most the product
of the two remaining lengths, and a pair is given up as soon as even that
cannot reach the threshold. Pairs that end within rounding of the threshold are
measured on the original vectors in double precision.

Equal vectors are compared once, as one class; its members link with each other
and with all members of the classes it links with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.components import connected_components
from aerorisk.llm.storage import keep

TILE_ROWS = 4096
STRIP_ROWS = 256  # of a tile compared at once
ROTATION_SAMPLE = 4096  # vectors that the rotation is fitted on; it steers speed, not results
SPARSE = 1 / 16  # share of a strip's pairs below which the rest are followed one by one
SLACK = 1e-9  # for rounding in the bounds

LINKS = "vec_id long, n_links long, root long"


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of equal label whose cosine is at least ``threshold``.

    Returns one row per vector: the number of others it links with, the
    smallest vec_id it reaches by links, and whether that is itself. A vector
    that is null, zero, or holds a null or non-finite number links with
    nothing, nor does one without a label, or vectors of different length.
    Rows that repeat a vector count once.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(usable & F.col("label").isNotNull()).select("vec_id", F.struct("label", F.size("embedding").alias("dims")).alias("kind"), F.xxhash64("embedding").alias("copy"), "embedding")
    members = keep(rows.select("vec_id", "kind", "copy").distinct(), "vector-copies")
    sizes = members.groupBy("kind", "copy").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = keep(rows.groupBy("kind", "copy").agg(F.any_value("embedding").alias("embedding")).join(sizes, ["kind", "copy"]), "vector-classes")

    tiles = classes.groupBy("kind").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    own = F.pmod(F.xxhash64("first"), F.col("tiles"))
    placed = classes.join(tiles, "kind").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = placed.select("kind", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", F.col("first").alias("vec_id"), "copies", x.alias("x"))
    rotations = vectors.sparkSession.sparkContext.broadcast(fit_rotations(classes.select(F.col("first").alias("vec_id"), x.alias("x"))))

    def compare(group: pa.Table) -> pa.Table:
        return linked_rows(group, rotations.value, threshold)

    found = keep(pairs.groupBy("kind", "low", "high").applyInArrow(compare, LINKS), "near-vectors")
    others = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    roots = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    linked = (
        members.join(classes.drop("embedding").join(others, "first", "left").join(roots, "first", "left"), ["kind", "copy"])
        .groupBy("vec_id")
        .agg(F.sum(F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.min(F.coalesce("component", "first")).alias("component"))
    )
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def fit_rotations(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the principal axes of a sample, strongest first."""
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).select("x").toArrow()["x"].to_pylist()
    by_size: dict[int, list] = {}
    for x in sample:
        by_size.setdefault(len(x), []).append(x)
    units = {n: unit(np.array(xs)) for n, xs in by_size.items()}
    return {n: np.linalg.eigh(u.T @ u)[1][:, ::-1] for n, u in units.items()}


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_rows(group: pa.Table, rotations: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """Compare two tiles, or one with itself; one row for each vector that has links here."""
    group = group.combine_chunks().sort_by("vec_id")
    ids, own, copies = (group[c].to_numpy() for c in ("vec_id", "own", "copies"))
    x = unit(np.array(group["x"].combine_chunks().values).reshape(len(ids), -1))
    y = x @ rotations.get(x.shape[1], np.eye(x.shape[1]))
    rest = np.sqrt(np.maximum(np.cumsum((y * y)[:, ::-1], axis=1)[:, ::-1], 0))
    left, right = (np.flatnonzero(own == t) for t in (group["low"][0].as_py(), group["high"][0].as_py()))
    same = group["low"][0] == group["high"][0]
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for strip in np.split(left, range(STRIP_ROWS, len(left), STRIP_ROWS)):
        a, b = similar_pairs(x, y, rest, strip, right, threshold)
        a, b = (a[a < b], b[a < b]) if same else (a, b)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        for one, others in zip(*(_by_first(a, b)), strict=True):
            joined = np.unique(root[np.r_[one, others]])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    some = links > 0
    return pa.table({"vec_id": ids[some], "n_links": links[some], "root": ids[root[some]]})


def similar_pairs(x: np.ndarray, y: np.ndarray, rest: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine reaches the threshold."""
    total, begin, a, b = np.zeros((len(left), len(right))), 0, None, None
    for end in _blocks(y.shape[1]):
        last = end == y.shape[1]
        if a is None:
            total += y[left, begin:end] @ y[right, begin:end].T
            going = total + (0 if last else np.outer(rest[left, end], rest[right, end])) >= threshold - SLACK
            if last or going.mean() < SPARSE:
                a, b = np.nonzero(going)
                total, a, b = total[a, b], left[a], right[b]
        else:
            total = total + np.einsum("ij,ij->i", y[a, begin:end], y[b, begin:end])
            going = total + (0 if last else rest[a, end] * rest[b, end]) >= threshold - SLACK
            total, a, b = total[going], a[going], b[going]
        begin = end
    linked = total >= threshold + SLACK
    close = np.flatnonzero(~linked)
    linked[close] = np.einsum("ij,ij->i", x[a[close]], x[b[close]]) >= threshold
    return a[linked], b[linked]


def _blocks(dims: int) -> list[int]:
    """Ends of the coordinate blocks: a quarter, half, and all of the dimensions."""
    return sorted({max(1, dims // 4), max(1, dims // 2), dims})


def _by_first(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(a, kind="stable")
    firsts, at = np.unique(a[order], return_index=True)
    return firsts, np.split(b[order], at[1:]) if len(firsts) else []
