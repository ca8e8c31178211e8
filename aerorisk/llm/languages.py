"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its character n-grams, and a linear
softmax on top predicts the language. Both are trained in numpy by stochastic
gradient descent on a bounded sample of labelled texts. As everything after
the n-grams is linear, the trained model folds into one table of log-odds per
n-gram bucket; Spark tasks add these up over the whole of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.words import mix, text_slices

SAMPLE_TEXTS = 6000  # labelled texts that the model is fitted on, dealt out by how common each language is
LANGUAGE_TEXTS = 200  # the least share of a language, or all it has
SPAN_WORDS = (2, 8, 40)  # one span of each length from each of them
BUCKETS = 1 << 15
SIZES = (2, 3, 4)  # bytes of an n-gram
DIMENSIONS = 16
UNKNOWN = "und"

# ASCII letters fold to lower case; other ASCII characters part words.
FOLD = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Model:
    """``weights[bucket, language]`` are log-odds; ``reject_below`` is on calibrated probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return softmax((averages + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def ngrams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every byte and the bounds of the texts; 0 is no n-gram.

    Each text stands between spaces, so words at its ends look like others.
    """
    shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    padded = np.full(len(data) + len(bounds), 32, np.uint8)
    padded[np.arange(len(data)) + shift + 1] = FOLD[data]
    edges = bounds + np.arange(len(bounds))
    space = padded == 32
    for n in SIZES:
        length = max(0, len(padded) - n + 1)
        code, cut = np.full(length, n, np.uint64), space[:length] & space[n - 1 :]
        for k in range(n):
            code = code << np.uint64(8) | padded[k : k + length]
            if 0 < k < n - 1:
                cut = cut | space[k : k + length]
        bucket = (mix(code) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
        bucket[cut] = 0
        yield bucket, np.minimum(edges, length)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit on four fifths of the texts; calibrate sharpness and rejection on the rest."""
    languages = sorted(set(labels))
    if not languages:
        return Model([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    bags = [_bag(t.encode()) for t in texts]
    held = np.arange(len(texts)) % 5 == 4
    embed, out, bias = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    steps = epochs * (~held).sum()
    for step, i in enumerate(i for _ in range(epochs) for i in rng.permutation(np.flatnonzero(~held))):
        bucket, share = bags[i]
        if not len(bucket):
            continue
        hidden = share @ embed[bucket]
        error = softmax(hidden @ out + bias)
        error[target[i]] -= 1
        pace = rate * (1 - step / steps)
        embed[bucket] -= 20 * pace * np.outer(share, out @ error)
        out -= pace * np.outer(hidden, error)
        bias -= 0.1 * pace * error
    weights = embed @ out
    weights[0] = 0
    model = Model(languages, weights, bias)
    test = [i for i in np.flatnonzero(held) if len(bags[i][0])]
    if not test:
        return model
    averages = np.array([share @ weights[bucket] for bucket, share in (bags[i] for i in test)])
    return calibrate(model, averages, target[test])


def calibrate(model: Model, averages: np.ndarray, target: np.ndarray) -> Model:
    """Make probabilities match held-out hits.

    Rejected is what is less sure than all but 1 in 1000 right answers, unless
    one language is still likelier than all others together.
    """
    chance = {s: -np.log(softmax((averages + model.bias) * s)[np.arange(len(target)), target] + 1e-12).mean() for s in np.geomspace(0.1, 10, 41)}
    sharpness = min(chance, key=chance.get)
    sure = softmax((averages + model.bias) * sharpness)
    right = sure.max(axis=1)[sure.argmax(axis=1) == target]
    return Model(model.languages, model.weights, model.bias, float(sharpness), float(min(0.5, np.quantile(right, 0.001))) if len(right) else 0.0)


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    found = np.concatenate([b for b, _ in ngrams(data, np.array([0, len(data)]))])
    bucket, count = np.unique(found[found > 0], return_counts=True)
    return bucket, count / max(1, count.sum())


def fit(documents: DataFrame, usable: Column) -> Model:
    """Train on spans of a sample of the labelled rows of ``documents`` (doc_id, text, lang) where ``usable`` holds.

    Every language with a lettered text is in the sample, however rare it is.
    """
    # The lowest hashes of ids in each language are its sample; a threshold leaves about twice as many to sort, however large the corpus.
    labelled = documents.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    quotas = {lang: max(LANGUAGE_TEXTS, -(-SAMPLE_TEXTS * n // max(total, SAMPLE_TEXTS))) for lang, n in sizes.items()}
    limits = [(lang, quotas[lang], 2**64 * min(n, 2 * quotas[lang]) // n - 2**63 - 1) for lang, n in sizes.items()]
    rank = F.xxhash64("doc_id")
    asked = documents.sparkSession.createDataFrame(limits, "lang string, quota long, highest long")
    rows = labelled.join(F.broadcast(asked), "lang").where(rank <= F.col("highest"))
    words = F.split("text", r"\s+")
    spans = [F.array_join(F.slice(words, F.pmod(F.xxhash64("doc_id", F.lit(n)), F.greatest(F.size(words) - n, F.lit(1))).cast("int") + 1, n), " ") for n in SPAN_WORDS]
    short = rows.select("doc_id", rank.alias("rank"), "lang", "quota", F.array(*spans).alias("spans"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "doc_id"))
    chosen = short.withColumn("place", place).where("place <= quota")
    found = chosen.orderBy("rank", "doc_id").select("lang", F.explode("spans").alias("span")).toArrow()
    return train(found["span"].to_pylist(), found["lang"].to_pylist())


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with columns lang_pred, score and rejected, from their column text alone.

    A null text, or one without a letter, is ``und`` with score 0. Other texts
    get the likeliest language and its calibrated probability. ``rejected``
    holds for ``und`` and where that probability is too low to trust.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)
    added = [("lang_pred", "string"), ("score", "double"), ("rejected", "boolean")]
    rest = documents.drop(*(n for n, _ in added))
    names = rest.columns
    lettered = "has letter"
    rows = rest.withColumn(lettered, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = rest.schema
    for name, kind in added:
        schema = schema.add(name, kind)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        columns = [np.ascontiguousarray(c) for c in model.weights.T]
        for batch in batches:
            averages = np.zeros((len(batch), len(columns)))
            for at, data, bounds in text_slices(batch["text"]):
                count = np.zeros(len(bounds) - 1)
                part = averages[at : at + len(count)]
                for bucket, edges in ngrams(data, bounds):
                    count += np.diff(np.r_[0, np.cumsum(bucket > 0)][edges])
                    for k, column in enumerate(columns):
                        part[:, k] += np.diff(np.r_[0, np.cumsum(column[bucket])][edges])
                part /= np.maximum(count, 1)[:, None]
            sure = model.probabilities(averages)
            has = batch[lettered].to_numpy(zero_copy_only=False).astype(bool) & (model.languages != [UNKNOWN])
            best = np.where(has, np.array(model.languages, object)[sure.argmax(axis=1)], UNKNOWN)
            score = np.where(has, sure.max(axis=1), 0.0)
            found = [pa.array(best, pa.string()), pa.array(score), pa.array(~has | (score < model.reject_below))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *found], [*names, *(n for n, _ in added)])

    return rows.mapInArrow(predict, schema)
