"""Toxicity by subwords: character n-grams have vectors, a passage is their average, and a softmax
over it gives the class. Both are trained together, so a misspelt insult shares most of its
n-grams with the known one. A document is as toxic as its worst passage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm import text
from windfill.sources.tables import table_path

SIZES = (4, 6, 8)
BUCKET_BITS = 17
PASSAGE_WORDS = 6
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram at every byte and whether it lies within a
    word; a space before or after the word counts as part of it."""
    low = _LOWER[data]
    wide = low.astype(np.uint64)
    gaps = np.concatenate([[0], np.cumsum(low == 32)])
    packed = wide.copy()
    for n in range(2, max(SIZES) + 1):
        if len(wide) < n:
            return
        packed = packed[: len(wide) - n + 1] | (wide[n - 1 :] << np.uint64(8 * (n - 1)))
        if n in SIZES:
            bucket = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            count = len(bucket)
            yield bucket, gaps[n - 1 : n - 1 + count] == gaps[1 : 1 + count]


def passages(data: np.ndarray, offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte range and text number of passages of up to ``PASSAGE_WORDS`` words, one from every
    ``step``-th word of a text on; a text's last passages are shorter only if the text is."""
    starts, ends, doc = text.words(data, offsets)
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    at = np.arange(len(starts))
    within = at - first[doc]
    pick = at[(within % step == 0) & ((within + PASSAGE_WORDS <= counts[doc]) | (within == 0)) | (within + PASSAGE_WORDS == counts[doc])]
    last = np.minimum(pick + PASSAGE_WORDS, (first + counts)[doc[pick]]) - 1
    return starts[pick], ends[last], doc[pick]


class Model:
    """Vectors (buckets x dimensions) and softmax weights (dimensions x 2)."""

    def __init__(self, dimensions: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-0.5, 0.5, (1 << BUCKET_BITS, dimensions)) / dimensions
        self.out = rng.normal(0, 0.5, (dimensions, 2))
        self.bias = np.zeros(2)

    def lean(self) -> tuple[np.ndarray, float]:
        """What each n-gram adds to the toxic class's lead. The average and the softmax's input are
        linear, so a passage's lead is the average of these numbers."""
        return (self.vectors @ (self.out[:, 1] - self.out[:, 0])).astype(np.float32), float(self.bias[1] - self.bias[0])


def worst_passage(data: np.ndarray, offsets: np.ndarray, lean: np.ndarray, bias: float, step: int = 3) -> np.ndarray:
    """Each text's largest lead over its passages; a text without n-grams has the bias alone."""
    total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
    for bucket, inside in ngrams(data, offsets):
        total[1 : 1 + len(bucket)] += np.where(inside, lean[bucket], 0)
        count[1 : 1 + len(bucket)] += inside
    np.cumsum(total, out=total)
    np.cumsum(count, out=count)
    start, end, doc = passages(data, offsets, step)
    lead = (total[end] - total[start]) / np.maximum(1, count[end] - count[start]) + bias
    worst = np.full(len(offsets) - 1, -np.inf)
    np.maximum.at(worst, doc, lead)
    return np.where(np.isinf(worst), min(bias, -3.0), worst)


def fit(rows: list[tuple[str, int]], epochs: int = 120, rate: float = 0.15) -> Model:
    """Train vectors and weights together by gradient steps with per-parameter rates. A label
    covers a whole text, so every few epochs each text is represented anew by the passage that
    looks most toxic so far, and at first by every other of its passages."""
    column = pa.array([t or "" for t, _ in rows], pa.string())
    data, offsets = text._utf8(column)
    y = np.array([label for _, label in rows], float)
    model = Model()
    start, end, doc = passages(data, offsets, 3)
    grams = [(b, np.flatnonzero(inside).astype(np.int32)) for b, inside in ngrams(data, offsets)]
    owner_of = np.full(len(data), -1, np.int32)
    sums = [np.full(model.vectors.shape, 1e-8), np.full(model.out.shape, 1e-8), np.full(2, 1e-8)]
    for epoch in range(epochs):
        if epoch % 20 == 0:
            lean, bias = model.lean()
            if epoch == 0:
                pick = np.arange(0, len(start), 2)
            else:
                total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
                for b, at in grams:
                    total[at + 1] += lean[b[at]]
                    count[at + 1] += 1
                total, count = np.cumsum(total), np.cumsum(count)
                lead = (total[end] - total[start]) / np.maximum(1, count[end] - count[start])
                order = np.lexsort((-lead, doc))
                rank = np.arange(len(order)) - np.searchsorted(doc[order], doc[order], "left")
                pick = order[(rank == 0) | ((rank < 4) & (y[doc[order]] == 0))]
            pick = pick[np.argsort(start[pick], kind="stable")]
            owner_of[:] = -1
            for k in range(len(pick)):
                owner_of[start[pick[k]] : end[pick[k]]] = k
            ids, bags = [], []
            for b, at in grams:
                mine = at[owner_of[at] >= 0]
                ids.append(b[mine])
                bags.append(owner_of[mine])
            ids, bags = np.concatenate(ids), np.concatenate(bags)
            share = 1 / np.maximum(1, np.bincount(bags, minlength=len(pick)))
            truth = y[doc[pick]]
            weigh = np.ones(len(pick)) / np.bincount(doc[pick], minlength=len(rows))[doc[pick]]
        lean, bias = model.lean()
        lead = np.bincount(bags, lean[ids], minlength=len(pick)) * share + bias
        off = (1 / (1 + np.exp(-np.clip(lead, -30, 30))) - truth) * weigh
        pull = np.bincount(ids, (off * share)[bags], minlength=len(model.vectors))
        side = np.array([-1.0, 1.0])
        grads = [
            np.outer(pull, model.out @ side),
            np.outer(pull @ model.vectors, side),
            off.sum() * side,
        ]
        for value, grad, seen in zip((model.vectors, model.out, model.bias), grads, sums):
            seen += grad * grad
            value -= rate * grad / np.sqrt(seen)
    return model


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 1200, max_chars: int = 3000) -> Model:
    """Fit on at most ``rows_per_label`` toxic documents and twice as many others, with up to ``max_chars``
    characters, taken by a hash of their ids from those outside the held-out fold. Without any, all
    texts get scores of about a half."""
    marked = labels.where(~text.held_out("doc_id", 4, 2) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    texts = text.text_of(docs).where(F.length("text").between(1, max_chars))
    # Rows are picked by id before any text is read, so that no text is shuffled.
    known = texts.select("doc_id").join(marked, "doc_id").distinct()
    some = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((0, 2 * rows_per_label), (1, rows_per_label))]
    rows = texts.join(F.broadcast(some[0].unionAll(some[1])), "doc_id").orderBy("toxic", "doc_id", "text").collect()
    return fit([(r["text"], r["toxic"]) for r in rows]) if rows else Model()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every document; null text is empty."""
    lean, bias = model.lean()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.slices(batches):
            lead = worst_passage(data, offsets, lean, bias)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(lead, -30, 30))))], ["doc_id", "score"])

    return text.text_of(docs).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learnt from ``labels`` outside the held-out quarter."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scored = score(docs, train(docs, spark.read.parquet(table_path(folder, "labels"))))
    return scored.select("doc_id", text.held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
