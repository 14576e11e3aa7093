"""Text quality by compression: text that a dictionary of good text shortens more than one of bad
text is likelier good. The normalised difference of the two sizes is calibrated to a score."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm.text import held_out, text_of
from windfill.sources.tables import table_path

LEVEL = 3
DICTIONARY_BYTES = 112_640


@dataclass
class Model:
    good: bytes
    bad: bytes
    weights: np.ndarray

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return _sigmoid(_features(texts, self.good, self.bad) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(texts: Iterable[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """One row per text: the normalised size difference, and what calibrates it: how far the
    text shrinks at all, and how long it is (a short text can't differ by many bytes)."""
    packers = [
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
        for d in (good, bad)
    ]
    rows = []
    for t in texts:
        raw = (t or "").encode("utf-8", "replace")
        as_good, as_bad = (len(p.compress(raw)) for p in packers)
        shrunk, size = np.log((as_good + as_bad) / 2 / (len(raw) + 20)), np.log(len(raw) + 20)
        rows.append(((as_bad - as_good) / (as_bad + as_good), shrunk, size))
    x = np.array(rows, float).reshape(-1, 3)
    d, shrunk, size = x.T
    low = np.maximum(0, -1.3 - shrunk)
    return np.column_stack([np.ones(len(x)), 10 * d, 10 * np.maximum(0, d), low, shrunk, size - 7, d * (size - 7) * 10])


def _dictionary(texts: list[bytes]) -> bytes:
    """What the texts have in common; few or short texts are taken as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def fit(rows: list[tuple[str, int]]) -> Model:
    """Dictionaries from half of the labelled texts, calibration (a ridge logistic regression by
    Newton steps) on the other half, since a dictionary knows its own texts too well."""
    built, held = rows[::2], rows[1::2]
    good, bad = (_dictionary([t.encode("utf-8", "replace") for t, y in built if y == k and t]) for k in (1, 0))
    x, y = _features([t for t, _ in held], good, bad), np.array([y for _, y in held], float)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
    return Model(good, bad, w)


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> Model:
    """Fit on at most ``rows_per_label`` labelled documents of each quality, taken by a hash of
    their ids from those outside the held-out fold. Unless both qualities occur there is nothing to
    learn: all texts then score a half, and none is dropped."""
    marked = labels.where(~held_out("doc_id", 3, 1) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    seen = marked.groupBy("quality").count().collect()
    rate = {r["quality"]: r["count"] for r in seen}
    if len(rate) < 2:
        return fit([])
    chosen = None
    for k in rate:
        some = marked.where(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        chosen = some if chosen is None else chosen.unionAll(some)
    rows = text_of(docs).join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id")
    model = fit([(r["text"], r["quality"]) for r in rows.collect()])
    kept = {k: min(n, rows_per_label) for k, n in rate.items()}
    model.weights[0] += np.log(rate[1] / rate[0]) - np.log(kept[1] / kept[0])
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document; null text is empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(b.column("text").to_pylist()))], ["doc_id", "score"])

    return text_of(docs).mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def keep_good(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns, without a shuffle."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.score(b.column("text").to_pylist()) >= least))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scored = score(docs, train(docs, spark.read.parquet(table_path(folder, "labels"))))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
