"""Quality rules judged per host: a host's rate of failing documents, shrunk towards the rate of
all hosts, decides how strictly its documents are held to the minor rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm import text
from windfill.operators.joins import broadcast_if_small
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def count_text(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The five counts of each text, in the order of ``COUNTS``."""
    n = len(offsets) - 1
    inside = text.in_words(data)
    starts, ends, doc = text.words(data, offsets)

    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = np.concatenate([[0], np.cumsum(inside)])
    has_word = filled[line_end] > filled[line_start]
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_doc = text.owner(line_start, offsets)
    key = text.hash_ranges(data, line_start, line_end) ^ text.mix(line_doc.astype(np.uint64))
    _, firsts = np.unique(key, return_index=True)
    dup_lines = np.bincount(line_doc, minlength=n) - np.bincount(line_doc[firsts], minlength=n)

    triples, at = text.shingles(text.hash_ranges(data, starts, ends), doc, 3)
    triples ^= text.mix(doc[at].astype(np.uint64))
    order = np.argsort(triples)
    ranked = triples[order]
    twin = np.zeros(len(ranked) + 1, bool)
    twin[1:-1] = ranked[1:] == ranked[:-1]
    again = at[order[twin[1:] | twin[:-1]]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[again + k] = True
    return [
        np.bincount(doc, minlength=n),
        text.per_text(inside & ((data & 0xC0) != 0x80), offsets),
        text.per_text(_SYMBOL[data], offsets),
        dup_lines,
        np.bincount(doc[covered], minlength=n),
    ]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text.slices(batches):
        counts = [pa.array(c.astype(np.int64)) for c in count_text(data, offsets)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("source"), *counts], ["doc_id", "source", *COUNTS])


def judge(docs: DataFrame, max_symbols: float = 0.1, max_dup_lines: float = 0.3, chars: tuple[float, float] = (2.0, 15.0), max_rate: float = 0.3) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed``: under 50 words, or more than half of the words in repeated three-word runs.
    ``minor_failed``: symbols per word, repeated lines per word or the mean word length lie
    outside the given bounds. Each ``source`` (null is a source of its own) gets the rate of its
    documents that fail either way; a beta prior fitted to the sources' rates by moments shrinks
    it, so that a source with few documents isn't judged on them alone. ``kept`` is false for
    documents that fail the base rules, and for those of a source with a shrunk rate above
    ``max_rate`` that fail a minor rule. Null text has no words and fails; an empty table gives
    an empty result; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    kinds = dict(docs.dtypes)
    schema = f"doc_id {kinds['doc_id']}, source {kinds['source']}, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = docs.select("doc_id", "source", "text").mapInArrow(_count, schema)
    n = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / n
    counted = counted.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "minor_failed": (F.col("n_symbols") > max_symbols * n) | (F.col("n_dup_lines") > max_dup_lines * n) | ~length.between(*chars),
    })
    counted = stage(counted, new_dir(spark, "host-rules"))
    hosts = counted.groupBy("source").agg(
        F.count("*").alias("n"), F.count_if(F.col("base_failed") | F.col("minor_failed")).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"), F.avg(rate * (1 - rate) / F.col("n")).alias("chance")
    ).first()
    mean = prior["mean"] or 0.0
    strength = max(1.0, mean * (1 - mean) / max((prior["spread"] or 0.0) - (prior["chance"] or 0.0), 1e-4) - 1)
    hosts = hosts.select(F.col("source").alias("host"), ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    judged = counted.join(broadcast_if_small(hosts), F.col("source").eqNullSafe(F.col("host")), "left")
    kept = ~F.col("base_failed") & ~((F.col("host_rate") > max_rate) & F.col("minor_failed"))
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "minor_failed", "host_rate")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and host-aware verdict for every row of ``documents``."""
    return judge(spark.read.parquet(table_path(folder, "documents")))
