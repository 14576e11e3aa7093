"""From raw documents to a training set: drop poor text, keep one of each group of near copies, drop
documents that hold benchmark items, black out secrets, and mix the sources to their target weights
in training order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windfill.llm import compression_quality, curriculum, decontaminate, near_copies, secret_scan
from windfill.session import new_dir
from windfill.sources.tables import stage, table_path


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learns from the rows of ``labels`` whose documents are still there."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return compression_quality.keep_good(docs, compression_quality.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_copies.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontaminate.remove_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per copy to train on, with its ``position`` in the run."""
    return curriculum.mix(docs)


STAGES = [
    ("quality", drop_poor_text),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``. Each result but the last is written to the shared work folder
    and read again, so a lost executor never sets the run back by more than one stage."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), new_dir(spark, name.replace(" ", "-")))
    return STAGES[-1][1](spark, docs, folder)
