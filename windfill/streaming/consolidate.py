"""Keep a curated table current while feed rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill.datasets import DatasetSpec
from windfill.functions.dates import is_date_text
from windfill.operators.dedup import keep_last
from windfill.session import stream_source
from windfill.sources.store import conformed, curated_schema, month_part
from windfill.sources.versions import Change, Version

FEED_ORDER = ["published_at", "pub_seq"]


def merge_batch(store, spec: DatasetSpec, batch: DataFrame, batch_id: int, feed: str) -> None:
    """Fold one micro-batch of the stream ``feed`` into the current curated table, whoever wrote it:
    in the months that the batch has rows of, the table's rows and the batch's valid rows are kept last
    per key by (published_at, pub_seq); the files of other months stay as they are. Rows without a
    publication time, such as old landed ones, give way to any feed row of their key. A version names
    its batch, so a replayed batch that was already merged changes nothing. State never expires: a
    correction published later replaces a key whenever it arrives."""
    if store.has_batch(spec.name, feed, batch_id):
        return
    columns = curated_schema(spec.name)
    rows = conformed(batch.where(is_date_text(spec.date_column)), columns)
    months = {row[0] for row in rows.select(month_part(spec.date_column)).distinct().collect()}  # at most one per calendar month

    def change(version: Version | None) -> Change:
        held = rows if version is None else store.table(spec.name).read(version, columns, months).unionByName(rows)
        return keep_last(held, spec.keys, FEED_ORDER), months

    store.update_curated(spec.name, change, batch=(feed, batch_id))


def stream_consolidate(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    spec: DatasetSpec,
    store,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> None:
    """Read ``source`` (a Parquet file or a folder of them, optionally only those matching ``pattern``)
    as a stream and keep ``spec``'s curated table current; returns when all
    available input is merged. Restarts continue from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, spec, batch, batch_id, checkpoint)

    q = reader.parquet(stream_source(spark, source)).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    q.trigger(availableNow=True).start().awaitTermination()


def current(store, spec: DatasetSpec, schema: T.StructType) -> DataFrame:
    cur = store.curated(spec.name, schema)
    return cur if cur is not None else store.spark.createDataFrame([], schema)
