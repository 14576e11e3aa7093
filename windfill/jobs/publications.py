"""The publication history of curated event tables: which months each publication changed, and which
versions are still needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.datasets import SHARE_FLOAT, STK_MANAGERS, spec
from windfill.operators.consolidate import changed_rows, consolidate_steps, upsert, with_provenance
from windfill.operators.manifest import WRITES
from windfill.session import new_dir
from windfill.sources.store import Store, curated_schema, given_zone, month_part
from windfill.sources.versions import FROM, UNTIL

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
RETENTION = dt.timedelta(days=150)
EXPIRY_DATE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
HISTORY = "dataset string, run_id long, published_us long"


def publish_runs(store: Store, dataset: str) -> None:
    """Publish the curated table as it was after each run of the manifest; a run that leaves the table empty
    publishes nothing. A new table gets all versions from one pass over the raw zone. One that has versions
    gets them one by one, every time from the windows committed since the version before."""
    manifest, table, columns = store.manifest(), store.table(dataset), curated_schema(dataset)
    writes = manifest.where((F.col("dataset") == dataset) & F.col("status").isin(*WRITES))
    ends = writes.groupBy("run_id").agg(F.max(F.unix_micros("finished_at")).alias("end")).orderBy("end", "run_id")
    runs = [
        (EPOCH + dt.timedelta(microseconds=end), {"run_id": run_id, "published_us": end, "step": step})
        for step, (run_id, end) in enumerate(ends.collect())
    ]
    done = 0
    if runs and table.version() is None:
        rows = with_provenance(consolidate_steps(store.raw(dataset), manifest, dataset, spec(dataset).keys))
        rows = rows.select(*columns.fieldNames(), FROM, UNTIL)
        done = table.publish_history(rows, month_part(spec(dataset).date_column), runs)
    since = runs[done - 1][0] if done else EPOCH
    for at, about in runs[done:]:
        if upsert(store, dataset, since, manifest.where(F.col("finished_at") <= F.lit(at)), skip_empty=True, published_at=at, about=about):
            since = at


def _history(spark: SparkSession, rows: list[tuple], more: str) -> DataFrame:
    table = spark.createDataFrame(rows, f"{HISTORY}, {more}")
    return table.withColumn("published_at", F.timestamp_micros("published_us")).drop("published_us")


def publish_changed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the unlock table after each run, and report the keys that every publication added,
    changed and removed per month. Only rows that begin or end with a publication are compared."""
    store = given_zone(spark, f"{new_dir(spark, 'publish-changed-months')}/store", folder)
    publish_runs(store, SHARE_FLOAT.name)
    table = store.table(SHARE_FLOAT.name)
    # The version that shows what a step changed: its own or, if it left no rows, the next.
    shown, step = [], 0
    for about in (table.version(number).about for number in table.numbers()):
        shown += [(k, (about["run_id"], about["published_us"])) for k in range(step, about["step"] + 1)]
        step = about["step"] + 1
    versions = F.broadcast(spark.createDataFrame(shown, "step int, version struct<run_id: long, published_us: long>"))
    rows = table.history(curated_schema(SHARE_FLOAT.name))
    before, after = (rows.join(versions, F.col(edge) == F.col("step")) for edge in (UNTIL, FROM))
    group = F.struct("version", month_part(SHARE_FLOAT.date_column).alias("month"))
    changes = changed_rows(before, after, ["version", *SHARE_FLOAT.keys], ["float_share", "float_ratio"], group)
    return changes.select(
        "part.version.run_id", F.timestamp_micros("part.version.published_us").alias("published_at"),
        F.to_date(F.when(F.col("part.month") != "none", F.concat("part.month", F.lit("-01")))).alias("month"), "added", "changed", "removed",
    )


def expire_curated_versions(
    spark: SparkSession, folder: str, now: dt.datetime = EXPIRY_DATE, retention: dt.timedelta = RETENTION
) -> DataFrame:
    """Publish both event tables after each run, then retire the versions that no reader can still need
    at ``now``; one row per version, with the rows still read from those kept."""
    store = given_zone(spark, f"{new_dir(spark, 'expire-curated-versions')}/store", folder)
    rows = []
    for dataset in (SHARE_FLOAT.name, STK_MANAGERS.name):
        publish_runs(store, dataset)
        table = store.table(dataset)
        versions = [table.version(number) for number in table.numbers()]
        retired, _ = table.expire(now, retention)
        left = table.count_rows([version for version in versions if version.number not in retired])
        rows += [(dataset, v.about["run_id"], v.about["published_us"], v.number in left, left.get(v.number)) for v in versions]
    return _history(spark, rows, "kept boolean, rows long").select("dataset", "run_id", "published_at", "kept", "rows")
