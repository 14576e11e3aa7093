"""Named jobs that write: backfills, forced and resumed runs, dimension snapshots, raw-zone and
curated-table writes, consolidation and the full ingestion.

Each job builds a store in a fresh folder under the session's work root, on top of the raw
zone and manifest of the given folder, so earlier runs count as history and nothing given is
modified. The returned DataFrame reads what the job wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.datasets import (
    COMPANY_PROFILES,
    SHARE_FLOAT,
    SHARE_FLOAT_THRESHOLD,
    STK_MANAGERS,
    STOCK_BASIC,
    UNLOCK_FEED,
)
from windfill.jobs import dimensions, pipeline
from windfill.jobs.defaults import RANGE_END, RANGE_START
from windfill.operators.compact import compact
from windfill.operators.consolidate import WINDOW_ORDER, consolidate, data_columns, live_rows, upsert
from windfill.operators.manifest import first_missing_day
from windfill.operators.landing import backfill, retry_failed, store_windows
from windfill.operators.windowing import dated_rows, day_counts, grid_for, window_raw_rows
from windfill.plans.grids import window_of
from windfill.session import new_dir, new_run_id
from windfill.sources.store import Store, curated_schema, given_zone
from windfill.sources.tables import read_csv, read_parquet, read_table, table_path, write_csv, write_parquet

# A resumed backfill commits this many windows at a time.
WINDOWS_PER_COMMIT = 100
BACKFILL_REPORT = ["window_start", "window_end", "status", "raw_rows", "rows", "truncated"]


def _zone(spark: SparkSession, folder: str, name: str) -> tuple[Store, str]:
    root = new_dir(spark, name)
    return given_zone(spark, f"{root}/store", folder), f"{root}/work"


def backfill_share_float(spark: SparkSession, folder: str, *, force: bool = False, resume: bool = False) -> DataFrame:
    """Backfill share unlocks in weeks anchored at the start, skipping stored windows and
    splitting windows that reach the row cap into days."""
    store, work = _zone(spark, folder, "backfill-share-float")
    feed = read_table(spark, folder, "unlock_feed")
    result = backfill(
        spark, store, feed, SHARE_FLOAT, RANGE_START, RANGE_END, work=work, run_id=new_run_id(),
        threshold=SHARE_FLOAT_THRESHOLD, force=force, resume=resume, commit_every=WINDOWS_PER_COMMIT if resume else None,
    )
    return result.report.select(*BACKFILL_REPORT)


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the unlock backfill after an interrupted run: continue after the checkpoint, and commit
    in groups of windows so that another stop loses little."""
    return backfill_share_float(spark, folder, resume=True)


def resume_after_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Resume both event datasets in the store of ``outage_log``, each at its first missing day: outages
    left holes before the last write. One row per window handled."""
    root = new_dir(spark, "resume-after-outages")
    store = Store(spark, f"{root}/store", base_manifest=table_path(folder, "outage_log"))
    reports = []
    for spec, feed in ((SHARE_FLOAT, "unlock_feed"), (STK_MANAGERS, "appointment_feed")):
        start = first_missing_day(store.manifest(), spec.name, RANGE_START, RANGE_END)
        done = backfill(
            spark, store, read_table(spark, folder, feed), spec, start, RANGE_END, work=f"{root}/work/{spec.name}",
            run_id=new_run_id(), commit_every=WINDOWS_PER_COMMIT,
        )
        reports.append(done.report.select(F.lit(spec.name).alias("dataset"), "window_start", "window_end", "status", "raw_rows", "rows"))
    return reports[0].unionByName(reports[1])


def add_resume_column(spark: SparkSession, folder: str) -> DataFrame:
    """Store the opt-in résumé text from 2022 on: refetch these months with all fields, keep older
    windows as they are, and publish one appointment table."""
    store, work = _zone(spark, folder, "add-resume-column")
    fields = [*STK_MANAGERS.column_names, *STK_MANAGERS.optional.fieldNames()]
    backfill(
        spark, store, read_table(spark, folder, "appointment_feed"), STK_MANAGERS, dt.date(2022, 1, 1), RANGE_END,
        work=work, run_id=new_run_id(), force=True, fields=fields,
    )
    pipeline.consolidate_dataset(store, STK_MANAGERS.name)
    return store.curated(STK_MANAGERS.name, curated_schema(STK_MANAGERS.name)).select(*fields)


def backfill_stk_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill executive appointments in calendar-month windows, skipping stored windows."""
    store, work = _zone(spark, folder, "backfill-stk-managers")
    feed = read_table(spark, folder, "appointment_feed")
    result = backfill(
        spark, store, feed, STK_MANAGERS, RANGE_START, RANGE_END, work=work, run_id=new_run_id(), threshold=None
    )
    return result.report.select("window_start", "window_end", "status", "raw_rows", "rows")


def forced_refetch(spark: SparkSession, folder: str, days: int = 69) -> DataFrame:
    """Refetch with force the ``days``-day range that starts at the earliest stored unlock
    window: every window lands or splits anew and supersedes its stored copy."""
    store, work = _zone(spark, folder, "forced-refetch")
    manifest = store.manifest()
    first = manifest.where(
        (F.col("dataset") == SHARE_FLOAT.name) & F.col("status").isin("landed", "split")
    ).agg(F.min("window_start")).first()[0]
    feed = read_table(spark, folder, "unlock_feed")
    if first is None:
        return spark.createDataFrame([], "window_start date, window_end date, status string, raw_rows long, "
                                         "rows long, replaced boolean")
    result = backfill(
        spark, store, feed, SHARE_FLOAT, first, first + dt.timedelta(days=days), work=work, run_id=new_run_id(),
        threshold=SHARE_FLOAT_THRESHOLD, force=True,
    )
    return result.report.select("window_start", "window_end", "status", "raw_rows", "rows", "replaced")


def ingest_stock_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the security list and replace its current table."""
    store, _ = _zone(spark, folder, "stock-basic")
    rows, _ = dimensions.ingest_stock_basic(spark, store, read_table(spark, folder, "security_list"))
    return rows


def ingest_stock_company(spark: SparkSession, folder: str) -> DataFrame:
    """Collect company profiles per exchange, snapshot them and replace the current table."""
    store, _ = _zone(spark, folder, "stock-company")
    rows, _ = dimensions.ingest_stock_company(spark, store, read_table(spark, folder, "company_profiles"))
    return rows


def sources_of(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Source tables of the four datasets in a folder of given tables."""
    return {
        "stock_basic": read_table(spark, folder, "security_list"),
        "stock_company": read_table(spark, folder, "company_profiles"),
        "stk_managers": read_table(spark, folder, "appointment_feed"),
        "share_float": read_table(spark, folder, "unlock_feed"),
    }


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four datasets over the default range, consolidate the event tables, and
    return the run summary."""
    store, work = _zone(spark, folder, "ingest-all")
    return pipeline.ingest_all(
        spark, store, sources_of(spark, folder), work=work, run_id=new_run_id(),
        start=RANGE_START, end=RANGE_END, threshold=SHARE_FLOAT_THRESHOLD,
    )


def ingest_with_options(spark: SparkSession, folder: str) -> DataFrame:
    """A full run into an empty store over three years: listed securities only, two exchanges, weekly
    appointment windows, monthly unlock windows, and field lists of its own for both."""
    root = new_dir(spark, "ingest-with-options")
    return pipeline.ingest_all(
        spark, Store(spark, f"{root}/store"), sources_of(spark, folder), work=f"{root}/work", run_id=new_run_id(),
        as_of=RANGE_END, years=3, list_status="L", exchanges=("SZSE", "SSE"), threshold=SHARE_FLOAT_THRESHOLD,
        grains={"stk_managers": "week", "share_float": "month"},
        fields={"stk_managers": [*STK_MANAGERS.column_names, "gender"], "share_float": ["ts_code", "float_date", "float_share"]},
    )


def _curated_or_empty(store: Store, dataset: str) -> DataFrame:
    cols = data_columns(dataset)
    cur = store.curated(dataset)
    return (store.spark.createDataFrame([], curated_schema(dataset)) if cur is None else cur).select(*cols)


def consolidate_share_float(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all live stored unlock windows into the curated table."""
    store, _ = _zone(spark, folder, "consolidate-share-float")
    pipeline.consolidate_dataset(store, SHARE_FLOAT.name)
    return _curated_or_empty(store, SHARE_FLOAT.name)


def consolidate_stk_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all live stored appointment windows into the curated table."""
    store, _ = _zone(spark, folder, "consolidate-stk-managers")
    pipeline.consolidate_dataset(store, STK_MANAGERS.name)
    return _curated_or_empty(store, STK_MANAGERS.name)


def consolidate_fetch_order(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate live unlock windows letting the most recently fetched copy of a key win."""
    raw = read_table(spark, folder, "landed_unlocks")
    manifest = read_table(spark, folder, "fetch_log")
    order = ["_finished_at", *WINDOW_ORDER]
    return consolidate(raw, manifest, SHARE_FLOAT.name, SHARE_FLOAT.keys, order)


def upsert_curated_share_float(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Publish the unlock table as of ``cutoff``, then merge the windows committed since into
    it as a new version; the result equals a full consolidation."""
    store, _ = _zone(spark, folder, "upsert-share-float")
    manifest = store.manifest()
    before = manifest.where(F.col("finished_at") < F.lit(cutoff))
    old = consolidate(store.raw(SHARE_FLOAT.name), before, SHARE_FLOAT.name, SHARE_FLOAT.keys, provenance=True)
    store.replace_curated(SHARE_FLOAT.name, old)
    upsert(store, SHARE_FLOAT.name, cutoff)
    return _curated_or_empty(store, SHARE_FLOAT.name)


def write_windows(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 1, 2), end: dt.date = RANGE_END) -> DataFrame:
    """Store every weekly window's feed rows under one run, store the first window again under
    a second run, and read back the live raw rows: the rewrite supersedes the first copy."""
    root = new_dir(spark, "write-windows")
    store = Store(spark, f"{root}/store")
    feed = read_table(spark, folder, "unlock_feed")
    rows = dated_rows(feed, "float_date", start, end)
    ws, we = window_of(F.col("_day"), "week", F.lit(start), F.lit(end))
    tagged = rows.select(ws.alias("window_start"), we.alias("window_end"), *feed.columns)
    grid = grid_for(spark, start, end, "week")
    plan = window_raw_rows(grid, day_counts(feed, "float_date", start, end)).select(
        "window_start", "window_end", F.lit("landed").alias("status"), "raw_rows",
        F.lit(None).cast("date").alias("parent_start"), F.lit(False).alias("replaced"),
    )
    run1 = new_run_id()
    store_windows(store, SHARE_FLOAT, tagged, plan, run1, f"{root}/work1", dedup=False)
    first = plan.where(F.col("window_start") == F.lit(start))
    again = tagged.where(F.col("window_start") == F.lit(start))
    store_windows(store, SHARE_FLOAT, again, first.withColumn("replaced", F.lit(True)), max(new_run_id(), run1 + 1), f"{root}/work2", dedup=False)
    live = live_rows(store.raw(SHARE_FLOAT.name), store.manifest(), SHARE_FLOAT.name)
    return live.select("window_start", "window_end", "resp_row", "pub_seq")


def _security_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.security_snapshot(read_table(spark, folder, "security_list"))


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the security list for 2024-06-28 twice, then the listed codes for 2024-06-29;
    read all snapshots back. The same-day rewrite replaced the first copy."""
    store = Store(spark, new_dir(spark, "write-snapshot"))
    rows = _security_rows(spark, folder)
    store.write_snapshot(STOCK_BASIC.name, rows, dt.date(2024, 6, 28))
    store.write_snapshot(STOCK_BASIC.name, rows, dt.date(2024, 6, 28))
    store.write_snapshot(STOCK_BASIC.name, rows.where(F.col("list_status") == "L"), dt.date(2024, 6, 29))
    return store.snapshots(STOCK_BASIC.name, rows.schema)


def write_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the current security table with all codes, then with the 'P' codes, then try
    an empty result with ``skip_empty``, which leaves the 'P' table current."""
    store = Store(spark, new_dir(spark, "write-curated"))
    rows = _security_rows(spark, folder)
    store.replace_curated(STOCK_BASIC.name, rows)
    store.replace_curated(STOCK_BASIC.name, rows.where(F.col("list_status") == "P"))
    store.replace_curated(STOCK_BASIC.name, rows.where(F.lit(False)), skip_empty=True)
    return store.curated(STOCK_BASIC.name, rows.schema)


def csv_io(spark: SparkSession, folder: str) -> DataFrame:
    """Company profiles written as CSV with a header and read back with the declared schema."""
    path = f"{new_dir(spark, 'csv-io')}/company_profiles"
    write_csv(read_table(spark, folder, "company_profiles"), path)
    return read_csv(spark, path, COMPANY_PROFILES)


def parquet_io(spark: SparkSession, folder: str) -> DataFrame:
    """The unlock feed written as Parquet and read back with the declared schema."""
    path = f"{new_dir(spark, 'parquet-io')}/unlock_feed"
    write_parquet(read_table(spark, folder, "unlock_feed"), path)
    return read_parquet(spark, path, UNLOCK_FEED)


def retry_failed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch again what vendor outages left failed in the store of ``outage_log``, for both event
    datasets; one row per window fetched."""
    root = new_dir(spark, "retry-failed-windows")
    store = Store(spark, f"{root}/store", base_manifest=table_path(folder, "outage_log"))
    reports = []
    for spec, feed in ((SHARE_FLOAT, "unlock_feed"), (STK_MANAGERS, "appointment_feed")):
        done = retry_failed(store, read_table(spark, folder, feed), spec, work=f"{root}/work/{spec.name}", run_id=new_run_id())
        reports.append(done.report.select(F.lit(spec.name).alias("dataset"), "window_start", "window_end", "status", "raw_rows", "rows"))
    return reports[0].unionByName(reports[1])


def compact_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Write a raw zone without superseded copies, doubled appends and windows of crashed runs; one
    row per stored copy tells what became of it. Consolidation gives the same rows from both zones."""
    old, work = _zone(spark, folder, "compact-raw-zone")
    new = Store(spark, f"{work}/compacted")
    run_id = new_run_id()
    reports = [compact(old, new, name, run_id, f"{work}/copies-{name}") for name in (SHARE_FLOAT.name, STK_MANAGERS.name)]
    new.append_manifest(old.manifest())
    return reports[0].unionByName(reports[1])
