"""Named reports over the run manifest (and, where needed, the raw zone and feeds) of a
folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.datasets import DEFAULT_EXCHANGES, DEFAULT_YEARS, SHARE_FLOAT, SHARE_FLOAT_THRESHOLD, STK_MANAGERS
from windfill.jobs.defaults import RANGE_END, RANGE_START, RATE_PER_MINUTE
from windfill.operators import manifest as m
from windfill.operators.windowing import day_counts
from windfill.plans import work
from windfill.plans.grids import day_windows as days_of
from windfill.plans.grids import month_windows as months_of
from windfill.plans.grids import week_windows as weeks_of
from windfill.session import new_dir, new_run_id
from windfill.sources.store import Store
from windfill.sources.tables import read_table, stage

GRAINS = {SHARE_FLOAT.name: SHARE_FLOAT.grain, STK_MANAGERS.name: STK_MANAGERS.grain}


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_log")


def live_windows(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored window, the manifest entry whose rows count now."""
    return m.live_windows(_manifest(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Windows handled, rows stored and files written per run and dataset."""
    return m.run_summary(_manifest(spark, folder))


def running_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals after each window of each run."""
    return m.running_progress(_manifest(spark, folder)).drop("finished_at")


def checkpoint_state(spark: SparkSession, folder: str) -> DataFrame:
    """The resume checkpoint per dataset with the run's counters at that point."""
    return m.checkpoint_state(_manifest(spark, folder))


def failed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows whose latest attempt failed and that nothing landed since."""
    return m.failed_windows(_manifest(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str, start: dt.date = RANGE_START) -> DataFrame:
    """Runs of days from ``start`` that no live stored window covers."""
    return m.coverage_gaps(_manifest(spark, folder), start).select("dataset", "gap_start", "gap_end", "days")


def window_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of live stored windows of one dataset that share days."""
    return m.window_overlaps(_manifest(spark, folder))


def truncation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed windows whose raw response reached the row-cap threshold."""
    return m.truncation_audit(_manifest(spark, folder), {SHARE_FLOAT.name: SHARE_FLOAT_THRESHOLD})


def split_requests(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Day requests still to fetch for recorded splits."""
    return m.split_requests(_manifest(spark, folder), force)


def _raws(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        SHARE_FLOAT.name: read_table(spark, folder, "landed_unlocks"),
        STK_MANAGERS.name: read_table(spark, folder, "landed_appointments"),
    }


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw windows with rows but no committed manifest entry; their rows go to quarantine."""
    manifest = _manifest(spark, folder)
    raws = _raws(spark, folder)
    orphans = m.orphan_windows(raws, manifest)
    store = Store(spark, new_dir(spark, "orphans"))
    run_id = new_run_id()
    orphans = stage(orphans, f"{store.root}/windows")
    for name, raw in raws.items():
        wins = orphans.where(F.col("dataset") == name).select("run_id", "window_start", "window_end")
        rows = raw.join(wins, ["run_id", "window_start", "window_end"], "left_semi")
        store.quarantine(f"orphans_{name}", rows.withColumnRenamed("run_id", "source_run_id"), run_id)
    return orphans.select("dataset", "run_id", "window_start", "window_end", "n_rows")


def stale_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Live stored unlock windows holding feed rows published after they were landed."""
    feed = read_table(spark, folder, "unlock_feed")
    late = m.late_windows(feed, "float_date", _manifest(spark, folder), SHARE_FLOAT.name)
    return late.select("window_start", "window_end", "run_id", "finished_at", "late_rows")


def repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Windows to refetch with force, with their reasons: failed, orphan or late."""
    feeds = {
        SHARE_FLOAT.name: (read_table(spark, folder, "unlock_feed"), "float_date"),
        STK_MANAGERS.name: (read_table(spark, folder, "appointment_feed"), "ann_date"),
    }
    return m.repair_plan(_manifest(spark, folder), _raws(spark, folder), feeds).select(
        "dataset", "window_start", "window_end", "reason"
    )


def run_ranges(manifest: DataFrame) -> DataFrame:
    """One range per (dataset, run_id): its least window start to its greatest window end."""
    return manifest.groupBy("dataset", "run_id").agg(
        F.min("window_start").alias("range_start"), F.max("window_end").alias("range_end")
    )


def day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One window per day of every run's range."""
    return days_of(run_ranges(_manifest(spark, folder))).select("dataset", "run_id", "window_start", "window_end")


def week_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day windows anchored at every run's range start."""
    return weeks_of(run_ranges(_manifest(spark, folder))).select("dataset", "run_id", "window_start", "window_end")


def month_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-month windows of every run's range, clipped at both ends."""
    return months_of(run_ranges(_manifest(spark, folder))).select("dataset", "run_id", "window_start", "window_end")


def pending_windows(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """The default grids of both event datasets, less the windows already stored."""
    ranges = spark.createDataFrame(
        [(d, RANGE_START, RANGE_END) for d in GRAINS], "dataset string, range_start date, range_end date"
    )
    plan = work.grids_by_dataset(ranges, GRAINS).select("dataset", "window_start", "window_end")
    return work.pending_windows(plan, _manifest(spark, folder), force)


def window_plan(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The windows a resumed default run would request per event dataset."""
    return work.default_run_plan(spark, _manifest(spark, folder), GRAINS, as_of, DEFAULT_YEARS)


def call_budget(spark: SparkSession, folder: str) -> DataFrame:
    """API calls of a full backfill per dataset, splits included, and their least duration."""
    feed = read_table(spark, folder, "unlock_feed")
    counts = day_counts(feed, "float_date", RANGE_START, RANGE_END)
    return work.call_budget(
        spark, counts, RANGE_START, RANGE_END, SHARE_FLOAT_THRESHOLD, RATE_PER_MINUTE, len(DEFAULT_EXCHANGES)
    )
