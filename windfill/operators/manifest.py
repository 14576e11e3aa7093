"""Analytics over the run manifest: which copy of a window is live, run totals, checkpoints,
failures, gaps, overlaps and windows that need repair.

The manifest has one row per window a run handled (``landed``, ``skipped``, ``split`` or
``failed``). An exactly repeated row counts once. The live entry of a window, identified by
(dataset, window_start, window_end), is its latest landed or split entry by
(finished_at, run_id); only a live landed entry's rows count.

The manifest grows with runs and windows, not with row volume; the joins against the raw zone
and feeds below are sized by the planner (broadcast when the statistics allow, shuffle
otherwise).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfill.functions.dates import parse_date
from windfill.operators.joins import broadcast_if_small

BOUNDS = ["dataset", "window_start", "window_end"]
WRITES = ("landed", "split")


def entries(manifest: DataFrame) -> DataFrame:
    """The manifest with exact repeats counted once."""
    return manifest.dropDuplicates()


def _latest(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _latest_first() -> list[Column]:
    return [F.col("finished_at").desc(), F.col("run_id").desc(), F.col("status").desc()]


def live_entries(manifest: DataFrame, dataset: str | None = None) -> DataFrame:
    """Per window, the landed or split entry with the greatest (finished_at, run_id)."""
    m = manifest.where(F.col("status").isin(*WRITES))
    if dataset is not None:
        m = m.where(F.col("dataset") == dataset)
    live = _latest(m, BOUNDS, _latest_first())
    return live.withColumn("rows", F.when(F.col("status") == "landed", F.col("rows")))


def live_windows(manifest: DataFrame) -> DataFrame:
    return live_entries(manifest).select(*BOUNDS, "run_id", "status", "rows", "finished_at")


def live_landed(manifest: DataFrame, dataset: str | None = None) -> DataFrame:
    return live_entries(manifest, dataset).where(F.col("status") == "landed")


def _counted(status: Column) -> Column:
    return status.isin("landed", "skipped")


def run_summary(manifest: DataFrame) -> DataFrame:
    """Per (dataset, run_id): windows handled (landed or skipped; split parents and failures
    are not counted), rows stored by landed windows, and files (landed windows, empty included)."""
    st = F.col("status")
    return entries(manifest).groupBy("dataset", "run_id").agg(
        F.count_if(_counted(st)).alias("windows"),
        F.coalesce(F.sum(F.when(st == "landed", F.col("rows"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(st == "landed").alias("files"),
    )


def running_progress(manifest: DataFrame) -> DataFrame:
    """Running windows, rows and files after each entry of each run, in commit order.

    One window partition per run: a run's entries are bounded by the windows of its range.
    """
    st = F.col("status")
    w = (
        Window.partitionBy("dataset", "run_id")
        .orderBy("finished_at", "window_start", "window_end", "status")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return entries(manifest).select(
        "dataset", "run_id", "window_start", "window_end", "status",
        F.sum(F.when(_counted(st), 1).otherwise(0)).over(w).cast("long").alias("cum_windows"),
        F.sum(F.when(st == "landed", F.coalesce(F.col("rows"), F.lit(0))).otherwise(0)).over(w).cast("long").alias("cum_rows"),
        F.sum(F.when(st == "landed", 1).otherwise(0)).over(w).cast("long").alias("cum_files"),
        "finished_at",
    )


def last_writes(manifest: DataFrame) -> DataFrame:
    """Per dataset, the landed or split entry with the greatest (finished_at, run_id): the last
    write, not the latest date, so an older rerun moves it back."""
    m = manifest.where(F.col("status").isin(*WRITES))
    order = [F.col("finished_at").desc(), F.col("run_id").desc(), F.col("window_start").desc(), F.col("window_end").desc()]
    return _latest(m, ["dataset"], order)


def checkpoint_state(manifest: DataFrame) -> DataFrame:
    """The resume checkpoint per dataset: the last write's window_end and run, with that run's
    running totals of windows and rows at that entry."""
    last = last_writes(manifest).select("dataset", "run_id", "window_start", "window_end", "status", "finished_at")
    prog = running_progress(manifest)
    j = last.join(prog, ["dataset", "run_id", "window_start", "window_end", "status", "finished_at"], "inner")
    return j.select(
        "dataset",
        F.col("window_end").alias("last_end_date"),
        "run_id",
        F.col("cum_windows").alias("windows"),
        F.col("cum_rows").alias("rows"),
    ).dropDuplicates(["dataset"])


def checkpoints(manifest: DataFrame) -> DataFrame:
    """dataset -> last_end_date, the day a resumed run starts after."""
    return last_writes(manifest).select("dataset", F.col("window_end").alias("last_end_date"))


def failed_windows(manifest: DataFrame) -> DataFrame:
    """Windows whose latest failed entry has no landed or split entry finished after it."""
    m = entries(manifest)
    failed = _latest(m.where(F.col("status") == "failed"), BOUNDS, [F.col("finished_at").desc(), F.col("run_id").desc()])
    writes = m.where(F.col("status").isin(*WRITES)).groupBy(*BOUNDS).agg(F.max("finished_at").alias("_last_write"))
    j = failed.join(writes, BOUNDS, "left")
    keep = F.col("_last_write").isNull() | (F.col("_last_write") <= F.col("finished_at"))
    return j.where(keep).select(*BOUNDS, "run_id", "finished_at")


def _days_of(df: DataFrame, start: str = "window_start", end: str = "window_end", out: str = "day") -> DataFrame:
    return df.withColumn(out, F.explode(F.sequence(F.col(start), F.col(end))))


def coverage_gaps(manifest: DataFrame, start) -> DataFrame:
    """Maximal runs of days from ``start`` to each dataset's last live landed day that no live
    landed window covers. A split parent covers nothing itself; its landed days do."""
    live = live_landed(manifest)
    ends = live.groupBy("dataset").agg(F.max("window_end").alias("range_end"))
    days = ends.where(F.col("range_end") >= F.lit(start)).select(
        "dataset", F.explode(F.sequence(F.lit(start).cast("date"), F.col("range_end"))).alias("day")
    )
    clipped = live.select(
        "dataset",
        F.greatest(F.col("window_start"), F.lit(start).cast("date")).alias("window_start"),
        F.col("window_end"),
    ).where(F.col("window_start") <= F.col("window_end"))
    covered = _days_of(clipped).select("dataset", "day").distinct()
    gaps = days.join(covered, ["dataset", "day"], "left_anti")
    w = Window.partitionBy("dataset").orderBy("day")
    islands = gaps.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return islands.groupBy("dataset", "_grp").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count("*").alias("days")
    ).drop("_grp")


def first_missing_day(manifest: DataFrame, dataset: str, start: dt.date, end: dt.date) -> dt.date:
    """The first day of [start, end] that no live landed window contains, the day after ``end`` if
    there is none. Unlike the last write, it never passes a hole that failures left."""
    windows = live_landed(manifest, dataset).where(F.col("window_end") >= F.lit(start))
    # One task sorts the dataset's windows, which are bounded by the days of its range.
    earlier = Window.orderBy("window_start", "window_end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.date_sub(F.lit(start), 1), F.max("window_end").over(earlier))
    reached = windows.select("window_start", "window_end", F.date_add(reached, 1).alias("next"))
    hole, after = reached.agg(
        F.min(F.when(F.col("window_start") > F.col("next"), F.col("next"))), F.date_add(F.max("window_end"), 1)
    ).first()
    return min(hole or after or start, end + dt.timedelta(days=1))


def window_overlaps(manifest: DataFrame) -> DataFrame:
    """Unordered pairs of distinct live landed windows of one dataset that share a day.

    Two windows overlap exactly when the later-starting one starts inside the other, so each
    pair is found once by an equi-join of window days with window starts; no pair is formed
    for windows that share nothing.
    """
    live = live_landed(manifest).select("dataset", "window_start", "window_end")
    a = _days_of(live.select("dataset", F.col("window_start").alias("a_start"), F.col("window_end").alias("a_end")), "a_start", "a_end")
    b = live.select("dataset", F.col("window_start").alias("b_start"), F.col("window_end").alias("b_end"))
    j = a.join(b, (a["dataset"] == b["dataset"]) & (a["day"] == b["b_start"]), "inner")
    later = (F.col("b_start") > F.col("a_start")) | ((F.col("b_start") == F.col("a_start")) & (F.col("b_end") > F.col("a_end")))
    return j.where(later).select(
        a["dataset"], "a_start", "a_end", "b_start", "b_end",
        (F.datediff(F.least("a_end", "b_end"), F.col("b_start")) + 1).cast("long").alias("overlap_days"),
    )


def truncation_audit(manifest: DataFrame, thresholds: Mapping[str, int]) -> DataFrame:
    """Landed entries whose raw response reached their dataset's row-cap threshold, top-level
    one-day windows and split days included. Datasets without a threshold are not checked."""
    if not thresholds:
        return entries(manifest).where(F.lit(False)).select("dataset", "run_id", "window_start", "window_end", "raw_rows")
    tmap = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(int(v)).cast("long"))])
    m = entries(manifest).where(F.col("status") == "landed")
    limit = tmap[F.col("dataset")]
    flagged = m.where(limit.isNotNull() & (F.col("raw_rows") >= limit))
    return flagged.select("dataset", "run_id", "window_start", "window_end", "raw_rows").dropDuplicates()


def split_requests(manifest: DataFrame, force: bool = False) -> DataFrame:
    """Days still to fetch for recorded splits, without probing the parent again: every day of
    a live split window, less the days already live as landed one-day windows (unless forced)."""
    live = live_entries(manifest)
    parents = live.where(F.col("status") == "split").select(
        "dataset", F.col("window_start").alias("parent_start"), F.col("window_end").alias("parent_end")
    )
    days = _days_of(parents, "parent_start", "parent_end")
    if force:
        return days
    done = live.where((F.col("status") == "landed") & (F.col("window_start") == F.col("window_end"))).select(
        "dataset", F.col("window_start").alias("day")
    )
    return days.join(done, ["dataset", "day"], "left_anti").select("dataset", "parent_start", "parent_end", "day")


def raw_windows(raw: DataFrame, dataset: str) -> DataFrame:
    """(dataset, run_id, window_start, window_end, n_rows) of a raw zone, copies included."""
    return raw.groupBy("run_id", "window_start", "window_end").agg(F.count("*").alias("n_rows")).select(
        F.lit(dataset).alias("dataset"), "run_id", "window_start", "window_end", "n_rows"
    )


def orphan_windows(raws: Mapping[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Raw windows with rows but no landed manifest entry for the same run and bounds, such as
    the writes of a crashed run. Their rows never count as done."""
    landed = manifest.where(F.col("status") == "landed").select("dataset", "run_id", "window_start", "window_end").distinct()
    out = None
    for name, raw in raws.items():
        w = raw_windows(raw, name)
        out = w if out is None else out.unionByName(w)
    return out.join(landed, ["dataset", "run_id", "window_start", "window_end"], "left_anti")


def late_windows(feed: DataFrame, date_column: str, manifest: DataFrame, dataset: str) -> DataFrame:
    """Live landed windows of ``dataset`` holding feed rows published after the entry was
    committed; such windows are never revisited without force.

    Windows are exploded into their days and joined to the feed on the day, an equi-join; the
    day table is sized by the manifest, so the planner can broadcast it and the feed is never
    shuffled by a hot day.
    """
    live = live_landed(manifest, dataset).select("window_start", "window_end", "run_id", "finished_at")
    win_days = broadcast_if_small(_days_of(live))
    rows = feed.select(parse_date(date_column).alias("day"), "published_at").where(F.col("day").isNotNull())
    j = rows.join(win_days, "day", "inner").where(F.col("published_at") > F.col("finished_at"))
    late = j.groupBy("window_start", "window_end", "run_id", "finished_at").agg(F.count("*").alias("late_rows"))
    return late.where(F.col("late_rows") > 0)


def repair_plan(
    manifest: DataFrame,
    raws: Mapping[str, DataFrame],
    feeds: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Windows to refetch with force, each with its reasons: ``failed`` (latest attempt failed
    and nothing landed later), ``orphan`` (rows stored by a run that never committed them, and
    no live entry for those bounds) and ``late`` (a live landed window with rows published
    after it was landed)."""
    failed = failed_windows(manifest).select(*BOUNDS, F.lit("failed").alias("reason"))
    live_bounds = live_entries(manifest).select(*BOUNDS)
    orphans = orphan_windows(raws, manifest).select(*BOUNDS).join(live_bounds, BOUNDS, "left_anti")
    parts = [failed, orphans.select(*BOUNDS, F.lit("orphan").alias("reason"))]
    for name, (feed, col) in feeds.items():
        late = late_windows(feed, col, manifest, name)
        parts.append(late.select(F.lit(name).alias("dataset"), "window_start", "window_end", F.lit("late").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
