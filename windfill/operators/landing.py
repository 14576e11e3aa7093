"""Windowed backfill from a table source: plan, skip, split, land, record.

A run plans its grid, looks up each window's live manifest entry, skips windows already
stored (unless forced), expands recorded splits into their days without probing the parent
again, sizes the remaining windows, splits those that reach the row cap into days, and lands
the rest: each window's response rows, numbered in response order and kept last per key, go
to the raw zone, and then one manifest entry per window is appended.

Everything sized by the data runs as distributed aggregations; the tables that are collected
into broadcast joins (per-day counts, window days) are bounded by the number of days in the
requested range, never by row volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill.datasets import FEED_LINEAGE, DatasetSpec
from windfill.functions.dates import date_text_reason
from windfill.operators.dedup import keep_last, number_rows
from windfill.operators.manifest import checkpoints, failed_windows, first_missing_day, live_entries
from windfill.operators.windowing import dated_rows, day_counts, grid_for, window_raw_rows
from windfill.sources.store import Store, own_raw_schema
from windfill.sources.tables import stage

FEED_ORDER = ("published_at", "pub_seq")
PLAN_COLUMNS = ["window_start", "window_end", "status", "raw_rows", "parent_start", "replaced"]


@dataclass
class RunResult:
    """What a run did: its id, one report row per window handled, and the run summary."""

    run_id: int
    report: DataFrame
    summary: DataFrame


def _days(df: DataFrame, out: str = "day") -> DataFrame:
    return df.withColumn(out, F.explode(F.sequence("window_start", "window_end")))


def plan_windows(
    grid: DataFrame,
    manifest: DataFrame,
    counts: DataFrame,
    dataset: str,
    threshold: int | None,
    force: bool,
) -> DataFrame:
    """Decide each window's fate: ``skipped`` (live entry landed, not forced), ``split`` (a
    multi-day window whose response reached ``threshold``), or ``landed``; recorded and new
    splits contribute their days, which are skipped or landed but never split.

    ``replaced`` tells whether the window had a live stored copy that this run supersedes.
    """
    live = live_entries(manifest, dataset).select("window_start", "window_end", F.col("status").alias("_live"))
    g = grid.join(live, ["window_start", "window_end"], "left")
    null_long = F.lit(None).cast("long")
    null_date = F.lit(None).cast("date")
    if force:
        probe, skipped, presplit = g, None, None
    else:
        probe = g.where(F.col("_live").isNull())
        skipped = g.where(F.col("_live") == "landed").select(
            "window_start", "window_end", F.lit("skipped").alias("status"), null_long.alias("raw_rows"),
            null_date.alias("parent_start"), F.lit(False).alias("replaced"),
        )
        presplit = g.where(F.col("_live") == "split").select("window_start", "window_end")
    sized = window_raw_rows(probe.select("window_start", "window_end"), counts).join(
        probe.select("window_start", "window_end", "_live"), ["window_start", "window_end"]
    )
    if threshold is None:
        hot = F.lit(False)
    else:
        hot = (F.col("window_start") < F.col("window_end")) & (F.col("raw_rows") >= threshold)
    probed = sized.select(
        "window_start", "window_end", F.when(hot, "split").otherwise("landed").alias("status"), "raw_rows",
        null_date.alias("parent_start"), F.col("_live").isNotNull().alias("replaced"),
    )
    parents = probed.where(F.col("status") == "split").select("window_start", "window_end")
    if presplit is not None:
        parents = parents.unionByName(presplit)
    days = _days(parents).select(F.col("day").alias("d"), F.col("window_start").alias("parent_start"))
    days = days.join(F.broadcast(counts), days["d"] == counts["day"], "left").select(
        "d", "parent_start", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("raw_rows")
    )
    days = days.join(live, (days["d"] == live["window_start"]) & (days["d"] == live["window_end"]), "left")
    day_skip = F.lit(False) if force else (F.col("_live") == "landed")
    day_rows = days.select(
        F.col("d").alias("window_start"), F.col("d").alias("window_end"),
        F.when(day_skip, "skipped").otherwise("landed").alias("status"),
        F.when(day_skip, null_long).otherwise(F.col("raw_rows")).alias("raw_rows"),
        "parent_start", F.col("_live").isNotNull().alias("replaced"),
    )
    out = probed.unionByName(day_rows)
    if skipped is not None:
        out = out.unionByName(skipped)
    return out.select(*PLAN_COLUMNS)


def tag_rows(rows: DataFrame, landed: DataFrame, day_col: str = "_day") -> DataFrame:
    """Give each response row its landing window, or each of them where a retry fetches a week and
    one of its days. The windows' days form a table bounded by the range length."""
    days = _days(landed.select("window_start", "window_end"), day_col)
    return rows.join(F.broadcast(days), day_col, "inner")


def store_windows(
    store: Store,
    spec: DatasetSpec,
    rows: DataFrame,
    plan: DataFrame,
    run_id: int,
    work: str,
    *,
    dedup: bool = True,
    keys: Sequence[str] | None = None,
    order: Sequence[str] = FEED_ORDER,
) -> DataFrame:
    """Land tagged response rows under ``run_id`` and record the plan in the manifest.

    Rows get ``resp_row``, their 0-based position in the window's response in ``order``;
    with ``dedup`` the last row per key within each window is kept. The rows are written first
    and the manifest entries after them, so a crash leaves orphan rows, never an entry without
    rows. Returns the staged entries with the stored row counts.
    """
    spark = store.spark
    numbered = number_rows(rows, ["window_start", "window_end"], list(order), "resp_row", f"{work}/numbered")
    data = [c for c in rows.columns if c not in ("window_start", "window_end", *order)]
    keys = [k for k in (spec.keys if keys is None else keys) if k in data]
    if not dedup:
        kept = numbered
    elif keys:
        kept = keep_last(numbered, ["window_start", "window_end", *keys], order)
    else:
        kept = numbered.dropDuplicates(["window_start", "window_end", *data])
    store.append_raw(spec.name, kept, run_id)
    sch = own_raw_schema(spec.name)
    written = spark.read.schema(sch).parquet(store.path("raw", spec.name)).where(F.col("run_id") == run_id)
    stored = written.groupBy("window_start", "window_end").agg(F.count("*").alias("_stored"))
    commit = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    seq = Window.orderBy(F.col("window_start"), F.col("window_end").desc())
    entries = plan.join(stored, ["window_start", "window_end"], "left").select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(spec.name).alias("dataset"),
        "window_start", "window_end", "status", "raw_rows",
        F.when(F.col("status") == "landed", F.coalesce(F.col("_stored"), F.lit(0))).cast("long").alias("rows"),
        F.timestamp_micros(F.lit(commit) + F.row_number().over(seq)).alias("finished_at"),
        "parent_start", "replaced",
    )
    staged = stage(entries, f"{work}/entries")
    store.append_manifest(staged)
    return staged


def quarantine_dates(store: Store, feed: DataFrame, date_column: str, name: str, run_id: int) -> None:
    """Keep feed rows whose date text cannot be windowed, with the reason, so that none drops
    out silently."""
    reason = date_text_reason(date_column)
    bad = feed.where(F.col(date_column).isNotNull() & reason.isNotNull()).withColumn("reason", reason)
    store.quarantine(name, bad, run_id)


def summarize(dataset: str, report: DataFrame) -> DataFrame:
    """windows = landed + skipped (split parents not counted), rows stored, files = landed."""
    st = F.col("status")
    return report.agg(
        F.count_if(st.isin("landed", "skipped")).alias("windows"),
        F.coalesce(F.sum(F.when(st == "landed", F.col("rows"))), F.lit(0)).cast("long").alias("rows"),
        F.count_if(st == "landed").alias("files"),
    ).select(F.lit(dataset).alias("dataset"), "windows", "rows", "files")


def effective_start(manifest: DataFrame, dataset: str, start: dt.date) -> dt.date:
    """The start of a resumed run: the day after the dataset's checkpoint, if later."""
    row = checkpoints(manifest).where(F.col("dataset") == dataset).first()
    if row is None or row["last_end_date"] is None:
        return start
    return max(start, row["last_end_date"] + dt.timedelta(days=1))


def backfill(
    spark: SparkSession,
    store: Store,
    feed: DataFrame,
    spec: DatasetSpec,
    start: dt.date,
    end: dt.date,
    *,
    work: str,
    run_id: int,
    grain: str | None = None,
    threshold: int | None = -1,
    force: bool = False,
    resume: bool = False,
    fields: Sequence[str] | None = None,
    commit_every: int | None = None,
) -> RunResult:
    """Backfill ``spec`` from ``feed`` over [start, end] in windows of ``grain``.

    With ``commit_every`` windows land in groups of that many, earliest first, each with its own
    manifest entries: a run that fails midway keeps the groups it finished.

    ``threshold`` -1 means the dataset's default; None never splits. ``resume`` starts the day
    after the checkpoint; when that is after ``end`` there is nothing to do and no error.
    ``fields`` replaces the default data columns; absent key columns leave the key.
    """
    grain = grain or spec.grain
    threshold = spec.threshold if threshold == -1 else threshold
    manifest = store.manifest()
    if resume:
        start = effective_start(manifest, spec.name, start)
    cols = list(fields) if fields else spec.column_names
    quarantine_dates(store, feed, spec.date_column, f"bad_dates_{spec.name}", run_id)
    if start > end:
        plan = spark.createDataFrame([], "window_start date, window_end date, status string, raw_rows long, "
                                         "parent_start date, replaced boolean")
    else:
        counts = stage(day_counts(feed, spec.date_column, start, end), f"{work}/day_counts")
        plan = plan_windows(grid_for(spark, start, end, grain), manifest, counts, spec.name, threshold, force)
    return _land(store, feed, spec, plan, start, end, work, run_id, cols, threshold, commit_every)


def _land(
    store: Store,
    feed: DataFrame,
    spec: DatasetSpec,
    plan: DataFrame,
    start: dt.date,
    end: dt.date,
    work: str,
    run_id: int,
    cols: Sequence[str],
    threshold: int | None,
    commit_every: int | None = None,
) -> RunResult:
    """Land the feed rows of the plan's windows, all within [start, end], and report on them."""
    in_order = Window.orderBy("window_start", F.col("window_end").desc())
    group = F.floor((F.row_number().over(in_order) - 1) / commit_every) if commit_every else F.lit(0)
    plan = stage(plan.withColumn("_group", group.cast("int")), f"{work}/plan")
    lineage = [c for c in FEED_ORDER if c in feed.columns]
    spans = plan.groupBy("_group").agg(F.min("window_start").alias("first"), F.max("window_end").alias("last")).orderBy("_group").collect()
    entries = None
    for number, first, last in spans or [(0, start, end)]:
        part = plan.where(F.col("_group") == number).drop("_group")
        landed = part.where(F.col("status") == "landed")
        rows = dated_rows(feed, spec.date_column, first, last) if spans else feed.where(F.lit(False)).withColumn("_day", F.lit(None).cast("date"))
        tagged = tag_rows(rows, landed).select("window_start", "window_end", *cols, *lineage)
        done = store_windows(store, spec, tagged, part, run_id, f"{work}/group={number}", keys=[k for k in spec.keys if k in cols])
        entries = done if entries is None else entries.unionByName(done)
    report = entries.select(
        "window_start", "window_end", "status", "raw_rows", "rows",
        ((F.col("status") == "landed") & F.coalesce(F.col("raw_rows") >= F.lit(threshold if threshold is not None else 2**62), F.lit(False))).alias("truncated"),
        "replaced",
    )
    return RunResult(run_id, report, summarize(spec.name, report))


def retry_failed(store: Store, feed: DataFrame, spec: DatasetSpec, *, work: str, run_id: int) -> RunResult:
    """Fetch again every window of ``spec`` whose last attempt failed, and no other. Windows that
    reach the dataset's threshold are split into days. The new entries supersede the failures and
    any older stored copy; without failures nothing is stored."""
    manifest = store.manifest()
    failed = failed_windows(manifest.where(F.col("dataset") == spec.name)).select("window_start", "window_end")
    failed = stage(failed, f"{work}/failed")
    start, end = failed.agg(F.min("window_start"), F.max("window_end")).first()
    if start is None:
        start, end = dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    counts = stage(day_counts(feed, spec.date_column, start, end), f"{work}/day_counts")
    plan = plan_windows(failed, manifest, counts, spec.name, spec.threshold, force=True)
    # A day may have failed itself and also belong to a week that is split now.
    plan = keep_last(plan, ["window_start", "window_end"], ["parent_start"])
    return _land(store, feed, spec, plan, start, end, work, run_id, spec.column_names, spec.threshold)


def backfill_from_api(
    spark: SparkSession,
    store: Store,
    client_factory,
    spec: DatasetSpec,
    start: dt.date,
    end: dt.date,
    *,
    work: str,
    run_id: int,
    grain: str | None = None,
    threshold: int | None = -1,
    force: bool = False,
    resume: bool = False,
    rpm: float = 200,
    partitions: int = 1,
    policy=None,
    clock=None,
    sleep=None,
    lineage: Sequence[str] = (),
) -> RunResult:
    """Backfill ``spec`` from a remote API: one request per planned window, then one per day
    of every multi-day window whose response reached ``threshold`` (the first response is
    discarded, since it may be truncated), then landing as for a table source.

    Each fetch pass is written once and read back, so a lazy plan never calls the API twice.
    Requests that fail after all retries are recorded as ``failed`` and land nothing; once the
    rest is stored, ``RequestsFailed`` is raised with the result. ``resume`` starts at the window of the
    first missing day, so at the first failure. ``lineage`` names feed columns of the responses that tell
    which of two rows is newer; without them the later row of a response is. ``client_factory`` returns a callable taking a request dict with ``dataset``,
    ``window_start`` and ``window_end``.
    """
    import time as _time

    from windfill.sources.remote import RequestsFailed, RetryPolicy, fetch_requests

    grain = grain or spec.grain
    threshold = spec.threshold if threshold == -1 else threshold
    manifest = store.manifest()
    response = T.StructType([*spec.columns.fields, *[T.StructField(n, t) for n, t in FEED_LINEAGE if n in lineage]])
    opts = dict(rpm=rpm, partitions=partitions, policy=policy or RetryPolicy(),
                clock=clock or _time.monotonic, sleep=sleep or _time.sleep)
    null_date = F.lit(None).cast("date")
    if start > end:
        grid = spark.createDataFrame([], "window_start date, window_end date")
    else:
        grid = grid_for(spark, start, end, grain)
    if resume:
        grid = grid.where(F.col("window_end") >= F.lit(first_missing_day(manifest, spec.name, start, end)))
    live = live_entries(manifest, spec.name).select("window_start", "window_end", F.col("status").alias("_live"))
    g = grid.join(live, ["window_start", "window_end"], "left")
    if force:
        probe, skipped, presplit = g, None, None
    else:
        probe = g.where(F.col("_live").isNull())
        skipped = g.where(F.col("_live") == "landed").select("window_start", "window_end")
        presplit = g.where(F.col("_live") == "split").select("window_start", "window_end")

    def fetch_pass(windows: DataFrame, name: str) -> DataFrame:
        reqs = windows.select(F.lit(spec.name).alias("dataset"), "window_start", "window_end")
        return stage(fetch_requests(reqs, client_factory, response, **opts), f"{work}/{name}")

    first = fetch_pass(probe.select("window_start", "window_end", "_live"), "pass1")
    status1 = first.where(F.col("kind") == "status").join(
        probe.select("window_start", "window_end", "_live"), ["window_start", "window_end"]
    )
    hot = (F.col("window_start") < F.col("window_end")) & (F.col("raw_rows") >= threshold) if threshold is not None else F.lit(False)
    status1 = status1.withColumn(
        "status", F.when(F.col("error").isNotNull(), "failed").when(hot, "split").otherwise("landed")
    )
    parents = status1.where(F.col("status") == "split").select("window_start", "window_end")
    if presplit is not None:
        parents = parents.unionByName(presplit)
    days = _days(parents).select(F.col("day").alias("window_start"), F.col("day").alias("window_end"),
                                 F.col("window_start").alias("parent_start"))
    days = days.join(live, ["window_start", "window_end"], "left")
    day_skip = F.lit(False) if force else (F.col("_live") == "landed")
    skipped_days = days.where(day_skip)
    todo_days = days.where(~day_skip | F.col("_live").isNull()) if not force else days
    second = fetch_pass(todo_days.select("window_start", "window_end"), "pass2")
    status2 = second.where(F.col("kind") == "status").join(
        todo_days.select("window_start", "window_end", "parent_start", "_live"), ["window_start", "window_end"]
    ).withColumn("status", F.when(F.col("error").isNotNull(), "failed").otherwise("landed"))

    def plan_rows(df: DataFrame, parent) -> DataFrame:
        return df.select(
            "window_start", "window_end", "status",
            F.when(F.col("status") != "failed", F.col("raw_rows")).alias("raw_rows"),
            parent.alias("parent_start"), F.col("_live").isNotNull().alias("replaced"),
        )

    parts = [plan_rows(status1, null_date), plan_rows(status2, F.col("parent_start"))]
    none_long = F.lit(None).cast("long")
    parts.append(skipped_days.select("window_start", "window_end", F.lit("skipped").alias("status"),
                                     none_long.alias("raw_rows"), "parent_start", F.lit(False).alias("replaced")))
    if skipped is not None:
        parts.append(skipped.select("window_start", "window_end", F.lit("skipped").alias("status"),
                                    none_long.alias("raw_rows"), null_date.alias("parent_start"),
                                    F.lit(False).alias("replaced")))
    plan = parts[0]
    for p in parts[1:]:
        plan = plan.unionByName(p)
    plan = stage(plan, f"{work}/plan")
    landed = plan.where(F.col("status") == "landed").select("window_start", "window_end")
    rows = first.unionByName(second).where(F.col("kind") == "row").join(landed, ["window_start", "window_end"], "left_semi")
    cols = response.fieldNames()
    kept = keep_last(rows, ["window_start", "window_end", *spec.keys], [*lineage, "resp_row"]).select(
        "window_start", "window_end", "resp_row", *cols
    )
    store.append_raw(spec.name, kept, run_id)
    written = spark.read.schema(own_raw_schema(spec.name)).parquet(store.path("raw", spec.name)).where(
        F.col("run_id") == run_id
    )
    stored = written.groupBy("window_start", "window_end").agg(F.count("*").alias("_stored"))
    commit = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
    seq = Window.orderBy(F.col("window_start"), F.col("window_end").desc())
    entries = plan.join(stored, ["window_start", "window_end"], "left").select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(spec.name).alias("dataset"),
        "window_start", "window_end", "status", "raw_rows",
        F.when(F.col("status") == "landed", F.coalesce(F.col("_stored"), F.lit(0))).cast("long").alias("rows"),
        F.timestamp_micros(F.lit(commit) + F.row_number().over(seq)).alias("finished_at"),
        "parent_start", "replaced",
    )
    staged = stage(entries, f"{work}/entries")
    store.append_manifest(staged)
    limit = threshold if threshold is not None else 2**62
    report = staged.select(
        "window_start", "window_end", "status", "raw_rows", "rows",
        ((F.col("status") == "landed") & F.coalesce(F.col("raw_rows") >= F.lit(limit), F.lit(False))).alias("truncated"),
        "replaced",
    )
    result = RunResult(run_id, report, summarize(spec.name, report))
    failed = staged.where(F.col("status") == "failed").count()
    if failed:
        raise RequestsFailed(failed, result)
    return result


def land_requests(store: Store, requests: DataFrame, client_factory, spec: DatasetSpec, *, work: str, run_id: int, policy=None, **options) -> DataFrame:
    """Fetch any table of requests (``request_id``, ``window_start``, ``window_end``; other columns go to the
    client) and store what was answered: each window once, also if several requests ask for it, with the
    last row per key by the feed's order. ``options`` are those of ``fetch_requests``.

    One row per request: ``status`` (landed or failed), ``calls``, ``wait_seconds`` between them,
    ``raw_rows`` and ``rows`` (null for failures). If requests failed, ``RequestsFailed`` is raised with
    this table after everything else is stored.
    """
    from windfill.sources.remote import RequestsFailed, RetryPolicy, fetch_requests

    policy, window = policy or RetryPolicy(), ["window_start", "window_end"]
    response = T.StructType([*spec.columns.fields, *[T.StructField(n, t) for n, t in FEED_LINEAGE]])
    fetched = stage(fetch_requests(requests, client_factory, response, policy=policy, **options), f"{work}/fetched")
    rows = keep_last(fetched.where("kind = 'row'"), ["request_id", *window, *spec.keys], FEED_ORDER)
    kept = rows.groupBy("request_id").agg(F.count("*").alias("kept"))
    waits = F.array(*[F.lit(policy.waited(calls)) for calls in range(1, policy.attempts + 1)])
    done = F.col("error").isNull()
    report = fetched.where("kind = 'status'").join(kept, "request_id", "left").select(
        "request_id", *window, F.when(done, "landed").otherwise("failed").alias("status"), F.col("attempts").cast("long").alias("calls"),
        F.element_at(waits, F.col("attempts")).alias("wait_seconds"), "raw_rows", F.when(done, F.coalesce("kept", F.lit(0))).cast("long").alias("rows"),
    )
    report = stage(report, f"{work}/report")
    store.append_raw(spec.name, keep_last(rows, [*window, *spec.keys], [*FEED_ORDER, "request_id"]).select(*window, "resp_row", *response.fieldNames()), run_id)
    entries = report.groupBy(*window).agg(F.max("status").alias("status"), F.max("raw_rows").alias("raw_rows"), F.max("rows").alias("rows"))
    store.append_manifest(entries.select(
        F.lit(run_id).alias("run_id"), F.lit(spec.name).alias("dataset"), *window, "status", "raw_rows", "rows", F.current_timestamp().alias("finished_at"),
    ))
    failed = report.where("status = 'failed'").count()
    if failed:
        raise RequestsFailed(failed, report)
    return report
