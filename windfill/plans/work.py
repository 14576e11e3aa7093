"""Planning the work of a run: resume ranges, pending windows, default-run plans and call
budgets. All of it is small tables derived from ranges and the manifest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.operators.manifest import checkpoints, entries
from windfill.operators.windowing import window_raw_rows
from windfill.plans.grids import windows


def resume_ranges(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Move each request's ``range_start`` to the day after its dataset's checkpoint, when
    later (``new_start``); requests already done (new start after the end) drop out."""
    cp = checkpoints(manifest)
    j = requests.join(cp, "dataset", "left")
    new_start = F.when(
        F.col("last_end_date").isNull(), F.col("range_start")
    ).otherwise(F.greatest(F.col("range_start"), F.date_add("last_end_date", 1)))
    return j.withColumn("new_start", new_start).where(F.col("new_start") <= F.col("range_end")).drop("last_end_date")


def stored_bounds(manifest: DataFrame) -> DataFrame:
    """Bounds each dataset has stored (a landed or split entry)."""
    return entries(manifest).where(F.col("status").isin("landed", "split")).select(
        "dataset", "window_start", "window_end"
    ).distinct()


def pending_windows(plan: DataFrame, manifest: DataFrame, force: bool = False) -> DataFrame:
    """Planned windows not yet stored with exactly the same bounds; with ``force`` nothing is
    dropped. A window that merely overlaps stored ones is still pending."""
    if force:
        return plan
    return plan.join(stored_bounds(manifest), ["dataset", "window_start", "window_end"], "left_anti")


def grids_by_dataset(ranges: DataFrame, grains: Mapping[str, str], start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Each range's grid in its dataset's grain."""
    out = None
    for dataset, grain in grains.items():
        g = windows(ranges.where(F.col("dataset") == dataset), grain, start, end)
        out = g if out is None else out.unionByName(g)
    return out


def default_run_plan(
    spark: SparkSession, manifest: DataFrame, grains: Mapping[str, str], as_of: dt.date, years: int
) -> DataFrame:
    """The windows a resumed default run requests per dataset: the range ends at ``as_of``
    and starts ``years`` earlier; resume moves the start past the checkpoint; the grid is
    built from the moved start; stored windows drop out."""
    from windfill.plans.grids import resolve_ranges

    req = spark.createDataFrame([(d,) for d in grains], "dataset string").select(
        "dataset", F.lit(as_of).alias("as_of"), F.lit(years).alias("years")
    )
    ranges = resume_ranges(resolve_ranges(req), manifest)
    grid = grids_by_dataset(ranges, grains, "new_start", "range_end")
    return pending_windows(grid.select("dataset", "window_start", "window_end"), manifest)


def call_budget(
    spark: SparkSession,
    counts: DataFrame,
    start: dt.date,
    end: dt.date,
    threshold: int,
    rate_per_minute: float,
    exchanges: int,
) -> DataFrame:
    """API calls of a full backfill per dataset and the least time they take at the rate
    limit: one security list call, one per exchange, one per month of appointments, one per
    unlock week plus one per day of every multi-day week that reaches ``threshold``."""
    from windfill.plans.grids import single_range

    rng = single_range(spark, start, end)
    weeks = windows(rng, "week").select("window_start", "window_end")
    sized = window_raw_rows(weeks, counts)
    hot = (F.col("window_start") < F.col("window_end")) & (F.col("raw_rows") >= threshold)
    unlock = sized.agg(
        (F.count("*") + F.coalesce(F.sum(F.when(hot, F.datediff("window_end", "window_start") + 1)), F.lit(0))).alias("calls")
    ).select(F.lit("share_float").alias("dataset"), "calls")
    months = windows(rng, "month").agg(F.count("*").alias("calls")).select(F.lit("stk_managers").alias("dataset"), "calls")
    dims = spark.createDataFrame([("stock_basic", 1), ("stock_company", exchanges)], "dataset string, calls long")
    out = dims.unionByName(months).unionByName(unlock)
    return out.select("dataset", F.col("calls").cast("long"), (F.col("calls") * 60.0 / float(rate_per_minute)).alias("min_seconds"))
