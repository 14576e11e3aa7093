"""Tagging rows with windows, per-window counts and adaptive splitting of full windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfill.functions.dates import parse_date, text_range_prefilter
from windfill.plans.grids import window_of, windows


def dated_rows(df: DataFrame, date_column: str, start: dt.date, end: dt.date, out: str = "_day") -> DataFrame:
    """Rows whose date text is a valid date in [start, end], with that DATE as ``out``."""
    if start > end:
        return df.where(F.lit(False)).withColumn(out, F.lit(None).cast("date"))
    pre = df.where(text_range_prefilter(date_column, start, end))
    day = parse_date(date_column)
    return pre.withColumn(out, day).where(F.col(out).between(F.lit(start), F.lit(end)))


def day_counts(df: DataFrame, date_column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per valid day in [start, end], before any dedup: at most one row per day of the
    range, whatever the data volume, so it is safe to broadcast."""
    return dated_rows(df, date_column, start, end, "day").groupBy("day").agg(F.count("*").alias("n"))


def window_raw_rows(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum the per-day counts into each window of ``grid``; empty windows get zero."""
    days = grid.select("window_start", "window_end", F.explode(F.sequence("window_start", "window_end")).alias("day"))
    j = days.join(F.broadcast(counts), "day", "left")
    return j.groupBy("window_start", "window_end").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("raw_rows"))


def adaptive_split(grid: DataFrame, counts: DataFrame, threshold: int) -> DataFrame:
    """Replace each multi-day window whose raw count reaches ``threshold`` by all of its days,
    empty days included, each with ``parent_start``; days never split further. Other windows
    stay with a null ``parent_start``. The result covers the grid with no gap or overlap."""
    sized = window_raw_rows(grid, counts)
    hot = (F.col("window_start") < F.col("window_end")) & (F.col("raw_rows") >= threshold)
    keep = sized.where(~hot).select("window_start", "window_end", "raw_rows", F.lit(None).cast("date").alias("parent_start"))
    parents = sized.where(hot).select(
        F.col("window_start").alias("parent_start"),
        F.explode(F.sequence("window_start", "window_end")).alias("day"),
    )
    days = parents.join(F.broadcast(counts), "day", "left").select(
        F.col("day").alias("window_start"),
        F.col("day").alias("window_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("raw_rows"),
        "parent_start",
    )
    return keep.unionByName(days)


def window_counts(
    df: DataFrame,
    date_column: str,
    keys: Sequence[str],
    grid: DataFrame,
    grain: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Each grid window's rows before dedup (``raw_rows``) and distinct keys after it
    (``kept_rows``), empty windows included.

    Rows find their window by date arithmetic on the regular grid. Counting goes in two
    aggregations, per (window, key) and then per window, both combined on the map side, so a
    hot key or a hot window never lands whole in one task.
    """
    rows = dated_rows(df, date_column, start, end)
    ws, we = window_of(F.col("_day"), grain, F.lit(start), F.lit(end))
    per_key = rows.select(ws.alias("window_start"), we.alias("window_end"), *keys).groupBy(
        "window_start", "window_end", *keys
    ).agg(F.count("*").alias("_n"))
    per_window = per_key.groupBy("window_start", "window_end").agg(
        F.sum("_n").cast("long").alias("raw_rows"), F.count("*").alias("kept_rows")
    )
    out = grid.select("window_start", "window_end").join(per_window, ["window_start", "window_end"], "left")
    return out.select(
        "window_start", "window_end",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
    )


def assign_windows(df: DataFrame, date_column: str, wins: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Tag each row with every window of ``wins`` that contains its valid date, for irregular
    and overlapping windows: a row inside two windows appears twice, a row in none not at all.

    Windows are exploded into their days (a table sized by the windows, not by the rows) and
    joined on the day, an equi-join the planner can broadcast, so rows are not shuffled.
    """
    from windfill.operators.joins import broadcast_if_small

    days = wins.select("window_start", "window_end", F.explode(F.sequence("window_start", "window_end")).alias("_day"))
    rows = df.select(*keep, parse_date(date_column).alias("_day")).where(F.col("_day").isNotNull())
    return rows.join(broadcast_if_small(days), "_day", "inner").select(*keep, "window_start", "window_end")


def grid_for(spark, start: dt.date, end: dt.date, grain: str) -> DataFrame:
    """The grid of one range, as a small table of (window_start, window_end)."""
    from windfill.plans.grids import single_range

    return windows(single_range(spark, start, end), grain).select("window_start", "window_end")
