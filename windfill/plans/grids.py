"""Window grids as column expressions over a table of ranges.

Each function takes any DataFrame with a start and an end DATE column and adds one row per
window, so one job plans many ranges at once (per dataset, run or security). Windows include
both ends. An inverted range gives no windows. Grids never need a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.functions.dates import add_years

GRAINS = ("day", "week", "month")


def _explode_steps(start: Column, end: Column, first: Column, step: str) -> Column:
    return F.explode(F.when(start <= end, F.sequence(first, end, F.expr(f"INTERVAL {step}"))))


def day_windows(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """One window per calendar day of each range."""
    s, e = F.col(start), F.col(end)
    out = ranges.select("*", _explode_steps(s, e, s, "1 DAY").alias("window_start"))
    return out.withColumn("window_end", F.col("window_start"))


def week_windows(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Seven-day windows anchored at each range's start (not at Monday); the last is clipped."""
    s, e = F.col(start), F.col(end)
    out = ranges.select("*", _explode_steps(s, e, s, "7 DAYS").alias("window_start"))
    return out.withColumn("window_end", F.least(F.date_add("window_start", 6), e))


def month_windows(ranges: DataFrame, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """Calendar-month windows; the first and last month are clipped to the range."""
    s, e = F.col(start), F.col(end)
    out = ranges.select("*", _explode_steps(s, e, F.trunc(s, "MM"), "1 MONTH").alias("_month"))
    out = out.withColumn("window_start", F.greatest(F.col("_month"), s))
    return out.withColumn("window_end", F.least(F.last_day("_month"), e)).drop("_month")


def windows(ranges: DataFrame, grain: str, start: str = "range_start", end: str = "range_end") -> DataFrame:
    """The grid of ``grain`` ('day', 'week' or 'month') over every range."""
    if grain == "day":
        return day_windows(ranges, start, end)
    if grain == "week":
        return week_windows(ranges, start, end)
    if grain == "month":
        return month_windows(ranges, start, end)
    raise ValueError(f"unsupported window grain {grain!r}; expected one of {', '.join(GRAINS)}")


def window_of(day: Column, grain: str, start: Column, end: Column) -> tuple[Column, Column]:
    """Bounds of the grid window that holds ``day`` on the regular grid of [start, end].

    This is date arithmetic, not a join, so tagging rows with their window costs nothing.
    The caller keeps only days inside the range.
    """
    if grain == "day":
        return day, day
    if grain == "week":
        ws = F.date_add(start, (F.floor(F.datediff(day, start) / 7) * 7).cast("int"))
        return ws, F.least(F.date_add(ws, 6), end)
    if grain == "month":
        return F.greatest(F.trunc(day, "MM"), start), F.least(F.last_day(day), end)
    raise ValueError(f"unsupported window grain {grain!r}; expected one of {', '.join(GRAINS)}")


def single_range(spark: SparkSession, start: dt.date, end: dt.date, **extra) -> DataFrame:
    """A one-row table of ranges, for planning a single request."""
    cols = [F.lit(start).alias("range_start"), F.lit(end).alias("range_end")]
    cols += [F.lit(v).alias(k) for k, v in extra.items()]
    return spark.range(1).select(*cols)


def resolve_ranges(
    requests: DataFrame,
    as_of: str = "as_of",
    years: str = "years",
    start: str | None = None,
) -> DataFrame:
    """Default backfill ranges: ``range_end`` is the run date ``as_of``; ``range_start`` is the
    explicit start when given, else the same month and day ``years`` earlier (Feb 29 falls to
    Feb 28). Zero years gives one day. A start after the end raises."""
    end = F.col(as_of)
    default_start = add_years(end, -F.col(years))
    s = F.coalesce(F.col(start), default_start) if start else default_start
    checked = F.when(s > end, F.raise_error(F.lit("range start is after its end"))).otherwise(s)
    return requests.withColumn("range_start", checked.cast("date")).withColumn("range_end", end)
