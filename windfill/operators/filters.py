"""Filters that the vendor API applies as request parameters, applied here to tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfill.functions.dates import parse_date, text_range_prefilter



def filter_list_status(df: DataFrame, status: str | None) -> DataFrame:
    """Rows whose ``list_status`` equals ``status`` exactly; an empty status keeps every row."""
    if not status:
        return df
    return df.where(F.col("list_status") == status)


def filter_exchanges(df: DataFrame, exchanges: Sequence[str], precedence: str | None = "precedence") -> DataFrame:
    """Rows from the listed exchanges; ``precedence`` is the 1-based position of the row's
    exchange in the caller's order, and a later position wins in dedup. An empty list keeps
    nothing."""
    exchanges = list(exchanges)
    if not exchanges:
        out = df.where(F.lit(False))
    else:
        out = df.where(F.col("exchange").isin(exchanges))
    if precedence:
        arr = F.array(*[F.lit(e) for e in exchanges]) if exchanges else F.array().cast("array<string>")
        out = out.withColumn(precedence, F.array_position(arr, F.col("exchange")).cast("int"))
    return out


def filter_date_range(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose date text in ``column`` is a valid date in [start, end], both inclusive.

    A string range on the raw text goes first so that the Parquet scan can skip row groups;
    the strict parse then decides. An inverted range keeps nothing.
    """
    if start > end:
        return df.where(F.lit(False))
    day = parse_date(column)
    return df.where(text_range_prefilter(column, start, end)).where(day.between(F.lit(start), F.lit(end)))
