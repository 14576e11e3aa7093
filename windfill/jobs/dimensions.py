"""Dimension jobs: the security list and company profiles, fetched whole, deduplicated, saved
as a dated snapshot and as the current table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.datasets import DEFAULT_EXCHANGES, STOCK_BASIC, STOCK_COMPANY, SUMMARY
from windfill.functions.dates import today_in
from windfill.operators.dedup import keep_last, parse_fields, project_fields
from windfill.operators.filters import filter_exchanges, filter_list_status
from windfill.sources.store import Store


def _summary(spark: SparkSession, dataset: str, windows: int, rows: int) -> DataFrame:
    return spark.createDataFrame([(dataset, windows, rows, 2)], SUMMARY)


def security_snapshot(df: DataFrame, list_status: str | None = "", fields: str | Sequence[str] | None = None) -> DataFrame:
    """The security list as one response: optional status filter, field list, and the last
    row per code in response order (greatest ``resp_row``)."""
    return project_fields(
        filter_list_status(df, list_status), fields, STOCK_BASIC.column_names, STOCK_BASIC.keys, ["resp_row"]
    )


def ingest_stock_basic(
    spark: SparkSession,
    store: Store,
    security_list: DataFrame,
    *,
    list_status: str | None = "",
    fields: str | Sequence[str] | None = None,
    as_of: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Snapshot the security list for ``as_of`` (replacing a same-day copy) and replace the
    current table, also when empty. Returns (current rows, summary)."""
    as_of = as_of or today_in()
    rows = security_snapshot(security_list, list_status, fields)
    store.write_snapshot(STOCK_BASIC.name, rows, as_of)
    snap = store.snapshots(STOCK_BASIC.name, rows.schema).where(F.col("snapshot_date") == F.lit(as_of)).drop("snapshot_date")
    n = store.replace_curated(STOCK_BASIC.name, snap)
    return store.curated(STOCK_BASIC.name, rows.schema), _summary(spark, STOCK_BASIC.name, 1, n)


def company_profiles(
    df: DataFrame, exchanges: Sequence[str] = DEFAULT_EXCHANGES, fields: str | Sequence[str] | None = None
) -> DataFrame:
    """One row per code across the per-exchange responses: the exchange latest in
    ``exchanges`` wins, and within one exchange the greatest ``resp_row``."""
    cols = parse_fields(fields, STOCK_COMPANY.column_names)
    ranked = filter_exchanges(df, exchanges, "_precedence")
    if "ts_code" not in cols:
        return ranked.select(*cols).dropDuplicates()
    return keep_last(ranked, STOCK_COMPANY.keys, ["_precedence", "resp_row"]).select(*cols)


def ingest_stock_company(
    spark: SparkSession,
    store: Store,
    profiles: DataFrame,
    *,
    exchanges: Sequence[str] = DEFAULT_EXCHANGES,
    fields: str | Sequence[str] | None = None,
    as_of: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Collect profiles per exchange, snapshot them for ``as_of`` and replace the current
    table, also when empty. Each exchange asked counts as a window, even without rows."""
    as_of = as_of or today_in()
    rows = company_profiles(profiles, exchanges, fields)
    store.write_snapshot(STOCK_COMPANY.name, rows, as_of)
    snap = store.snapshots(STOCK_COMPANY.name, rows.schema).where(F.col("snapshot_date") == F.lit(as_of)).drop("snapshot_date")
    n = store.replace_curated(STOCK_COMPANY.name, snap)
    return store.curated(STOCK_COMPANY.name, rows.schema), _summary(spark, STOCK_COMPANY.name, len(list(exchanges)), n)
