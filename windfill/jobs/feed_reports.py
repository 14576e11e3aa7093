"""Named reports over the source feeds and the raw zone of a folder of tables.

Each function takes a SparkSession and the folder holding the source tables, reads them with
their declared schemas, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.datasets import (
    DEFAULT_EXCHANGES,
    SHARE_FLOAT,
    SHARE_FLOAT_THRESHOLD,
    STK_MANAGERS,
    UNLOCK_FEED,
)
from windfill.functions.dates import date_text_reason, format_date, parse_date, repair_legacy_date
from windfill.jobs.defaults import RANGE_END, RANGE_START
from windfill.operators.consolidate import key_conflicts as conflicts_of
from windfill.operators.dedup import distinct_rows as distinct_of
from windfill.operators.dedup import keep_last, project_fields as project
from windfill.operators.dedup import union_by_name as union_of
from windfill.operators.filters import filter_date_range as date_range_of
from windfill.operators.filters import filter_exchanges as exchanges_of
from windfill.operators.filters import filter_list_status as status_of
from windfill.operators.manifest import live_entries
from windfill.operators.windowing import adaptive_split as split_of
from windfill.operators.windowing import assign_windows as assign_of
from windfill.operators.windowing import day_counts, grid_for
from windfill.operators.windowing import window_counts as counts_of
from windfill.session import new_dir, new_run_id
from windfill.sources.store import Store, given_zone
from windfill.sources.tables import read_table

FEED_ORDER = ["published_at", "pub_seq"]
UNLOCK_COLUMNS = [f.name for f in UNLOCK_FEED.fields]

# Date columns checked in each feed.
DATE_CHECKS = {
    "unlock_feed": ["ann_date", "float_date"],
    "appointment_feed": ["ann_date", "begin_date", "end_date"],
}


def bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (source, pub_seq, column) whose date text is present but malformed."""
    out = None
    for table, cols in DATE_CHECKS.items():
        df = read_table(spark, folder, table).select("pub_seq", *cols)
        long = df.unpivot(["pub_seq"], cols, "column_name", "value")
        part = long.select(
            F.lit(table).alias("source"), "pub_seq", "column_name", "value", date_text_reason("value").alias("reason")
        ).where(F.col("value").isNotNull() & F.col("reason").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every malformed date value of the feeds with its reason (``empty``,
    ``legacy_float`` or ``other``), so that no row drops out of windowing unseen."""
    store = Store(spark, new_dir(spark, "quarantine"))
    bad = bad_dates(spark, folder)
    store.quarantine("bad_dates", bad, new_run_id())
    return store.quarantined("bad_dates", bad.schema).select("source", "pub_seq", "column_name", "value", "reason")


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last whole unlock row per five-part key in publication order."""
    feed = read_table(spark, folder, "unlock_feed")
    return keep_last(feed, SHARE_FLOAT.keys, FEED_ORDER).select(*UNLOCK_COLUMNS)


def dedup_keep_last_managers(spark: SparkSession, folder: str) -> DataFrame:
    """The last whole appointment row per six-column key in publication order; filling in an
    end date makes a new key."""
    feed = read_table(spark, folder, "appointment_feed")
    return keep_last(feed, STK_MANAGERS.keys, FEED_ORDER).select(*feed.columns)


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row distinct over the unlock raw zone."""
    return distinct_of(read_table(spark, folder, "landed_unlocks"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The unlock raw zone and the unlock feed in one table, aligned by column name."""
    return union_of(read_table(spark, folder, "landed_unlocks"), read_table(spark, folder, "unlock_feed"))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed date text to DATE and back, strictly."""
    feed = read_table(spark, folder, "unlock_feed")
    ann, flt = parse_date("ann_date"), parse_date("float_date")
    return feed.select(
        "pub_seq", ann.alias("ann_day"), flt.alias("float_day"), format_date(ann).alias("ann_text"),
        format_date(flt).alias("float_text"),
    )


def repair_legacy_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone date text with the ``.0`` of old CSV float inference removed."""
    raw = read_table(spark, folder, "landed_unlocks")
    return raw.select(
        "run_id", "window_start", "window_end", "resp_row",
        repair_legacy_date("ann_date").alias("ann_date"), repair_legacy_date("float_date").alias("float_date"),
    )


def filter_list_status(spark: SparkSession, folder: str, status: str = "L") -> DataFrame:
    """Securities of one listing status; an empty status keeps all."""
    return status_of(read_table(spark, folder, "security_list"), status)


def filter_exchanges(spark: SparkSession, folder: str, exchanges=("SZSE", "SSE")) -> DataFrame:
    """Company profile rows of the listed exchanges with each exchange's 1-based precedence."""
    df = read_table(spark, folder, "company_profiles")
    return exchanges_of(df, exchanges).select("ts_code", "exchange", "resp_row", "precedence")


def filter_date_range(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2021, 3, 1), end: dt.date = dt.date(2021, 3, 31)
) -> DataFrame:
    """Unlock feed rows whose unlock date lies in [start, end]."""
    return date_range_of(read_table(spark, folder, "unlock_feed"), "float_date", start, end)


def project_fields(spark: SparkSession, folder: str, fields: str = "ts_code,float_date,share_type,float_share") -> DataFrame:
    """A field list replacing the defaults, then the last row per remaining key column."""
    feed = read_table(spark, folder, "unlock_feed")
    return project(feed, fields, SHARE_FLOAT.column_names, SHARE_FLOAT.keys, FEED_ORDER)


def window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each weekly window's unlock rows before and after keep-last, empty windows included."""
    feed = read_table(spark, folder, "unlock_feed")
    grid = grid_for(spark, RANGE_START, RANGE_END, "week")
    return counts_of(feed, "float_date", list(SHARE_FLOAT.keys), grid, "week", RANGE_START, RANGE_END)


def adaptive_split(spark: SparkSession, folder: str, threshold: int = SHARE_FLOAT_THRESHOLD) -> DataFrame:
    """Weekly unlock windows with every full multi-day week replaced by its days."""
    feed = read_table(spark, folder, "unlock_feed")
    grid = grid_for(spark, RANGE_START, RANGE_END, "week")
    return split_of(grid, day_counts(feed, "float_date", RANGE_START, RANGE_END), threshold)


def assign_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each unlock feed row tagged with every live stored window containing its unlock date."""
    feed = read_table(spark, folder, "unlock_feed")
    wins = live_entries(read_table(spark, folder, "fetch_log"), SHARE_FLOAT.name).select("window_start", "window_end")
    return assign_of(feed, "float_date", wins, ["pub_seq"])


def exchange_conflicts(spark: SparkSession, folder: str, exchanges=DEFAULT_EXCHANGES) -> DataFrame:
    """Codes reported by more than one exchange, with the exchange whose row the profile job
    keeps (the latest in ``exchanges``)."""
    df = read_table(spark, folder, "company_profiles").where(F.col("exchange").isin(list(exchanges)))
    order = F.array(*[F.lit(e) for e in exchanges])
    g = df.groupBy("ts_code").agg(F.collect_set("exchange").alias("_set"), F.count("*").alias("n_rows"))
    ordered = F.filter(order, lambda e: F.array_contains(F.col("_set"), e))
    out = g.where(F.size("_set") >= 2).select("ts_code", ordered.alias("exchanges"), "n_rows")
    return out.withColumn("winner", F.element_at("exchanges", -1))


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Unlock keys whose live stored copies disagree on amounts across windows."""
    raw = read_table(spark, folder, "landed_unlocks")
    manifest = read_table(spark, folder, "fetch_log")
    out = conflicts_of(raw, manifest, SHARE_FLOAT.name, list(SHARE_FLOAT.keys), ["float_share", "float_ratio"])
    return out.select("ts_code", "float_date", "holder_name", "share_type", "ann_date", "n_windows", "n_payloads")


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The whole unlock raw zone: every stored window of every run, copies included."""
    store = given_zone(spark, new_dir(spark, "scan"), folder)
    raw = store.raw(SHARE_FLOAT.name)
    cols = [f.name for f in read_table(spark, folder, "landed_unlocks").schema.fields]
    return raw.select(*cols)
