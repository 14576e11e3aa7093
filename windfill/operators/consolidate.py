"""Consolidation: merge the live windows of a raw zone into one curated table, keeping the last
row per key; plus the audits and the incremental merge built on the same rule."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfill.datasets import RAW_PREFIX, RAW_SCHEMAS, spec
from windfill.operators.dedup import keep_last
from windfill.operators.joins import broadcast_if_small
from windfill.operators.manifest import WRITES, live_landed
from windfill.sources.store import PROVENANCE, Store, conformed, curated_schema, month_part
from windfill.sources.versions import FROM, STILL_HELD, UNTIL, Change, Version

WINDOW_ORDER = ("window_start", "window_end", "resp_row")
LANDED_ORDER = tuple(PROVENANCE[c] for c in WINDOW_ORDER)
ENTRY = ["run_id", "window_start", "window_end"]
FEED_ORDER = ("published_at", "pub_seq")
# Dates whose rows are looked up by value; a search for more of them reads all rows.
MAX_DATES = 10_000


def data_columns(dataset: str) -> list[str]:
    prefix = {n for n, _ in RAW_PREFIX}
    return [f.name for f in RAW_SCHEMAS[dataset].fields if f.name not in prefix]


def live_rows(raw: DataFrame, manifest: DataFrame, dataset: str) -> DataFrame:
    """Raw rows of live landed windows only, each with its entry's ``finished_at``. Rows of
    superseded, split, failed or unrecorded windows drop out here."""
    live = live_landed(manifest, dataset).select(*ENTRY, F.col("finished_at").alias("_finished_at"))
    return raw.join(broadcast_if_small(live), ENTRY, "inner")


def entry_rows(raw: DataFrame, entries: DataFrame) -> DataFrame:
    """Raw rows of some manifest entries. Files of other runs aren't opened."""
    runs = [row[0] for row in entries.select("run_id").distinct().collect()]
    return raw.where(F.col("run_id").isin(runs)).join(broadcast_if_small(entries.select(*ENTRY)), ENTRY, "left_semi")


def consolidate(
    raw: DataFrame,
    manifest: DataFrame,
    dataset: str,
    keys: Sequence[str],
    order: Sequence[str] = WINDOW_ORDER,
    *,
    provenance: bool = False,
) -> DataFrame:
    """One row per key over all live rows: the last in ``order``, whole row, nulls included.

    The default order is window then response position, so a later-starting window wins and,
    at equal start, the longer one. ``order`` may name ``_finished_at`` to let the most recently
    fetched copy win. The whole raw zone counts, whatever range a run had. With no key column
    present rows pass unchanged. ``provenance`` keeps the winning row's run, window and
    position, which an incremental merge needs.
    """
    rows = live_rows(raw, manifest, dataset)
    kept = keep_last(rows, keys, order, fallback="none")
    return with_provenance(kept) if provenance else kept.select(*data_columns(dataset))


def with_provenance(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c).alias(PROVENANCE.get(c, c)) for c in rows.columns if c != "_finished_at"])


def key_conflicts(
    raw: DataFrame, manifest: DataFrame, dataset: str, keys: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """Keys whose live copies carry more than one distinct payload (null equal to null), with
    the number of live windows holding each key and of distinct payloads."""
    rows = live_rows(raw, manifest, dataset)
    g = rows.groupBy(*keys).agg(
        F.count_distinct(F.struct("window_start", "window_end")).alias("n_windows"),
        F.count_distinct(F.struct(*payload)).alias("n_payloads"),
    )
    return g.where(F.col("n_payloads") > 1)


def publish_consolidated(store: Store, dataset: str) -> Version | None:
    """Publish the consolidation of all live windows as the current table; an empty result leaves the
    previous table in place. Rows that a stream merged into the table stay, unless the raw zone has a
    row of their key that was published later."""
    s = spec(dataset)
    rows = consolidate(store.raw(dataset), store.manifest(), dataset, s.keys, provenance=True)

    def change(version: Version | None) -> Change:
        if version is None or not version.batches:
            return rows, None
        streamed = store.table(dataset).read(version, curated_schema(dataset)).where("_run_id IS NULL")
        return keep_last(conformed(rows, streamed.schema).unionByName(streamed), s.keys, FEED_ORDER), None

    return store.update_curated(dataset, change, skip_empty=True)


def upsert(store: Store, dataset: str, since: dt.datetime, manifest: DataFrame | None = None, **options) -> Version | None:
    """Merge the windows committed at or after ``since`` into the current table, which holds the windows
    committed before. The result equals a full consolidation; merging twice changes nothing.

    Only the runs with new entries are read, and only months with new or lost rows are rewritten. A row
    is lost when a newer entry superseded or split its window; its key refills from the live rows with
    the same date text, which the scan finds by value, and leaves if there are none. ``manifest``
    defaults to the store's; ``options`` are those of ``VersionedTable.update``.
    """
    s, raw, table = spec(dataset), store.raw(dataset), store.table(dataset)
    manifest = store.manifest() if manifest is None else manifest
    live = live_landed(manifest, dataset)
    recent = F.col("finished_at") >= F.lit(since)
    fresh = live.where(recent)
    writes = manifest.where((F.col("dataset") == dataset) & F.col("status").isin(*WRITES)).select(*ENTRY, "finished_at")
    replaced = writes.join(writes.where(recent).select(*ENTRY[1:]).distinct(), ENTRY[1:], "left_semi").join(live, ENTRY, "left_anti")
    gone = broadcast_if_small(replaced.select(*[F.col(c).alias(PROVENANCE[c]) for c in ENTRY]).distinct())
    columns = curated_schema(dataset)
    month = month_part(s.date_column)

    def change(version: Version | None) -> Change:
        new = conformed(with_provenance(entry_rows(raw, fresh)), columns)
        current = store.spark.createDataFrame([], columns) if version is None else table.read(version, columns)
        lost = current.join(gone, [PROVENANCE[c] for c in ENTRY], "left_semi").select(*s.keys)
        dates = [row[0] for row in lost.select(s.date_column).distinct().limit(MAX_DATES + 1).collect()]
        if dates:
            date = F.col(s.date_column)
            found = raw.where(date.isin([d for d in dates if d is not None]) | date.isNull()) if len(dates) <= MAX_DATES else raw
            found = conformed(with_provenance(found.join(broadcast_if_small(live.select(*ENTRY)), ENTRY, "left_semi")), columns)
            keys = lost.select(*[F.col(k).alias(f"_{k}") for k in s.keys]).distinct()
            new = new.unionByName(found.join(keys, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in s.keys], "left_semi"))
        touched = new.select(month).union(lost.select(month)).distinct()
        months = {row[0] for row in touched.collect()}  # at most one row per calendar month
        if version is None:
            return keep_last(new, s.keys, LANDED_ORDER), None
        held = table.read(version, columns, months).join(gone, [PROVENANCE[c] for c in ENTRY], "left_anti")
        landed = keep_last(held.where("_run_id IS NOT NULL").unionByName(new), s.keys, LANDED_ORDER)
        if version.batches:
            landed = keep_last(landed.unionByName(held.where("_run_id IS NULL")), s.keys, FEED_ORDER)
        return landed, months

    return store.update_curated(dataset, change, **options)


def live_steps(manifest: DataFrame, dataset: str) -> DataFrame:
    """Landed entries with the runs after which they are live: ``FROM`` the first, ``UNTIL`` the first later one
    at whose end a newer entry has their window. Runs count from 0 by the time of their last entry."""
    writes = manifest.where((F.col("dataset") == dataset) & F.col("status").isin(*WRITES) & F.col("finished_at").isNotNull())
    last = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("finished_at").desc())) == 1
    writes = writes.withColumn("_at", F.unix_micros("finished_at")).withColumn("_ends", last.cast("int"))
    # One task sorts the dataset's manifest entries, which grow with runs and windows only.
    earlier = Window.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    writes = writes.withColumn(FROM, F.coalesce(F.sum("_ends").over(earlier), F.lit(0)).cast("int"))
    newer = Window.partitionBy(*ENTRY[1:]).orderBy("finished_at", "run_id", "status")
    writes = writes.withColumn(UNTIL, F.coalesce(F.lead(FROM).over(newer), F.lit(STILL_HELD)))
    return writes.where((F.col("status") == "landed") & (F.col(FROM) < F.col(UNTIL))).select(*ENTRY, FROM, UNTIL)


def consolidate_steps(raw: DataFrame, manifest: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """What ``consolidate`` gives after each run of the manifest, with every row once for each stretch of
    runs, ``FROM`` to before ``UNTIL``, in which it is the last of its key. The work grows with the stored rows,
    not with rows times runs; a key's copies, one per entry that holds it, meet in one array."""
    rows = raw.join(broadcast_if_small(live_steps(manifest, dataset)), ENTRY)
    rows = keep_last(rows, [*keys, *ENTRY], ["resp_row"])
    # The first fields decide which of two rows is the last.
    row = F.struct(*WINDOW_ORDER, *[c for c in rows.columns if c not in (*WINDOW_ORDER, *keys, FROM, UNTIL)])
    copies = rows.groupBy(*keys).agg(F.collect_list(F.struct(FROM, UNTIL, row.alias("row"))).alias("copies"))
    steps = F.array_sort(F.array_distinct(F.concat(F.col(f"copies.{FROM}"), F.col(f"copies.{UNTIL}"))))

    def last_at(step: Column) -> Column:
        live = F.filter("copies", lambda copy: (copy[FROM] <= step) & (step < copy[UNTIL]))
        return F.struct(step.alias("step"), F.array_max(F.transform(live, lambda copy: copy["row"])).alias("row"))

    held = copies.select(*keys, F.transform(steps, last_at).alias("held"))
    turns = held.select(*keys, F.filter("held", lambda one, i: (i == 0) | ~one["row"].eqNullSafe(F.get("held", i - 1)["row"])).alias("turns"))
    spans = F.transform("turns", lambda one, i: F.struct(one["step"].alias(FROM), F.get("turns", i + 1)["step"].alias(UNTIL), one["row"].alias("row")))
    return turns.select(*keys, F.explode(spans).alias("span")).where("span.row IS NOT NULL").select(*keys, f"span.{FROM}", f"span.{UNTIL}", "span.row.*")


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str], payload: Sequence[str], group: Column) -> DataFrame:
    """How many keys two versions of a table ``added``, ``changed`` (another ``payload``) and ``removed``
    per ``group``, where any. Nulls equal each other."""
    sides = [rows.select(*keys, F.struct(*payload).alias(side)) for rows, side in ((before, "old"), (after, "new"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"))
    old, new = F.col("old"), F.col("new")
    counts = both.groupBy(group.alias("part")).agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
        F.count_if(new.isNull()).alias("removed"),
    )
    return counts.where("added + changed + removed > 0")
