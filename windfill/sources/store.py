"""The store: an append-only raw zone, a run manifest, versioned curated tables, dated
snapshots and quarantine tables, all plain Parquet tables under one root folder. Curated tables of
events are kept by month.

A store may sit on top of an existing, read-only zone (``base_raw``, ``base_manifest``): its
rows and entries count as history, and new runs append beside them. Nothing is ever deleted:
a newer manifest entry supersedes an older copy of a window, and a new curated version
supersedes the previous one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill import session
from windfill.datasets import FEED_LINEAGE, MANIFEST, RAW_SCHEMAS, spec
from windfill.functions.dates import parse_date
from windfill.sources.versions import Change, Version, VersionedTable

# Where a curated row was landed; null for rows that a stream merged in directly.
PROVENANCE = {"run_id": "_run_id", "window_start": "_window_start", "window_end": "_window_end", "resp_row": "_resp_row"}


def own_raw_schema(dataset: str) -> T.StructType:
    """Raw rows this library lands: the raw-zone columns, the opt-in columns and the feed's publication
    lineage. Runs that stored fewer columns read as null there."""
    base = RAW_SCHEMAS[dataset]
    optional = [f for f in spec(dataset).optional.fields if f.name not in base.fieldNames()]
    return T.StructType(base.fields + optional + [T.StructField(n, t, True) for n, t in FEED_LINEAGE])


def curated_schema(dataset: str) -> T.StructType:
    """Curated rows of an event dataset: data columns, lineage, then provenance."""
    raw = own_raw_schema(dataset)
    data = [f for f in raw.fields if f.name not in PROVENANCE]
    return T.StructType(data + [T.StructField(to, raw[name].dataType, True) for name, to in PROVENANCE.items()])


def conformed(rows: DataFrame, sch: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``sch``; those that it lacks are null."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in sch.fields])


def month_part(date_column: str) -> Column:
    """The part of a curated table that a row belongs to: the month of its date text, ``none`` without a
    valid date. Keys hold the date, so a key never changes its part."""
    return F.coalesce(F.date_format(parse_date(date_column), "yyyy-MM"), F.lit("none"))


class Store:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_raw: Mapping[str, str] | None = None,
        base_manifest: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_raw = dict(base_raw or {})
        self.base_manifest = base_manifest
        self._tables: dict[str, VersionedTable] = {}

    # -- paths -------------------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- raw zone ----------------------------------------------------------------------------
    def raw(self, dataset: str) -> DataFrame:
        """Every stored row of ``dataset``: base zone and own runs, superseded copies included.
        A dataset with no stored windows gives zero rows with the raw-zone columns."""
        sch = own_raw_schema(dataset)
        frames = []
        if dataset in self.base_raw:
            base = self.spark.read.schema(RAW_SCHEMAS[dataset]).parquet(self.base_raw[dataset])
            frames.append(conformed(base, sch))
        own = self.path("raw", dataset)
        if session.exists(self.spark, own):
            frames.append(self.spark.read.schema(sch).parquet(own))
        if not frames:
            return self.spark.createDataFrame([], sch)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append_raw(self, dataset: str, rows: DataFrame, run_id: int) -> None:
        """Append a run's window rows (window bounds, ``resp_row`` and data columns); columns that the run
        didn't fetch aren't stored."""
        sch = own_raw_schema(dataset)
        held = T.StructType([f for f in sch.fields if f.name in rows.columns and f.name != "run_id"])
        conformed(rows, held).write.mode("append").parquet(self.path("raw", dataset, f"run_id={run_id}"))

    def write_raw(self, dataset: str, rows: DataFrame) -> None:
        """Write the whole raw zone of ``dataset``, rows of many runs at once, into an empty store."""
        conformed(rows, own_raw_schema(dataset)).write.partitionBy("run_id").parquet(self.path("raw", dataset))

    # -- manifest ----------------------------------------------------------------------------
    def manifest(self) -> DataFrame:
        frames = []
        if self.base_manifest:
            frames.append(self.spark.read.schema(MANIFEST).parquet(self.base_manifest))
        own = self.path("manifest")
        if session.exists(self.spark, own):
            frames.append(self.spark.read.schema(MANIFEST).parquet(own))
        batches = self.path("manifest_batches")
        if session.exists(self.spark, batches):
            sch = T.StructType(MANIFEST.fields + [T.StructField("feed", T.StringType()), T.StructField("batch_id", T.LongType())])
            frames.append(self.spark.read.schema(sch).parquet(batches).drop("feed", "batch_id"))
        if not frames:
            return self.spark.createDataFrame([], MANIFEST)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append_manifest(self, entries: DataFrame) -> None:
        """Append manifest entries; call only after the rows they describe are written."""
        entries.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST.fields]).write.mode("append").parquet(
            self.path("manifest")
        )

    def put_batch(self, dataset: str, rows: DataFrame, counts: DataFrame, batch_id: int) -> None:
        """Store one stream batch: its rows, one per window and key, under run ``batch_id`` and then a manifest entry for each
        window of ``counts`` (with its ``raw_rows``). Both overwrite what an earlier attempt of the same
        batch wrote, so a replayed batch adds nothing."""
        window, path = ["window_start", "window_end"], self.path("raw", dataset, f"run_id={batch_id}")
        held = conformed(rows, own_raw_schema(dataset)).drop("run_id")
        held.write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(held.schema).parquet(path).groupBy(*window).agg(F.count("*").alias("rows"))
        entries = counts.join(stored, window, "left").select(
            F.lit(batch_id).alias("run_id"), F.lit(dataset).alias("dataset"), *window, F.lit("landed").alias("status"), "raw_rows",
            F.coalesce("rows", F.lit(0)).alias("rows"), F.current_timestamp().alias("finished_at"),
        )
        entries.select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST.fields]).write.mode("overwrite").parquet(
            self.path("manifest_batches", f"feed={dataset}", f"batch_id={batch_id}")
        )

    def batch_runs(self, dataset: str) -> list[int]:
        """The runs that ``put_batch`` stored."""
        names = session.names_in(self.spark, self.path("manifest_batches", f"feed={dataset}"))
        return [int(name.removeprefix("batch_id=")) for name in names if name.startswith("batch_id=")]

    # -- curated tables ----------------------------------------------------------------------
    def table(self, dataset: str) -> VersionedTable:
        if dataset not in self._tables:
            self._tables[dataset] = VersionedTable(self.spark, self.path("curated", dataset))
        return self._tables[dataset]

    def has_batch(self, dataset: str, feed: str, batch_id: int) -> bool:
        """Whether the current table of ``dataset`` already holds this batch of the stream ``feed``."""
        version = self.table(dataset).version()
        return version is not None and version.batches.get(feed, -1) >= batch_id

    def curated_version(self, dataset: str) -> int | None:
        """The published version of ``dataset``'s current table, if any."""
        version = self.table(dataset).version()
        return None if version is None else version.number

    def curated(self, dataset: str, sch: T.StructType | None = None) -> DataFrame | None:
        """The current table of ``dataset``, or None when nothing was published."""
        version = self.table(dataset).version()
        return None if version is None else self.table(dataset).read(version, sch)

    def replace_curated(self, dataset: str, rows: DataFrame, *, skip_empty: bool = False) -> int:
        """Publish ``rows`` as the whole current table and return the row count. With ``skip_empty`` an
        empty result leaves the previous table current. A job may read the table while it writes."""
        version = self.update_curated(dataset, lambda _: (rows, None), skip_empty=skip_empty)
        return 0 if version is None else version.rows

    def update_curated(self, dataset: str, change: Callable[[Version | None], Change], **options) -> Version | None:
        """Publish a change of the current table (see ``VersionedTable.update``): events by month,
        dimensions as a whole."""
        date_column = spec(dataset).date_column
        if date_column is None:
            return self.table(dataset).update(change, **options)

        def by_month(version: Version | None) -> Change:
            rows, replaced = change(version)
            return conformed(rows, curated_schema(dataset)), replaced

        return self.table(dataset).update(by_month, month_part(date_column), **options)

    # -- snapshots ---------------------------------------------------------------------------
    def write_snapshot(self, dataset: str, rows: DataFrame, as_of: dt.date) -> None:
        """Keep one copy per snapshot date; a same-day rewrite replaces that day's copy, also
        with an empty result."""
        rows.write.mode("overwrite").parquet(self.path("snapshots", dataset, f"snapshot_date={as_of.isoformat()}"))

    def snapshots(self, dataset: str, sch: T.StructType) -> DataFrame:
        full = T.StructType(sch.fields + [T.StructField("snapshot_date", T.DateType(), True)])
        p = self.path("snapshots", dataset)
        if not session.exists(self.spark, p):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).option("basePath", p).parquet(p)
        return df.select("snapshot_date", *[f.name for f in sch.fields])

    # -- quarantine --------------------------------------------------------------------------
    def quarantine(self, name: str, rows: DataFrame, run_id: int) -> None:
        rows.withColumn("run_id", F.lit(run_id).cast("long")).write.mode("append").partitionBy("run_id").parquet(
            self.path("quarantine", name)
        )

    def quarantined(self, name: str, sch: T.StructType | None = None) -> DataFrame | None:
        """The quarantined rows; with a declared ``sch`` also when no row was ever bad."""
        p = self.path("quarantine", name)
        if not session.exists(self.spark, p):
            return None if sch is None else self.spark.createDataFrame([], sch)
        return (self.spark.read if sch is None else self.spark.read.schema(sch)).parquet(p)


def given_zone(spark: SparkSession, root: str, folder: str) -> Store:
    """A store at ``root`` on top of the raw zone and manifest found in ``folder``
    (``landed_unlocks``, ``landed_appointments`` and ``fetch_log``)."""
    from windfill.sources.tables import table_path

    return Store(
        spark,
        root,
        base_raw={
            "share_float": table_path(folder, "landed_unlocks"),
            "stk_managers": table_path(folder, "landed_appointments"),
        },
        base_manifest=table_path(folder, "fetch_log"),
    )
