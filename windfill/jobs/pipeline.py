"""The ingestion entry point: run the selected datasets in a fixed order, optionally
consolidate the event tables, and return one summary row per dataset."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from windfill.datasets import DATASETS, DEFAULT_EXCHANGES, DEFAULT_YEARS, FEED_SCHEMAS, SHARE_FLOAT_THRESHOLD, spec
from windfill.plans.grids import GRAINS, resolve_ranges
from windfill.functions.dates import today_in
from windfill.jobs.dimensions import ingest_stock_basic, ingest_stock_company
from windfill.operators.consolidate import publish_consolidated
from windfill.operators.landing import backfill
from windfill.sources.store import Store
from windfill.sources.tables import write_csv


def consolidate_dataset(store: Store, dataset: str) -> int:
    """Merge all live windows of ``dataset`` into its current table; an empty result leaves
    the previous table in place. Returns the rows written."""
    version = publish_consolidated(store, dataset)
    return 0 if version is None else version.rows


def ingest_all(
    spark: SparkSession,
    store: Store,
    sources: dict[str, DataFrame],
    *,
    work: str,
    run_id: int,
    datasets: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    resume: bool = False,
    force: bool = False,
    consolidate_events: bool = True,
    threshold: int | None = SHARE_FLOAT_THRESHOLD,
    as_of: dt.date | None = None,
    list_status: str | None = "",
    exchanges: Sequence[str] = DEFAULT_EXCHANGES,
    years: int = DEFAULT_YEARS,
    grains: Mapping[str, str] | None = None,
    fields: Mapping[str, Sequence[str]] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run ``datasets`` (default all four) in the order stock_basic, stock_company,
    stk_managers, share_float, whatever order was asked. ``sources`` maps dataset names to
    their source tables.

    Without ``start`` the range begins ``years`` before its end. ``grains`` and ``fields`` replace a
    dataset's window grain and default columns. The store is Parquet; with ``file_format`` csv the
    current tables are written as CSV too, under ``csv`` in the store. Unknown datasets, grains and
    formats and inverted ranges fail before any work.
    """
    asked = list(datasets) if datasets else list(DATASETS)
    grains, fields = dict(grains or {}), dict(fields or {})
    for name in [*asked, *grains, *fields]:
        spec(name)
    for value, known in [*((grain, GRAINS) for grain in grains.values()), (file_format, ("parquet", "csv"))]:
        if value not in known:
            raise ValueError(f"{value!r} is none of {', '.join(known)}")
    as_of = as_of or today_in()
    end = end or as_of
    if start is None:
        asked_range = spark.createDataFrame([(end, years)], "as_of date, years int")
        start = resolve_ranges(asked_range).first()["range_start"]
    if start > end:
        raise ValueError(f"the range starts after its end: {start} > {end}")
    summaries: list[DataFrame] = []
    for name in DATASETS:
        if name not in asked:
            continue
        if name == "stock_basic":
            _, summary = ingest_stock_basic(spark, store, sources[name], list_status=list_status, fields=fields.get(name), as_of=as_of)
        elif name == "stock_company":
            _, summary = ingest_stock_company(spark, store, sources[name], exchanges=exchanges, fields=fields.get(name), as_of=as_of)
        else:
            feed = sources[name].select(*[f.name for f in FEED_SCHEMAS[name].fields])
            th = threshold if name == "share_float" else None
            result = backfill(
                spark, store, feed, spec(name), start, end, work=f"{work}/{name}", run_id=run_id,
                grain=grains.get(name), threshold=th, force=force, resume=resume, fields=fields.get(name),
            )
            summary = result.summary
        summaries.append(summary)
    if consolidate_events:
        for name in ("stk_managers", "share_float"):
            if name in asked:
                consolidate_dataset(store, name)
    if file_format == "csv":
        for name in asked:
            table = store.curated(name)
            if table is not None:
                write_csv(table.select(*(fields.get(name) or spec(name).column_names)), store.path("csv", name))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
