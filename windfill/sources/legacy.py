"""Import an old file-per-window CSV raw zone.

Old runs stored each window as ``<dataset>_<yyyyMMdd>_<yyyyMMdd>.csv`` with a header and the
data columns, with date text that float inference had turned into ``20240101.0``. The import
takes window bounds from file names, row numbers from file position (quoted newlines do not
start records), binds columns by each file's header and repairs the date text, so the result
has the shape of the raw zone and can be consolidated like it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill.datasets import RAW_PREFIX, RAW_SCHEMAS
from windfill.functions.dates import repair_legacy_date
from windfill.operators.manifest import live_entries
from windfill.session import names_in
from windfill.sources.store import Store
from windfill.sources.tables import bind_by_header, csv_width, read_csv_records, stage

# Date columns of each dataset that old files may carry as float text.
LEGACY_DATE_COLUMNS = {
    "share_float": ("ann_date", "float_date"),
    "stk_managers": ("ann_date", "begin_date", "end_date"),
}
FILE_BOUNDS = r"_([0-9]{8})_([0-9]{8})\.csv$"


def legacy_data_schema(dataset: str) -> T.StructType:
    prefix = {n for n, _ in RAW_PREFIX}
    return T.StructType([f for f in RAW_SCHEMAS[dataset].fields if f.name not in prefix])


def import_legacy_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Every record of ``folder``'s ``<dataset>_*.csv`` files as (window_start, window_end,
    _row, data columns)."""
    data = legacy_data_schema(dataset)
    files = f"{folder.rstrip('/')}/{dataset}_*.csv"
    width = csv_width(spark, files, data)
    recs = read_csv_records(spark, files, width)
    bound = bind_by_header(recs, data, width)
    dates = LEGACY_DATE_COLUMNS.get(dataset, ())
    cols = [repair_legacy_date(f.name).alias(f.name) if f.name in dates else F.col(f.name) for f in data.fields]
    return bound.select(
        F.to_date(F.regexp_extract("_file", FILE_BOUNDS, 1), "yyyyMMdd").alias("window_start"),
        F.to_date(F.regexp_extract("_file", FILE_BOUNDS, 2), "yyyyMMdd").alias("window_end"),
        F.col("_row").cast("long").alias("_row"),
        *cols,
    )


def adopt_legacy_zone(store: Store, folder: str, dataset: str, *, work: str, run_id: int) -> DataFrame:
    """Store the windows of an old raw zone under ``run_id`` and enter them in the manifest, files without
    records too, so that later runs skip them and consolidation merges them with newer windows. Windows that
    the store holds already stay as they are. Returns the new entries."""
    spark, window = store.spark, ["window_start", "window_end"]
    names = spark.createDataFrame([(n,) for n in names_in(spark, folder) if n.startswith(f"{dataset}_")], "name string")
    bounds = [F.to_date(F.regexp_extract("name", FILE_BOUNDS, k + 1), "yyyyMMdd").alias(c) for k, c in enumerate(window)]
    files = names.where(F.col("name").rlike(FILE_BOUNDS)).select(*bounds).distinct()
    new = stage(files.join(live_entries(store.manifest(), dataset), window, "left_anti"), f"{work}/windows")
    if new.isEmpty():
        return store.manifest().limit(0)
    rows = import_legacy_raw(spark, folder, dataset).withColumnRenamed("_row", "resp_row")
    store.append_raw(dataset, rows.join(F.broadcast(new), window, "left_semi"), run_id)
    stored = store.raw(dataset).where(F.col("run_id") == run_id).groupBy(*window).agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    entries = new.join(stored, window, "left").select(
        F.lit(run_id).alias("run_id"), F.lit(dataset).alias("dataset"), *window, F.lit("landed").alias("status"), n.alias("raw_rows"),
        n.alias("rows"), F.current_timestamp().alias("finished_at"),
    )
    entries = stage(entries, f"{work}/entries")
    store.append_manifest(entries)
    return entries
