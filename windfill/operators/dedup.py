"""Keep-last deduplication and the shaping steps around it.

Spark rows have no order, so "last" always names its order columns. Keys compare exactly as
stored, and null key parts equal each other. The last whole row wins, nulls included; values
are never merged across rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill.functions.dates import parse_date


def _desc(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    fallback: str = "distinct",
) -> DataFrame:
    """One whole row per key: the last in ``order``.

    Key columns missing from ``df`` are dropped from the key, so a narrow projection merges
    more rows. With no key column present, ``fallback`` decides: ``"distinct"`` (whole-row
    distinct, as a fetch does) or ``"none"`` (rows pass unchanged, as consolidation does).

    Plans as a partial top-1 per key before the shuffle and a final top-1 after it
    (``WindowGroupLimit``), so a hot key is cut down on the map side.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        if fallback == "distinct":
            return distinct_rows(df)
        if fallback == "none":
            return df
        raise ValueError(f"unknown fallback {fallback!r}")
    w = Window.partitionBy(*present).orderBy(*_desc(order))
    return df.withColumn("_last", F.row_number().over(w)).where("_last = 1").drop("_last")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; null equals null and text compares exactly. A hash aggregate with
    map-side combine, so copies collapse before the shuffle."""
    return df.dropDuplicates()


def union_by_name(*frames: DataFrame, input_col: str | None = "input") -> DataFrame:
    """Union-all aligned by column name; a column a frame lacks is null. ``input_col`` records
    each row's 1-based input position. Inputs with clashing types must be conformed first."""
    out = None
    for i, df in enumerate(frames, start=1):
        if input_col:
            df = df.withColumn(input_col, F.lit(i).cast("int"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if input_col and out is not None:
        cols = [c for c in out.columns if c != input_col] + [input_col]
        out = out.select(*cols)
    return out


def conform(
    df: DataFrame | None,
    target: T.StructType,
    *,
    date_columns: Sequence[str] = (),
    spark=None,
) -> DataFrame:
    """Give a response exactly the declared columns and types, in order.

    Absent columns become typed nulls and extra columns go. ``date_columns`` become DATE when
    they hold valid ``yyyyMMdd`` text and null otherwise. A missing response (``None``) gives
    zero rows with the declared columns.
    """
    out_schema = T.StructType(
        [T.StructField(f.name, T.DateType() if f.name in date_columns else f.dataType, True) for f in target.fields]
    )
    if df is None:
        if spark is None:
            raise ValueError("a SparkSession is needed to conform a missing response")
        return spark.createDataFrame([], out_schema)
    cols = []
    for f in out_schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in date_columns:
            src = df[f.name]
            text = src if isinstance(df.schema[f.name].dataType, T.StringType) else F.date_format(src, "yyyyMMdd")
            cols.append(parse_date(text).alias(f.name))
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def parse_fields(fields: str | Sequence[str] | None, defaults: Sequence[str]) -> list[str]:
    """A field list that replaces the defaults; empty means the defaults, never an extension."""
    if isinstance(fields, str):
        fields = [f.strip() for f in fields.split(",") if f.strip()]
    return list(fields) if fields else list(defaults)


def project_fields(
    df: DataFrame,
    fields: str | Sequence[str] | None,
    defaults: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Select a field list, then keep the last row per the key columns that remain.

    Order columns may lie outside the field list; they decide which row survives and are then
    dropped. With no key column left, whole-row distinct applies.
    """
    chosen = parse_fields(fields, defaults)
    present = [k for k in keys if k in chosen]
    if not present:
        return distinct_rows(df.select(*chosen))
    order_cols = [c for c in order if isinstance(c, str) and c not in chosen]
    kept = keep_last(df.select(*chosen, *order_cols), present, order)
    return kept.select(*chosen)


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str,
    stage_path: str,
) -> DataFrame:
    """Add ``out``, each row's 0-based position within its group in ``order``.

    A group may be very large (a hot window), so it is never sorted in one task. Rows are
    range-partitioned on (group, order); each partition then holds a contiguous run of the
    order and numbers its rows locally. Per (partition, group) counts, at most one row per
    partition and group, give each run its offset. The numbered rows are staged at
    ``stage_path`` once so that every use sees the same numbering.
    """
    spark = df.sparkSession
    keys = list(group) + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    staged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    staged.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.schema(staged.schema).parquet(stage_path)
    firsts = staged.groupBy("_part", *group).agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cond = [staged["_part"] == offsets["_part"]] + [staged[g].eqNullSafe(offsets[g]) for g in group]
    # At most a row per partition and one per group: without the hint the planner may shuffle all rows.
    joined = staged.join(F.broadcast(offsets), cond, "inner").select(
        staged["*"], (staged["_seq"] - offsets["_first"] + offsets["_offset"]).alias(out)
    )
    return joined.drop("_part", "_seq")
