"""Reading the given tables with declared schemas, and CSV/Parquet round trips that lose no value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfill.datasets import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A source table of ``folder`` read with its declared schema (columns bind by name)."""
    schema = schema or SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` in the shared work folder and read it back with the same
    schema: this cuts the lineage, so later actions neither recompute nor call out again,
    and a lost executor only repeats work from the staged table on."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet read back with a declared schema: text byte for byte, microsecond timestamps."""
    return spark.read.schema(schema).parquet(path)


# CSV options for an exact round trip: keep spaces, quote with doubled quotes, allow newlines
# inside quoted values. Unquoted empty fields are null; quoted empty fields ("") are empty text,
# read through a marker that cannot come from printable text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_EMPTY_MARK = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header row and no index column; null is an unquoted empty field and empty
    text a quoted one. Doubles are written in their shortest exact form."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_records(spark: SparkSession, paths: str | Sequence[str], width: int) -> DataFrame:
    """Every record of CSV files as text columns ``_c0``..``_c{width-1}``, with the file path and
    the record's 0-based position in its file (the header is record 0).

    CSV with quoted newlines is read whole per file, and records come out in file order, so a
    file's records carry increasing ids; the least id per file anchors the positions.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])
    opts = dict(CSV_OPTIONS, header="false", emptyValue=_EMPTY_MARK, mode="PERMISSIVE")
    recs = (
        spark.read.schema(text).options(**opts).csv(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_id", F.monotonically_increasing_id())
    )
    firsts = recs.groupBy("_file").agg(F.min("_id").alias("_first"))
    return recs.join(firsts, "_file").withColumn("_rec", F.col("_id") - F.col("_first")).drop("_id", "_first")


def bind_by_header(recs: DataFrame, schema: T.StructType, width: int) -> DataFrame:
    """Bind CSV records to ``schema`` by each file's header names, not by position, so files
    with reordered headers read correctly; then cast to the declared types."""
    cells = F.array(*[F.col(f"_c{i}") for i in range(width)])
    headers = recs.where(F.col("_rec") == 0).select("_file", cells.alias("_header"))
    data = recs.where(F.col("_rec") > 0).withColumn("_cells", cells)
    j = data.join(headers, "_file", "inner")
    cols = []
    for f in schema.fields:
        pos = F.array_position(F.col("_header"), f.name)
        raw = F.when(pos > 0, F.element_at(F.col("_cells"), pos.cast("int")))
        raw = F.when(raw == _EMPTY_MARK, F.lit("")).otherwise(raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(F.when(raw != "", raw).cast(f.dataType).alias(f.name))
    return j.select("_file", (F.col("_rec") - 1).alias("_row"), *cols)


def csv_width(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> int:
    """How many columns the widest header has, from the lines that name a column of ``schema``: no
    column is lost however many others stand before it."""
    named = F.lit(False)
    for f in schema.fields:
        named = named | F.col("value").contains(f.name)
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths)).where(named)
    return max(len(schema.fields), lines.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 0)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV files read back with a declared schema, binding columns by header name."""
    width = csv_width(spark, path, schema)
    return bind_by_header(read_csv_records(spark, path, width), schema, width).drop("_file", "_row")
