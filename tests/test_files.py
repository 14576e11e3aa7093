"""CSV and Parquet round trips, legacy CSV import, snapshots and curated versions.
Text values below are made up for the tests."""

import os

from pyspark.sql import functions as F

from tests.helpers import D
from windfill.datasets import COMPANY_PROFILES, STOCK_BASIC_COLUMNS
from windfill.session import new_dir
from windfill.sources.legacy import import_legacy_raw
from windfill.sources.store import Store
from windfill.sources.tables import read_csv, write_csv

TRICKY = [
    "000001", "上海浦东发展银行", 'say "hi"', "“curly”", "two\nlines", "a,b", "  padded  ", "", None, "crlf\r\nend",
]


def test_csv_round_trip_keeps_every_value(spark):
    rows = []
    for i, t in enumerate(TRICKY):
        rows.append((t, "SSE", t, None, t, 1.0 / (i + 3), t, t, t, t, 10**12 + i, t, t, t, i))
    df = spark.createDataFrame(rows, COMPANY_PROFILES)
    path = f"{new_dir(spark, 'csv')}/profiles"
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, COMPANY_PROFILES)
    assert sorted(back.collect(), key=lambda r: r.resp_row) == sorted(df.collect(), key=lambda r: r.resp_row)


def test_csv_binds_columns_by_header_name(spark):
    folder = new_dir(spark, "csvh")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as f:
        f.write('ts_code,name\n"000001.SZ","甲"\n')
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as f:
        f.write('name,ts_code\n"乙","000002.SZ"\n')
    sch = STOCK_BASIC_COLUMNS
    got = sorted((r.ts_code, r.name) for r in read_csv(spark, folder, sch).collect())
    assert got == [("000001.SZ", "甲"), ("000002.SZ", "乙")]


def test_legacy_import_takes_bounds_from_names_and_rows_from_positions(spark):
    folder = new_dir(spark, "legacy")
    os.makedirs(folder)
    with open(f"{folder}/share_float_20240101_20240107.csv", "w", encoding="utf-8") as f:
        f.write("ts_code,ann_date,float_date,holder_name,share_type,float_share,float_ratio\n")
        f.write('"000001.SZ","20231201.0","20240103","line one\nline two","A","100.5",\n')
        f.write('"000002.SZ","20231201","20240104.0","","B",,"0.25"\n')
    with open(f"{folder}/share_float_20240108_20240108.csv", "w", encoding="utf-8") as f:
        f.write("float_date,ts_code\n")
        f.write('"20240108","000003.SZ"\n')
    rows = sorted(import_legacy_raw(spark, folder, "share_float").collect(), key=lambda r: (r.window_start, r._row))
    assert [(r.window_start, r.window_end, r._row, r.ts_code) for r in rows] == [
        (D(2024, 1, 1), D(2024, 1, 7), 0, "000001.SZ"),
        (D(2024, 1, 1), D(2024, 1, 7), 1, "000002.SZ"),
        (D(2024, 1, 8), D(2024, 1, 8), 0, "000003.SZ"),
    ]
    assert rows[0].ann_date == "20231201" and rows[0].holder_name == "line one\nline two" and rows[0].float_share == 100.5
    assert rows[1].float_date == "20240104" and rows[1].holder_name == "" and rows[1].float_share is None
    assert rows[2].ann_date is None


def test_snapshot_same_day_rewrite_replaces_and_empty_rewrite_empties(spark):
    store = Store(spark, new_dir(spark, "snap"))
    df = spark.createDataFrame([("000001.SZ", "L"), ("000002.SZ", "D")], "ts_code string, list_status string")
    store.write_snapshot("stock_basic", df, D(2024, 6, 28))
    store.write_snapshot("stock_basic", df, D(2024, 6, 28))
    store.write_snapshot("stock_basic", df.where(F.col("list_status") == "L"), D(2024, 6, 29))
    snaps = store.snapshots("stock_basic", df.schema)
    assert snaps.where("snapshot_date = date'2024-06-28'").count() == 2
    assert snaps.where("snapshot_date = date'2024-06-29'").count() == 1
    store.write_snapshot("stock_basic", df.where(F.lit(False)), D(2024, 6, 29))
    assert store.snapshots("stock_basic", df.schema).where("snapshot_date = date'2024-06-29'").count() == 0


def test_curated_replace_and_skip_empty(spark):
    store = Store(spark, new_dir(spark, "cur"))
    df = spark.createDataFrame([("000001.SZ", "L"), ("000002.SZ", "P")], "ts_code string, list_status string")
    assert store.replace_curated("stock_basic", df) == 2
    assert store.replace_curated("stock_basic", df.where("list_status = 'P'")) == 1
    assert store.replace_curated("stock_basic", df.where(F.lit(False)), skip_empty=True) == 0
    assert [r.ts_code for r in store.curated("stock_basic").collect()] == ["000002.SZ"]
    assert store.replace_curated("stock_basic", df.where(F.lit(False))) == 0
    assert store.curated("stock_basic", df.schema).count() == 0


def test_missing_raw_zone_gives_zero_rows_with_columns(spark):
    store = Store(spark, new_dir(spark, "empty"))
    raw = store.raw("share_float")
    assert raw.count() == 0 and "resp_row" in raw.columns


def test_csv_keeps_columns_behind_many_others(spark):
    root = new_dir(spark, "wide")
    rows = spark.createDataFrame([("000001.SZ", 1.5)], "code string, ratio double")
    wide = rows.select(*[F.lit(f"x{i}").alias(f"extra{i}") for i in range(10)], "code", "ratio")
    write_csv(wide, root)
    assert [tuple(r) for r in read_csv(spark, root, rows.schema).collect()] == [("000001.SZ", 1.5)]
