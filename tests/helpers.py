"""Small tables built by the tests. All codes, names and amounts are made up for the tests."""

import datetime as dt

from windfill.datasets import MANIFEST, UNLOCK_FEED

D = dt.date
UTC = dt.timezone.utc


def ts(day: int, sec: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, 0, 0, sec, tzinfo=UTC)


def feed(spark, rows):
    """Unlock feed rows: (pub_seq, published_at, ts_code, ann_date, float_date, holder, type, share, ratio)."""
    return spark.createDataFrame(rows, UNLOCK_FEED)


def unlock(seq, float_date, code="000001.SZ", holder="holder", share=1.0, pub_day=1, ann="20240101", stype="A"):
    return (seq, ts(pub_day, seq % 60), code, ann, float_date, holder, stype, share, 0.5)


def manifest(spark, rows):
    """Manifest rows: (run_id, dataset, window_start, window_end, status, raw_rows, rows, finished_at)."""
    return spark.createDataFrame(rows, MANIFEST)
