"""Keep-last, distinct, projection, union and conforming."""

import pytest

from tests.helpers import feed, unlock
from windfill.datasets import SHARE_FLOAT, SHARE_FLOAT_COLUMNS, STK_MANAGERS
from windfill.operators.dedup import conform, keep_last, number_rows, project_fields, union_by_name

ORDER = ["published_at", "pub_seq"]


def test_last_whole_row_wins_with_its_nulls_and_null_keys_are_equal(spark):
    rows = [
        (1, None, "000001.SZ", None, "20240105", "h", "A", 10.0, 0.1),
        (2, None, "000001.SZ", None, "20240105", "h", "A", None, None),
    ]
    from tests.helpers import ts

    rows = [(s, ts(1, s), *rest) for s, _, *rest in rows]
    out = keep_last(feed(spark, rows), SHARE_FLOAT.keys, ORDER).collect()
    assert len(out) == 1
    assert out[0].pub_seq == 2 and out[0].float_share is None and out[0].float_ratio is None


def test_values_are_never_merged_across_rows(spark):
    rows = [unlock(1, "20240105", share=5.0), unlock(2, "20240105", share=None)]
    out = keep_last(feed(spark, rows), SHARE_FLOAT.keys, ORDER).collect()
    assert [(r.pub_seq, r.float_share) for r in out] == [(2, None)]


def test_keys_compare_exactly(spark):
    rows = [unlock(1, "20240105", code="000001.SZ"), unlock(2, "20240105", code="000001.sz"),
            unlock(3, "20240105", holder="holder "), unlock(4, "20240105", holder="holder")]
    assert keep_last(feed(spark, rows), SHARE_FLOAT.keys, ORDER).count() == 3


def test_narrow_projection_merges_more_rows(spark):
    rows = [unlock(1, "20240105", holder="a", share=1.0), unlock(2, "20240105", holder="b", share=2.0)]
    df = feed(spark, rows)
    out = project_fields(df, "ts_code,float_date,share_type,ann_date,float_share", SHARE_FLOAT.column_names,
                         SHARE_FLOAT.keys, ORDER).collect()
    assert len(out) == 1 and out[0].float_share == 2.0
    assert out[0].__fields__ == ["ts_code", "float_date", "share_type", "ann_date", "float_share"]
    assert project_fields(df, "", SHARE_FLOAT.column_names, SHARE_FLOAT.keys, ORDER).count() == 2


def test_without_key_columns_a_fetch_distincts_and_consolidation_keeps_all(spark):
    df = spark.createDataFrame([(1.0, 0.5), (1.0, 0.5)], "float_share double, float_ratio double")
    assert keep_last(df, SHARE_FLOAT.keys, ["float_share"], fallback="distinct").count() == 1
    assert keep_last(df, SHARE_FLOAT.keys, ["float_share"], fallback="none").count() == 2


def test_amounts_are_outside_the_unlock_key_but_end_date_is_inside_the_manager_key(spark):
    rows = [unlock(1, "20240105", share=1.0), unlock(2, "20240105", share=9.0)]
    assert keep_last(feed(spark, rows), SHARE_FLOAT.keys, ORDER).count() == 1
    mgr = spark.createDataFrame(
        [(1, "000001.SZ", "20240101", "Li", "CFO", "20200101", None),
         (2, "000001.SZ", "20240101", "Li", "CFO", "20200101", "20240601")],
        "pub_seq long, ts_code string, ann_date string, name string, title string, begin_date string, end_date string",
    )
    assert keep_last(mgr, STK_MANAGERS.keys, ["pub_seq"]).count() == 2


def test_keep_last_is_idempotent_and_independent_of_partitioning(spark):
    rows = [unlock(i, f"202401{(i % 9) + 1:02d}", code=f"{i % 4:06d}.SZ", share=float(i)) for i in range(200)]
    df = feed(spark, rows)
    once = sorted(keep_last(df, SHARE_FLOAT.keys, ORDER).collect())
    twice = sorted(keep_last(keep_last(df, SHARE_FLOAT.keys, ORDER), SHARE_FLOAT.keys, ORDER).collect())
    shuffled = sorted(keep_last(df.repartition(7), SHARE_FLOAT.keys, ORDER).collect())
    single = sorted(keep_last(df.coalesce(1), SHARE_FLOAT.keys, ORDER).collect())
    assert once == twice == shuffled == single


def test_keep_last_plans_a_partial_top_one_before_the_shuffle(spark):
    df = feed(spark, [unlock(1, "20240105")])
    plan = keep_last(df, SHARE_FLOAT.keys, ORDER)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_union_by_name_fills_absent_columns_and_numbers_inputs(spark):
    a = spark.createDataFrame([(1, "x")], "run_id long, ts_code string")
    b = spark.createDataFrame([("y", 7)], "ts_code string, pub_seq long")
    out = union_by_name(a, b).collect()
    assert [tuple(r) for r in out] == [(1, "x", None, 1), (None, "y", 7, 2)]
    assert union_by_name(a, b).columns == ["run_id", "ts_code", "pub_seq", "input"]


def test_conform_gives_declared_columns_and_strict_dates(spark):
    resp = spark.createDataFrame([("000001.SZ", "20240230", "20240105", "extra")],
                                 "ts_code string, ann_date string, float_date string, junk string")
    out = conform(resp, SHARE_FLOAT_COLUMNS, date_columns=["ann_date", "float_date"])
    assert out.columns == SHARE_FLOAT.column_names
    r = out.first()
    assert r.ann_date is None and str(r.float_date) == "2024-01-05" and r.float_ratio is None
    empty = conform(None, SHARE_FLOAT_COLUMNS, date_columns=["ann_date"], spark=spark)
    assert empty.count() == 0 and empty.columns == SHARE_FLOAT.column_names


@pytest.mark.parametrize("text,ok", [("20240101", True), ("20240230", False), ("2024011", False), ("", False),
                                     ("20240101.0", False), ("2024-01-01", False), (" 20240101", False)])
def test_strict_date_text(spark, text, ok):
    from windfill.functions.dates import date_text_reason, parse_date

    r = spark.createDataFrame([(text,)], "s string").select(parse_date("s").alias("d"), date_text_reason("s").alias("why")).first()
    assert (r.d is not None) == ok
    if not ok:
        expect = "empty" if text == "" else ("legacy_float" if text == "20240101.0" else "other")
        assert r.why == expect


def test_numbering_does_not_shuffle_rows_again(spark, tmp_path):
    """The offsets of the numbering are few, so they go to the rows, also where statistics don't tell."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = number_rows(feed(spark, [unlock(k, "20240105") for k in range(9)]), ["float_date"], ["pub_seq"], "position", str(tmp_path / "rows"))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.pub_seq, r.position) for r in rows.collect()) == [(k, k) for k in range(9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
