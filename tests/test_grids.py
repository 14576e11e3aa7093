"""Window grids and range resolution."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from windfill.plans.grids import resolve_ranges, single_range, windows

D = dt.date


def grid(spark, start, end, grain):
    rows = windows(single_range(spark, start, end), grain).orderBy("window_start").collect()
    return [(r.window_start, r.window_end) for r in rows]


def test_week_grid_clips_the_last_week(spark):
    assert grid(spark, D(2024, 1, 1), D(2024, 1, 10), "week") == [(D(2024, 1, 1), D(2024, 1, 7)), (D(2024, 1, 8), D(2024, 1, 10))]


def test_month_grid_clips_both_ends_and_knows_leap_february(spark):
    assert grid(spark, D(2024, 1, 15), D(2024, 3, 2), "month") == [
        (D(2024, 1, 15), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 2)),
    ]


def test_day_grid(spark):
    assert grid(spark, D(2024, 2, 28), D(2024, 3, 1), "day") == [
        (D(2024, 2, 28), D(2024, 2, 28)), (D(2024, 2, 29), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 1)),
    ]


def test_week_grid_is_anchored_at_the_start_not_monday(spark):
    starts = [s for s, _ in grid(spark, D(2024, 1, 3), D(2024, 3, 1), "week")]
    assert {s.weekday() for s in starts} == {2}


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_inverted_range_gives_no_windows(spark, grain):
    assert grid(spark, D(2024, 1, 20), D(2024, 1, 10), grain) == []


def test_unknown_grain_is_an_error(spark):
    with pytest.raises(ValueError):
        windows(single_range(spark, D(2024, 1, 1), D(2024, 1, 2)), "quarter")


def test_default_start_one_year_back(spark):
    req = spark.createDataFrame([(D(2024, 1, 15), 1)], "as_of date, years int")
    row = resolve_ranges(req).first()
    assert (row.range_start, row.range_end) == (D(2023, 1, 15), D(2024, 1, 15))


def test_leap_day_falls_to_feb_28(spark):
    req = spark.createDataFrame([(D(2024, 2, 29), 1), (D(2024, 2, 29), 4), (D(2024, 2, 29), 0)], "as_of date, years int")
    got = {r.years: r.range_start for r in resolve_ranges(req).collect()}
    assert got == {1: D(2023, 2, 28), 4: D(2020, 2, 29), 0: D(2024, 2, 29)}


def test_explicit_start_wins_and_inverted_start_raises(spark):
    req = spark.createDataFrame([(D(2024, 1, 15), 5, D(2024, 1, 1))], "as_of date, years int, s date")
    assert resolve_ranges(req, start="s").first().range_start == D(2024, 1, 1)
    bad = spark.createDataFrame([(D(2024, 1, 15), 5, D(2024, 2, 1))], "as_of date, years int, s date")
    with pytest.raises(Exception):
        resolve_ranges(bad, start="s").collect()


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=2**31))
def test_grids_cover_each_range_without_gap_or_overlap(spark, seed):
    rnd = random.Random(seed)
    ranges = []
    for i in range(40):
        s = D(2019, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2000))
        ranges.append((i, s, s + dt.timedelta(days=rnd.randrange(-3, 120))))
    df = spark.createDataFrame(ranges, "id int, range_start date, range_end date")
    for grain in ("day", "week", "month"):
        got = {}
        for r in windows(df, grain).collect():
            got.setdefault(r.id, []).append((r.window_start, r.window_end))
        for i, s, e in ranges:
            wins = sorted(got.get(i, []))
            if s > e:
                assert wins == []
                continue
            assert wins[0][0] == s and wins[-1][1] == e
            for (a_s, a_e), (b_s, _) in zip(wins, wins[1:]):
                assert b_s == a_e + dt.timedelta(days=1)
            assert all(ws <= we for ws, we in wins)
            if grain == "week":
                assert all((we - ws).days <= 6 for ws, we in wins)
            if grain == "month":
                assert all(ws.month == we.month and ws.year == we.year for ws, we in wins)


def test_grid_plans_without_python(spark):
    plan = windows(single_range(spark, D(2024, 1, 1), D(2024, 3, 1)), "month")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
