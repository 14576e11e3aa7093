"""The remote fetch stage and the API-backed backfill, with a stub client made up for the tests."""

import pytest

from tests.helpers import D
from windfill.datasets import SHARE_FLOAT, SHARE_FLOAT_COLUMNS
from windfill.operators.landing import backfill_from_api
from windfill.operators.manifest import checkpoint_state
from windfill.sources.remote import Pacer, RequestsFailed, RetryPolicy, call_with_retry, fetch_requests
from windfill.session import new_dir
from windfill.sources.store import Store
from windfill.streaming.days import follow_days


def test_retry_waits_double_and_stop_at_the_cap():
    waits, calls = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("busy")
        return "ok"

    result, attempts, error = call_with_retry(flaky, Pacer(0, lambda: 0.0, waits.append), RetryPolicy(), waits.append)
    assert (result, attempts, error) == ("ok", 3, None)
    assert waits == [2.0, 4.0]
    assert [RetryPolicy().delay(a) for a in range(1, 7)] == [2.0, 4.0, 8.0, 16.0, 32.0, 60.0]


def test_last_failure_is_returned_not_raised():
    waits = []

    def broken():
        raise ValueError("down")

    result, attempts, error = call_with_retry(broken, Pacer(0, lambda: 0.0, waits.append), RetryPolicy(attempts=6), waits.append)
    assert result is None and attempts == 6 and "down" in error
    assert waits == [2.0, 4.0, 8.0, 16.0, 32.0]


def test_pacer_spaces_calls():
    now = [0.0]
    slept = []

    def sleep(s):
        slept.append(round(s, 6))
        now[0] += s

    p = Pacer(0.3, lambda: now[0], sleep)
    for _ in range(3):
        p.wait()
    assert slept == [0.3, 0.3]


def stub_client():
    """Six identical rows for the week of 2024-01-01, one per day, nothing for other ranges;
    2024-01-05 fails on its first call."""
    import pandas as pd

    seen = set()

    def call(req):
        s, e = req["window_start"], req["window_end"]
        if (s, e) == (D(2024, 1, 5), D(2024, 1, 5)) and s not in seen:
            seen.add(s)
            raise ConnectionError("reset")
        if (s, e) == (D(2024, 1, 1), D(2024, 1, 7)):
            n = 6
        elif s == e and D(2024, 1, 1) <= s <= D(2024, 1, 7):
            n = 1
        else:
            return pd.DataFrame()
        day = s.strftime("%Y%m%d")
        return pd.DataFrame({"ts_code": ["000001.SZ"] * n, "float_date": [day] * n, "holder_name": ["holder"] * n,
                             "share_type": ["A"] * n, "ann_date": [day] * n})

    return call


def test_fetch_stage_gives_rows_and_one_status_per_request(spark):
    reqs = spark.createDataFrame([("share_float", D(2024, 1, 1), D(2024, 1, 7)), ("share_float", D(2024, 2, 1), D(2024, 2, 7))],
                                 "dataset string, window_start date, window_end date")
    out = fetch_requests(reqs, stub_client, SHARE_FLOAT_COLUMNS, rpm=0, partitions=2, policy=RetryPolicy(base=0.0))
    rows = out.collect()
    status = {(r.window_start, r.window_end): r for r in rows if r.kind == "status"}
    assert len(status) == 2
    assert status[(D(2024, 1, 1), D(2024, 1, 7))].raw_rows == 6
    assert status[(D(2024, 2, 1), D(2024, 2, 7))].raw_rows == 0
    data = [r for r in rows if r.kind == "row"]
    assert sorted(r.resp_row for r in data) == list(range(6))
    assert all(r.float_share is None for r in data)


def test_api_backfill_splits_a_full_week_into_days(spark):
    store = Store(spark, new_dir(spark, "store"))
    res = backfill_from_api(spark, store, stub_client, SHARE_FLOAT, D(2024, 1, 1), D(2024, 1, 7), work=new_dir(spark, "w"),
                            run_id=7, threshold=5, force=True, rpm=0, policy=RetryPolicy(base=0.0))
    report = {(r.window_start, r.window_end): r for r in res.report.collect()}
    assert report[(D(2024, 1, 1), D(2024, 1, 7))].status == "split"
    landed = sorted(k for k, r in report.items() if r.status == "landed")
    assert len(landed) == 7 and (D(2024, 1, 3), D(2024, 1, 3)) in landed
    s = res.summary.first()
    assert (s.windows, s.rows, s.files) == (7, 7, 7)
    raw = store.raw("share_float")
    assert raw.where("window_start = date'2024-01-01' and window_end = date'2024-01-07'").count() == 0
    assert checkpoint_state(store.manifest()).first().last_end_date == D(2024, 1, 7)


def test_api_backfill_records_failures_and_lands_the_rest(spark):
    store = Store(spark, new_dir(spark, "store"))
    run = dict(threshold=5, rpm=0, policy=RetryPolicy(attempts=1, base=0.0))
    with pytest.raises(RequestsFailed) as failure:
        backfill_from_api(spark, store, stub_client, SHARE_FLOAT, D(2024, 1, 1), D(2024, 1, 7), work=new_dir(spark, "w"), run_id=8, **run)
    report = {(r.window_start, r.window_end): r.status for r in failure.value.result.report.collect()}
    assert report[(D(2024, 1, 5), D(2024, 1, 5))] == "failed"
    assert sum(1 for v in report.values() if v == "landed") == 6
    run["policy"] = RetryPolicy(base=0.0)
    again = backfill_from_api(spark, store, stub_client, SHARE_FLOAT, D(2024, 1, 1), D(2024, 1, 7), work=new_dir(spark, "w"), run_id=9, resume=True, **run)
    assert [r.window_start for r in again.report.where("status = 'landed'").collect()] == [D(2024, 1, 5)]


def paged_client():
    """Answers in frames made up for the tests; the first call breaks off after one frame."""
    import pandas as pd

    calls = []

    def pages(day, breaks):
        for page in range(3):
            yield pd.DataFrame({"ts_code": [f"{page}{k}" for k in range(2)], "float_date": day.strftime("%Y%m%d"), "pub_seq": [2 * page, 2 * page + 1]})
            if breaks:
                raise ConnectionError("reset")

    def call(req):
        calls.append(1)
        return pages(req["window_start"], len(calls) == 1)

    return call


def test_streamed_answer_counts_only_once_it_is_whole(spark):
    reqs = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 1))], "window_start date, window_end date")
    rows = fetch_requests(reqs, paged_client, SHARE_FLOAT_COLUMNS, rpm=0, policy=RetryPolicy(base=0.0)).collect()
    assert sorted((r.resp_row, r.ts_code) for r in rows if r.kind == "row") == list(enumerate(["00", "01", "10", "11", "20", "21"]))
    assert [(r.attempts, r.raw_rows, r.error) for r in rows if r.kind == "status"] == [(2, 6, None)]


def test_days_are_followed_in_streamed_answers(spark):
    store, day = Store(spark, new_dir(spark, "store")), D(2024, 1, 1)
    follow_days(spark, store, SHARE_FLOAT, paged_client, day, day, new_dir(spark, "checkpoint"), rpm=0, policy=RetryPolicy(base=0.0))
    rows = store.raw("share_float").collect()
    assert sorted((r.resp_row, r.ts_code, r.pub_seq) for r in rows) == [(k, f"{k // 2}{k % 2}", k) for k in range(6)]
