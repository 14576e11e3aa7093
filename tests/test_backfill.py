"""Backfill runs over a table source: skip, split, resume, force, and what consolidation sees."""


from tests.helpers import D, feed, manifest, ts, unlock
from windfill.datasets import SHARE_FLOAT
from windfill.operators.consolidate import consolidate
from windfill.operators.landing import backfill
from windfill.operators.manifest import checkpoint_state
from windfill.operators.windowing import adaptive_split, day_counts, grid_for
from windfill.session import new_dir, new_run_id
from windfill.sources.store import Store


def run(spark, store, rows, start, end, **kw):
    root = new_dir(spark, "t")
    res = backfill(spark, store, feed(spark, rows), SHARE_FLOAT, start, end, work=root, run_id=kw.pop("run_id", new_run_id()), **kw)
    return {(r.window_start, r.window_end): r for r in res.report.collect()}, res.summary.first()


def curated(store):
    return consolidate(store.raw("share_float"), store.manifest(), "share_float", SHARE_FLOAT.keys)


def week_rows(n, day="20240103", start_seq=0):
    return [unlock(start_seq + i, day, holder=f"h{i}") for i in range(n)]


def test_threshold_minus_one_stays_and_threshold_splits(spark):
    for n, split in ((4, False), (5, True)):
        df = feed(spark, week_rows(n))
        out = adaptive_split(grid_for(spark, D(2024, 1, 1), D(2024, 1, 7), "week"),
                             day_counts(df, "float_date", D(2024, 1, 1), D(2024, 1, 7)), 5).collect()
        assert (len(out) == 7) == split
        assert sum(r.raw_rows for r in out) == n
        if split:
            assert {r.parent_start for r in out} == {D(2024, 1, 1)}


def test_split_counts_rows_before_dedup_and_lands_days(spark):
    store = Store(spark, new_dir(spark, "store"))
    rows = [unlock(i, "20240103") for i in range(6)]  # six copies of one key
    report, summary = run(spark, store, rows, D(2024, 1, 1), D(2024, 1, 7), threshold=5)
    assert report[(D(2024, 1, 1), D(2024, 1, 7))].status == "split"
    days = [k for k, r in report.items() if r.status == "landed"]
    assert len(days) == 7 and all(s == e for s, e in days)
    assert report[(D(2024, 1, 3), D(2024, 1, 3))].rows == 1
    assert (summary.windows, summary.rows, summary.files) == (7, 1, 7)
    cp = checkpoint_state(store.manifest()).first()
    assert cp.last_end_date == D(2024, 1, 7)


def test_full_one_day_window_is_kept_and_flagged_not_split(spark):
    store = Store(spark, new_dir(spark, "store"))
    report, _ = run(spark, store, week_rows(3, "20240101"), D(2024, 1, 1), D(2024, 1, 1), threshold=2)
    r = report[(D(2024, 1, 1), D(2024, 1, 1))]
    assert (r.status, r.raw_rows, r.rows, r.truncated) == ("landed", 3, 3, True)


def test_identical_rerun_skips_everything(spark):
    store = Store(spark, new_dir(spark, "store"))
    rows = week_rows(3) + [unlock(50, "20240110")]
    _, first = run(spark, store, rows, D(2024, 1, 1), D(2024, 1, 14))
    report, again = run(spark, store, rows, D(2024, 1, 1), D(2024, 1, 14))
    assert first.windows == again.windows == 2
    assert (again.rows, again.files) == (0, 0)
    assert {r.status for r in report.values()} == {"skipped"}
    assert all(r.raw_rows is None and r.rows is None for r in report.values())


def test_recorded_split_expands_to_days_without_probing_the_parent(spark):
    store = Store(spark, new_dir(spark, "store"))
    run(spark, store, week_rows(6), D(2024, 1, 1), D(2024, 1, 7), threshold=5)
    report, summary = run(spark, store, week_rows(6), D(2024, 1, 1), D(2024, 1, 7), threshold=5)
    assert (D(2024, 1, 1), D(2024, 1, 7)) not in report
    assert len(report) == 7 and {r.status for r in report.values()} == {"skipped"}
    assert summary.windows == 7


def test_forced_split_retires_the_stored_week(spark):
    store = Store(spark, new_dir(spark, "store"))
    run(spark, store, week_rows(6), D(2024, 1, 1), D(2024, 1, 7), threshold=100)
    assert curated(store).count() == 6
    newer = [unlock(100 + i, "20240104", holder=f"n{i}") for i in range(6)]
    report, _ = run(spark, store, newer, D(2024, 1, 1), D(2024, 1, 7), threshold=5, force=True)
    assert report[(D(2024, 1, 1), D(2024, 1, 7))].status == "split"
    assert report[(D(2024, 1, 1), D(2024, 1, 7))].replaced
    assert sorted(r.holder_name for r in curated(store).collect()) == [f"n{i}" for i in range(6)]


def test_forced_refetch_with_nothing_leaves_no_live_rows(spark):
    store = Store(spark, new_dir(spark, "store"))
    run(spark, store, week_rows(3), D(2024, 1, 1), D(2024, 1, 7))
    report, _ = run(spark, store, [], D(2024, 1, 1), D(2024, 1, 7), force=True)
    r = report[(D(2024, 1, 1), D(2024, 1, 7))]
    assert (r.status, r.raw_rows, r.rows) == ("landed", 0, 0)
    assert curated(store).count() == 0


def test_resume_past_the_end_does_nothing(spark):
    store = Store(spark, new_dir(spark, "store"))
    run(spark, store, week_rows(3), D(2024, 1, 1), D(2024, 1, 14))
    report, summary = run(spark, store, week_rows(3), D(2024, 1, 1), D(2024, 1, 10), resume=True)
    assert report == {} and (summary.windows, summary.rows, summary.files) == (0, 0, 0)


def test_resumed_run_equals_a_single_run(spark):
    rows = [unlock(i, f"202401{d:02d}", holder=f"h{i % 3}", share=float(i)) for i, d in enumerate(range(1, 29))]
    whole = Store(spark, new_dir(spark, "store"))
    run(spark, whole, rows, D(2024, 1, 1), D(2024, 1, 28))
    parts = Store(spark, new_dir(spark, "store"))
    run(spark, parts, rows, D(2024, 1, 1), D(2024, 1, 14))
    run(spark, parts, rows, D(2024, 1, 1), D(2024, 1, 28), resume=True)
    assert sorted(curated(whole).collect()) == sorted(curated(parts).collect())


def test_bad_date_rows_go_to_quarantine_and_never_land(spark):
    store = Store(spark, new_dir(spark, "store"))
    rows = week_rows(2) + [unlock(90, "20240101.0"), unlock(91, ""), unlock(92, None)]
    _, summary = run(spark, store, rows, D(2024, 1, 1), D(2024, 1, 7), run_id=42)
    assert summary.rows == 2
    q = store.quarantined("bad_dates_share_float")
    assert sorted((r.pub_seq, r.reason) for r in q.collect()) == [(90, "legacy_float"), (91, "empty")]


def test_window_precedence_in_consolidation(spark):
    raw = spark.createDataFrame(
        [(1, D(2024, 1, 1), D(2024, 1, 1), 0, "K", "a", "20240101", "h", "A", 1.0, None),
         (2, D(2024, 1, 1), D(2024, 1, 7), 0, "K", "a", "20240101", "h", "A", 7.0, None),
         (3, D(2024, 1, 2), D(2024, 1, 2), 0, "K", "a", "20240101", "h", "A", 2.0, None)],
        "run_id long, window_start date, window_end date, resp_row long, ts_code string, ann_date string, "
        "float_date string, holder_name string, share_type string, float_share double, float_ratio double",
    )
    entries = [(i, "share_float", s, e, "landed", 1, 1, ts(1, i)) for i, s, e in
               [(1, D(2024, 1, 1), D(2024, 1, 1)), (2, D(2024, 1, 1), D(2024, 1, 7)), (3, D(2024, 1, 2), D(2024, 1, 2))]]
    m = manifest(spark, entries)
    assert consolidate(raw, m, "share_float", SHARE_FLOAT.keys).first().float_share == 2.0
    m2 = manifest(spark, entries[:2])
    assert consolidate(raw, m2, "share_float", SHARE_FLOAT.keys).first().float_share == 7.0
    later_fetch = consolidate(raw, manifest(spark, [entries[0], entries[2], (2, "share_float", D(2024, 1, 1), D(2024, 1, 7), "landed", 1, 1, ts(9))]),
                              "share_float", SHARE_FLOAT.keys, ["_finished_at", "window_start", "window_end", "resp_row"])
    assert later_fetch.first().float_share == 7.0
