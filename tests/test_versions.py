"""Versioned tables: only changed months are written, concurrent publications both survive, and expiry
keeps what readers may still use. Rows are made up for the tests."""

import datetime as dt
import os
import threading

import pytest

from tests.helpers import D, feed, manifest, ts, unlock
from windfill.datasets import SHARE_FLOAT
from windfill.jobs.publications import publish_runs
from windfill.operators.consolidate import consolidate, publish_consolidated, upsert
from windfill.operators.landing import backfill
from windfill.operators.manifest import first_missing_day
from windfill.session import create_once, new_dir, read_text
from windfill.sources.store import Store
from windfill.streaming.consolidate import merge_batch

START, END = D(2024, 1, 1), D(2024, 3, 31)
LONG_AGO = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def store(spark):
    return Store(spark, new_dir(spark, "store"))


def land(spark, st, rows, start=START, end=END, **options):
    options = {"run_id": 1, "force": True, **options}
    return backfill(spark, st, feed(spark, rows), SHARE_FLOAT, start, end, work=new_dir(spark, "work"), **options)


def holders(st):
    return sorted(r.holder_name for r in st.curated("share_float").collect())


def files(st):
    root = st.path("curated", "share_float", "data")
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(root) for name in names}


def test_a_file_is_created_once(spark):
    path = f"{new_dir(spark, 'once')}/commit.json"
    results = []
    writers = [threading.Thread(target=lambda k=k: results.append((create_once(spark, path, str(k)), k))) for k in range(8)]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    winners = [k for created, k in results if created]
    assert len(winners) == 1 and read_text(spark, path) == str(winners[0])
    assert [n for n in os.listdir(os.path.dirname(path)) if n.endswith(".json")] == ["commit.json"]


def test_a_batch_leaves_other_months_alone(spark):
    st = store(spark)
    merge_batch(st, SHARE_FLOAT, feed(spark, [unlock(1, "20240105", holder="a"), unlock(2, "20240205", holder="b")]), 0, "s")
    before, first = files(st), st.table("share_float").version()
    merge_batch(st, SHARE_FLOAT, feed(spark, [unlock(3, "20240206", holder="c")]), 1, "s")
    second = st.table("share_float").version()
    assert first.parts["2024-01"] == second.parts["2024-01"] and first.parts["2024-02"] != second.parts["2024-02"]
    assert before.items() <= files(st).items() and holders(st) == ["a", "b", "c"]
    assert [r.holder_name for r in st.table("share_float").read(first).orderBy("holder_name").collect()] == ["a", "b"]


@pytest.mark.parametrize("day", ["20240210", "20240110"])
def test_two_writers_both_survive(spark, day):
    """The second writer publishes while the first is computing, in another month or in the same one."""
    st, other, asked = store(spark), None, []
    merge_batch(st, SHARE_FLOAT, feed(spark, [unlock(1, "20240105", holder="a")]), 0, "s")
    other = Store(spark, st.root)

    def change(version):
        asked.append(version.number)
        if len(asked) == 1:
            merge_batch(other, SHARE_FLOAT, feed(spark, [unlock(2, day, holder="b")]), 0, "t")
        held = st.table("share_float").read(version, parts=["2024-01"])
        return held.unionByName(feed(spark, [unlock(3, "20240107", holder="c")]), allowMissingColumns=True), ["2024-01"]

    st.update_curated("share_float", change)
    assert holders(st) == ["a", "b", "c"] and st.table("share_float").numbers() == [0, 1, 2]
    assert len(asked) == (2 if day.startswith("202401") else 1)


def test_expiry_keeps_what_readers_may_use(spark):
    st, table = store(spark), None
    for day, holder in enumerate("abcd", 1):
        rows = feed(spark, [unlock(day, f"2024010{day}", holder=holder)])
        table = st.table("share_float")
        st.update_curated("share_float", lambda _: (rows, None), published_at=ts(day))
    other = Store(spark, st.root).table("share_float")
    now, day = ts(4), dt.timedelta(days=1)
    # Another process retires versions but removes no files that it didn't write.
    assert other.expire(now, 2 * day)[0] == [0] and table.numbers() == [1, 2, 3] and len(files(st)) > 3
    retired, _ = table.expire(now, day)
    assert retired == [1] and table.numbers() == [2, 3] and table.expire(now, day)[0] == []
    assert [r.holder_name for r in table.read(table.version(2)).collect()] == ["c"] and holders(st) == ["d"]
    assert table.expire(now + 1000 * day, day)[0] == [2] and holders(st) == ["d"]


def test_all_runs_are_published_in_one_pass(spark):
    """Each version is what consolidation gives after its run, every row is stored once, and expiry frees
    what only the retired versions had."""
    st, days = store(spark), ["20240102", "20240109", "20240201"]
    for run in range(1, 7):
        rows = [unlock(k, day, holder=f"h{k}", share=float(run // 3)) for k, day in enumerate(days) if (run + k) % 4]
        land(spark, st, rows, start=D(2024, 1, 1 + run % 2), end=D(2024, 2, 4), run_id=run)
    publish_runs(st, "share_float")
    table, log = st.table("share_float"), st.manifest()
    versions = [table.version(number) for number in table.numbers()]
    assert len(versions) == 6 and len(os.listdir(st.path("curated", "share_float", "data"))) == 1

    def held(rows):
        return sorted((r.holder_name, r.float_share) for r in rows.collect())

    want = [held(consolidate(st.raw("share_float"), log.where(f"run_id <= {run}"), "share_float", SHARE_FLOAT.keys)) for run in range(1, 7)]
    assert [held(table.read(version)) for version in versions] == want
    assert table.count_rows(versions) == {k: len(rows) for k, rows in enumerate(want)} == {v.number: v.rows for v in versions}
    before, now = files(st), dt.datetime.fromtimestamp(versions[4].published_at, dt.timezone.utc)
    assert table.expire(now, dt.timedelta(0))[0] == [0, 1, 2, 3] and len(files(st)) < len(before)
    assert [held(table.read(version)) for version in versions[4:]] == want[4:]
    merge_batch(st, SHARE_FLOAT, feed(spark, [unlock(9, "20240301", holder="later")]), 0, "s")
    assert held(st.curated("share_float")) == sorted([*want[5], ("later", 1.0)])


def test_consolidation_keeps_streamed_rows_and_upserts_go_on(spark):
    st = store(spark)
    land(spark, st, [unlock(1, "20240102", holder="a"), unlock(2, "20240202", holder="corrected")])
    publish_consolidated(st, "share_float")
    merge_batch(st, SHARE_FLOAT, feed(spark, [unlock(3, "20240103", holder="c"), unlock(4, "20240202", holder="corrected", share=4.0)]), 0, "s")
    publish_consolidated(st, "share_float")
    assert holders(st) == ["a", "c", "corrected"]
    since = dt.datetime.now(dt.timezone.utc)
    land(spark, st, [unlock(5, "20240102", holder="e")], end=D(2024, 1, 7), run_id=2)
    for _ in range(2):
        upsert(st, "share_float", since)
        assert {r.holder_name: r.float_share for r in st.curated("share_float").collect()} == {"c": 1.0, "e": 1.0, "corrected": 4.0}


def test_first_missing_day(spark):
    def entries(*spans):
        return manifest(spark, [(k, "share_float", D(2024, 1, a), D(2024, 1, b), status, 1, 1, ts(k + 1)) for k, (a, b, status) in enumerate(spans)])

    cases = [
        ((), 3), (((1, 7, "landed"), (8, 14, "landed")), 15), (((1, 7, "landed"), (8, 9, "failed"), (10, 31, "landed")), 8),
        (((5, 9, "landed"),), 3), (((1, 31, "landed"), (4, 5, "landed")), 26), (((1, 7, "landed"), (1, 7, "split"), (1, 4, "landed")), 5),
        (((1, 2, "landed"),), 3), (((1, 20, "landed"), (2, 4, "landed"), (22, 31, "landed")), 21),
    ]
    for spans, day in cases:
        assert first_missing_day(entries(*spans), "share_float", D(2024, 1, 3), D(2024, 1, 25)) == D(2024, 1, day), spans


def test_a_failed_run_keeps_its_finished_groups(spark, monkeypatch):
    st, append, rows = store(spark), Store.append_manifest, [unlock(k, f"202401{k:02d}", holder=f"h{k}") for k in range(1, 29)]
    commits = []

    def fail_third(self, entries):
        commits.append(1)
        if len(commits) == 3:
            raise OSError("made up for the test")
        append(self, entries)

    monkeypatch.setattr(Store, "append_manifest", fail_third)
    with pytest.raises(OSError):
        land(spark, st, rows, end=D(2024, 1, 28), commit_every=1)
    monkeypatch.undo()
    assert first_missing_day(st.manifest(), "share_float", START, END) == D(2024, 1, 15)
    done = land(spark, st, rows, end=D(2024, 1, 28), run_id=2, force=False, commit_every=1)
    assert sorted(r.status for r in done.report.collect()) == ["landed", "landed", "skipped", "skipped"]
    publish_consolidated(st, "share_float")
    assert len(holders(st)) == 28
