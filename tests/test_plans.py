"""Plan checks: no pair-producing joins, no Python outside the fetch stage, filters reach the
scan, and keep-last cuts hot keys before the shuffle."""

import pytest

from windfill.jobs import feed_reports as fr
from windfill.jobs import manifest_reports as mr
from windfill.jobs import runs

REPORTS = {
    **{n: getattr(fr, n) for n in [
        "dedup_keep_last", "dedup_keep_last_managers", "distinct_rows", "union_by_name", "normalize_dates",
        "repair_legacy_dates", "filter_list_status", "filter_exchanges", "filter_date_range", "project_fields",
        "window_counts", "adaptive_split", "assign_windows", "exchange_conflicts", "key_conflicts", "bad_dates",
    ]},
    **{n: getattr(mr, n) for n in [
        "live_windows", "run_summary", "running_progress", "checkpoint_state", "failed_windows", "coverage_gaps",
        "window_overlaps", "truncation_audit", "split_requests", "stale_windows", "repair_plan", "day_windows",
        "week_windows", "month_windows", "pending_windows", "window_plan", "call_budget",
    ]},
    "consolidate_fetch_order": runs.consolidate_fetch_order,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_pair_producing_join_and_no_python(spark, sf0001, name):
    plan = plan_of(REPORTS[name](spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_date_range_filter_reaches_the_scan(spark, sf0001):
    df = fr.filter_date_range(spark, sf0001)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head().metadata().apply("PushedFilters")
    assert "GreaterThanOrEqual(float_date,20210301)" in scan and "LessThanOrEqual(float_date,20210331)" in scan


def test_narrow_reports_read_only_their_columns(spark, sf0001):
    plan = plan_of(fr.normalize_dates(spark, sf0001))
    assert "ReadSchema: struct<pub_seq:bigint,ann_date:string,float_date:string>" in plan


def test_consolidation_cuts_hot_keys_before_the_shuffle(spark, sf0001):
    plan = plan_of(runs.consolidate_fetch_order(spark, sf0001))
    assert "WindowGroupLimit" in plan
