"""Physical-plan checks: no cartesian products, no Python in batch plans, pruned scans."""

from __future__ import annotations

import re

import pytest

from eventscope.jobs import JOBS

# Jobs whose answer is a handful of global totals: a final merge of the partial
# aggregates in one partition is expected there.
GLOBAL_TOTALS = {"ingest_line_quality"}

LINE_ONLY = {
    "hot_items", "hot_items_daily", "hot_items_by_buys", "hot_categories", "hot_items_per_category",
    "top_users_by_views", "item_view_counts", "item_views_hourly", "item_behavior_counts",
    "daily_viewers", "category_funnel_daily", "hot_items_approx", "distinct_viewers_approx", "publish_behavior_feed",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_plan_shape(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name not in GLOBAL_TOTALS:
        assert "SinglePartition" not in plan
    if name in LINE_ONLY:
        assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<line:string>"}


def test_page_view_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(JOBS["hot_items"](spark, small_dir))
    assert "StringContains(line,,pv,)" in plan


@pytest.mark.parametrize("name", ["order_outcomes", "order_timeouts", "unmatched_payments"])
def test_order_events_are_dealt_by_order_and_time(spark, small_dir, name):
    """Only one summary row per order and bucket goes by order alone, and copies are combined before any shuffle."""
    plan = _plan(JOBS[name](spark, small_dir)).splitlines()
    for at, line in enumerate(plan):
        if "Exchange hashpartitioning(order_id" in line and "_bucket" not in line and "event_seq" not in line:
            assert "HashAggregate(keys=[order_id" in plan[at + 1] and "_bucket" in plan[at + 1]
        if "Scan parquet" in line:
            above = [x for x in plan[:at] if "Exchange" in x or "HashAggregate" in x]
            assert "HashAggregate" in above[-1]
