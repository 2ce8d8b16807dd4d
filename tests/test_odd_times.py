"""One row with a time that no timestamp can hold, or near the last one, leaves every job's other results as they are."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eventscope.plans import approx, behavior, logins, orders
from eventscope.sources.tables import BEHAVIOR_FEED, LOGIN_EVENTS, ORDER_EVENTS

START = 1_772_409_600
#: Microseconds read as seconds; the last second of the timestamp range; seconds with too many digits.
ODD_TIMES = [START * 1_000_000, 9_223_372_036_854, -9_223_372_036_854, 9_999_999_999_999_999]

LOGINS = [(k, 1, "10.0.0.1", "fail" if k < 5 else "success", START + k) for k in range(6)]
ORDERS = [(0, 1, "create", START), (1, 1, "pay", START + 60), (2, 2, "create", START), (3, 3, "pay", START)]


def _feed(times):
    stamp = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [(0, k, stamp, f"{k},{k % 2},3,pv,{t}") for k, t in enumerate(times)]


def _written(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "job",
    [logins.repeated_logins, logins.repeated_failures, logins.repeated_logins_by_ip, logins.login_fail_pattern, logins.login_fail_pattern_by_ip,
     logins.consecutive_failures, logins.login_breaches, logins.login_fail_rate_hourly, logins.login_alerts_daily],
)
def test_login_jobs(spark, scratch_dir, job):
    odd = [(100 + k, 50 + k, f"10.0.9.{k}", "fail", t) for k, t in enumerate(ODD_TIMES)]
    want = job(spark, _written(spark, scratch_dir, "login_events", LOGINS, LOGIN_EVENTS)).collect()
    got = job(spark, _written(spark, scratch_dir, "login_events", LOGINS + odd, LOGIN_EVENTS))
    assert want and {str(r) for r in want} <= {str(r) for r in got.selectExpr(*_as_text(got)).collect()} | {str(r) for r in _near(got)}


def _as_text(frame):
    return [f"cast({c} as string) as {c}" for c in frame.columns]


def _near(frame):
    """Rows whose times Python can represent."""
    times = [c for c, t in frame.dtypes if t in ("timestamp", "date")]
    return frame.where(" and ".join(f"({c} is null or year({c}) between 1 and 9998)" for c in times) or "true").collect()


@pytest.mark.parametrize(
    "job", [orders.order_outcomes, orders.late_payments, orders.order_outcomes_daily, orders.payment_latency_quantiles, orders.unmatched_payments]
)
def test_order_jobs(spark, scratch_dir, job):
    odd = [(100 + k, 50 + k, ("create", "pay")[k % 2], t) for k, t in enumerate(ODD_TIMES)]
    want = job(spark, _written(spark, scratch_dir, "order_events", ORDERS, ORDER_EVENTS)).collect()
    got = job(spark, _written(spark, scratch_dir, "order_events", ORDERS + odd, ORDER_EVENTS))
    assert got.count() <= len(want) + 2 and {str(r) for r in want} <= {str(r) for r in _near(got)}


@pytest.mark.parametrize("job", [behavior.hot_items, approx.hot_items_approx, behavior.item_views_hourly, behavior.item_behavior_counts])
def test_behavior_jobs(spark, scratch_dir, job):
    plain = [START + k for k in range(6)]
    want = job(spark, _written(spark, scratch_dir, "behavior_feed", _feed(plain), BEHAVIOR_FEED)).collect()
    got = job(spark, _written(spark, scratch_dir, "behavior_feed", _feed(plain + ODD_TIMES), BEHAVIOR_FEED))
    assert {str(r) for r in want} == {str(r) for r in _near(got)}
    assert not any(got.where(f"{c} is null").count() for c, t in got.dtypes if t == "timestamp")
