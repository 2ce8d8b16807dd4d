"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventscope.plans import approx, behavior_sql, orders, orders_sql, traffic_sql
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]


def _check_top(approx_rows, exact_rows, key_pos, n=3):
    """approx_rows: (window_end, rank, key, est); exact_rows: (window_end, key, count)."""
    exact = defaultdict(dict)
    for end, key, cnt in exact_rows:
        exact[end][key] = cnt
    got = defaultdict(list)
    for end, rank, key, est in approx_rows:
        got[end].append((rank, key, est))
    assert set(got) == set(exact)
    for end, rows in got.items():
        counts = exact[end]
        total = sum(counts.values())
        ordered = sorted(counts.values(), reverse=True)
        c3 = ordered[min(n, len(ordered)) - 1]
        assert len(rows) == min(n, len(counts))
        assert sorted(r[0] for r in rows) == list(range(1, len(rows) + 1))
        assert len({r[1] for r in rows}) == len(rows)
        by_rank = sorted(rows)
        for (_, a_key, a_est), (_, b_key, b_est) in zip(by_rank, by_rank[1:]):
            assert (a_est, -0) >= (b_est, 0) and (a_est > b_est or a_key < b_key)
        for _, key, est in rows:
            assert abs(est - counts[key]) <= 0.005 * total
            assert counts[key] >= c3 - 0.01 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_items_approx_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    df = approx.hot_items_approx(spark, d)
    got = df.select(F.unix_micros("window_end"), "rank", "item_id", "est_count").collect()
    exact = duck(d).sql(
        f"SELECT epoch_us(window_end), item_id, view_count FROM ({behavior_sql.ITEM_VIEW_COUNTS_SQL})"
    ).fetchall()
    _check_top(got, exact, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_traffic_ip_approx_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    df = approx.top_traffic_ip_approx(spark, d)
    got = df.select(F.unix_micros("window_end"), "rank", "ip", "est_count").collect()
    exact = duck(d).sql(
        f"SELECT epoch_us(window_end), ip, request_count FROM ({traffic_sql.IP_REQUEST_COUNTS_SQL})"
    ).fetchall()
    _check_top(got, exact, 2)


def _check_distinct(got: dict, want: dict):
    assert set(got) == set(want)
    errors = [abs(got[k] - v) / v for k, v in want.items()]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert min(got.values()) >= 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_viewers_approx_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    df = approx.distinct_viewers_approx(spark, d)
    got = {(i, day): v for i, day, v in df.select("item_id", F.unix_date("day"), "est_viewers").collect()}
    exact = duck(d).sql(
        "SELECT item_id, CAST(day - DATE '1970-01-01' AS INTEGER), viewers "
        f"FROM ({behavior_sql.DISTINCT_VIEWERS_EXACT_SQL})"
    ).fetchall()
    want = {(i, day): v for i, day, v in exact}
    _check_distinct(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_clients_hourly_approx_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = approx.distinct_clients_hourly_approx(spark, d).collect()
    exact = duck(d).sql(traffic_sql.DISTINCT_CLIENTS_HOURLY_EXACT_SQL).fetchall()
    assert {(r.hour, r.url): r.requests for r in rows} == {(h, u): n for h, u, n, _ in exact}
    _check_distinct(
        {(r.hour, r.url): r.est_clients for r in rows}, {(h, u): c for h, u, _, c in exact}
    )


def _nearest_rank(values, q):
    q = min(max(q, 0.0), 1.0)
    idx = max(1, math.ceil(q * len(values)))
    return values[idx - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_latency_quantiles_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lat = defaultdict(list)
    for day, latency in duck(d).sql(orders_sql.SUCCESS_LATENCIES_SQL).fetchall():
        lat[day].append(latency)
    rows = orders.payment_latency_quantiles(spark, d).collect()
    assert {r.day for r in rows} == set(lat)
    for r in rows:
        values = sorted(lat[r.day])
        assert r.successes == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _nearest_rank(values, q - 0.01) <= got <= _nearest_rank(values, q + 0.01)


def test_windows_of_more_keys_than_a_sketch_tracks(spark):
    """Made-up events: one step of equally rare keys, one with three frequent ones among many."""
    from eventscope.operators.sketches import approx_top_n_per_window

    flat = spark.range(20_000).selectExpr("id as k", "timestamp_seconds(id % 10) as ts")
    spread = "case when id % 10 < 3 then id % 10 when id % 10 < 5 then 1 else id end"
    mixed = spark.range(40_000).selectExpr(f"{spread} as k", "timestamp_seconds(600 + id % 10) as ts")
    events = flat.union(mixed).union(spark.createDataFrame([(None, None)], "k long, ts timestamp"))
    rows = approx_top_n_per_window(events, "ts", "k", "60 seconds", "10 seconds").collect()
    ends = {(r.window_end.timestamp(), r["rank"]): (r.k, r.est_count) for r in rows}
    assert len(ends) == len(rows) == 12 * 3
    for (end, rank), (k, count) in ends.items():
        if end > 600:
            want = 12_000 if rank == 1 else 4_000
            assert (k == 1) == (rank == 1) and k < 3 and abs(count - want) <= 0.005 * 40_000
        else:
            assert 1 <= count <= 0.005 * 20_000


def test_approximate_rankings_count_no_key_exactly(spark, medium_dir):
    plan = approx.hot_items_approx(spark, medium_dir)._jdf.queryExecution().optimizedPlan().toString()
    first = plan.split("Aggregate")[-1]
    assert "approx_top_k_accumulate" in first and "item_id" not in first.split("]")[0]
