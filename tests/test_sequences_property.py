"""Sequence operators against brute-force matchers on random event lists.

Small time buckets make many matches straddle bucket edges, which exercises the
copying of context rows between neighbouring buckets.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventscope.operators import sequences as seq_ops

EVENTS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 7]),
        st.integers(0, 60),
        st.sampled_from(["fail", "fail", "success", "create", "pay", None]),
    ),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "event_seq long, k long, t long, kind string, ip string"


def _df(spark, events):
    rows = [(i, k, t, kind, f"ip{i}") for i, (k, t, kind) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(events):
    return [dict(seq=i, k=k, t=t, kind=kind, ip=f"ip{i}") for i, (k, t, kind) in enumerate(events)]


def _by_key(rows):
    keys = {}
    for r in sorted(rows, key=lambda r: (r["t"], r["seq"])):
        keys.setdefault(r["k"], []).append(r)
    return keys


@SETTINGS
@given(events=EVENTS, gap=st.integers(1, 4), bucket=st.integers(3, 9))
def test_timer_drain_matches_brute_force(spark, events, gap, bucket):
    rows = _rows(events)
    groups = {}
    for r in rows:
        drain = gap + min(o["t"] for o in rows if o["k"] == r["k"] and r["t"] - gap <= o["t"] <= r["t"])
        groups.setdefault((r["k"], drain), []).append(r)
    want = Counter(
        (k, d, len(g), min(x["seq"] for x in g)) for (k, d), g in groups.items() if len(g) > 1
    )
    got = seq_ops.timer_drain_groups(_df(spark, events), "k", "t", "event_seq", ["ip"], gap, bucket)
    assert Counter(tuple(r) for r in got.select("k", "drain_s", "event_count", "first_seq").collect()) == want


@SETTINGS
@given(events=EVENTS, times=st.integers(1, 4), within=st.integers(2, 12), bucket=st.integers(3, 9))
def test_strict_then_repeat_matches_brute_force(spark, events, times, within, bucket):
    want = Counter()
    for k, seq in _by_key(_rows(events)).items():
        fails = [i for i, r in enumerate(seq) if r["kind"] == "fail"]
        for n, i in enumerate(fails):
            if i + 1 < len(seq) and seq[i + 1]["kind"] == "fail" and n + times < len(fails):
                c = seq[fails[n + times]]
                if c["t"] - seq[i]["t"] < within:
                    want[(k, seq[i]["seq"], seq[i + 1]["ip"], c["t"])] += 1
    got = seq_ops.strict_then_repeat(
        _df(spark, events), "k", "t", "event_seq", F.col("kind") == "fail",
        times=times, within_s=within, carry=["ip"], bucket_s=bucket,
    )
    assert Counter(tuple(r) for r in got.select("k", "event_seq", "next_ip", "end_time_s").collect()) == want


@SETTINGS
@given(events=EVENTS, bucket=st.integers(1, 9))
def test_followed_by_matches_brute_force(spark, events, bucket):
    want = Counter()
    for k, seq in _by_key(_rows(events)).items():
        for i, r in enumerate(seq):
            if r["kind"] == "create":
                nxt = next((p for p in seq[i + 1:] if p["kind"] == "pay"), None)
                want[(k, r["seq"], nxt and nxt["t"])] += 1
    kind = F.col("kind")
    got = seq_ops.followed_by(_df(spark, events), "k", "t", "event_seq", kind == "create", kind == "pay", bucket)
    assert Counter(tuple(r) for r in got.select("k", "event_seq", "next_time_s").collect()) == want


@SETTINGS
@given(events=EVENTS, bucket=st.integers(1, 9))
def test_first_before_matches_brute_force(spark, events, bucket):
    want = Counter()
    for k, seq in _by_key(_rows(events)).items():
        has = any(r["kind"] == "create" for r in seq)
        for i, r in enumerate(seq):
            if r["kind"] == "pay":
                before = any(p["kind"] == "create" for p in seq[:i])
                want[(k, r["seq"], has, before)] += 1
    kind = F.col("kind")
    got = seq_ops.first_before(_df(spark, events), "k", "t", "event_seq", kind == "create", kind == "pay", bucket)
    assert Counter(tuple(r) for r in got.select("k", "event_seq", "has_anchor", "anchored").collect()) == want


def test_one_busy_order_is_spread_over_tasks(spark):
    """A made-up order with a creation and a payment each half minute, among quiet ones."""
    busy = [(2 * i + j, 1, 30 * i + j, ("create", "pay")[j]) for i in range(4000) for j in (0, 1)]
    quiet = [(10_000 + i, 2 + i // 2, 40_000 * (i % 2), ("create", "pay")[i % 2]) for i in range(2000)]
    rows = spark.createDataFrame(busy + quiet, "event_seq long, k long, t long, kind string")
    kind = F.col("kind")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = seq_ops.followed_by(rows, "k", "t", "event_seq", kind == "create", kind == "pay").withColumn("task", F.spark_partition_id())
        got = found.collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert all(r.next_time_s == (r.t + 1 if r.k == 1 else 40_000) for r in got) and len(got) == 5000
    shares = Counter(r.task for r in got if r.k == 1)
    assert len(shares) >= 6 and max(shares.values()) < 1500


WINDOW_EVENTS = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(0, 400)), min_size=1, max_size=120
)


@SETTINGS
@given(events=WINDOW_EVENTS, n=st.integers(1, 3))
def test_top_n_equals_brute_force(spark, events, n):
    from eventscope.operators.windows import top_n_sliding

    df = spark.createDataFrame(events, "k long, g long, s long").select(
        "k", "g", F.timestamp_seconds("s").alias("ts")
    )
    # Brute force: windows of 60 s every 10 s, ranked by count desc then key.
    counts = {}
    for k, g, s in events:
        for end in range((s // 10 + 1) * 10, (s // 10 + 7) * 10, 10):
            counts[(g, end, k)] = counts.get((g, end, k), 0) + 1
    want = Counter()
    for (g, end) in {(g, e) for g, e, _ in counts}:
        ranked = sorted(((-c, k) for (gg, e, k), c in counts.items() if (gg, e) == (g, end)))[:n]
        for r, (c, k) in enumerate(ranked, 1):
            want[(end, g, r, k, -c)] += 1
    got = top_n_sliding(df, "ts", "k", "60 seconds", "10 seconds", n, "c", ["g"])
    rows = got.select(F.unix_seconds("window_end"), "g", "rank", "k", "c").collect()
    assert Counter(tuple(r) for r in rows) == want
