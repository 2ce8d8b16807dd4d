"""Sliding counts of every window length against a count of each window on its own."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventscope.jobs import JOBS
from eventscope.operators import windows
from eventscope.operators.windows import sliding_counts


@pytest.mark.parametrize("span", [1, 2, 3, 12, 32, 33, 60])
def test_sliding_counts_equal_brute_force(spark, span):
    rng = random.Random(span)
    events = [(rng.choice("aaab") if rng.random() < 0.95 else None, rng.randint(-3000, 3000)) for _ in range(300)]
    frame = spark.createDataFrame(events + [("a", None)], "k string, s long").select("k", F.timestamp_seconds("s").alias("ts"))
    want = Counter((k, end * 10) for k, s in events for end in range(s // 10 + 1, s // 10 + 1 + span))
    got = sliding_counts(frame, "ts", ["k"], f"{span * 10} seconds", "10 seconds")
    rows = got.select("k", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "cnt").collect()
    assert len(rows) == len(want) and {(k, end): n for k, start, end, n in rows if end - start == span * 10} == want


def test_window_counts_shuffle_once(spark, small_dir):
    plan = JOBS["item_view_counts"](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_partitions_of_windows_are_not_merged(spark):
    events = spark.range(2_000).selectExpr("id % 500 as k", "timestamp_seconds(id * 7) as ts")
    counts = sliding_counts(events, "ts", ["k"], "1 hour", "5 minutes")
    used = counts.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_large_input_is_counted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(windows, "TASK_EVENTS", 100)
    events = spark.range(3_000).selectExpr("id % 500 as k", "timestamp_seconds(id * 7) as ts")
    counts = sliding_counts(events, "ts", ["k"], "1 hour", "5 minutes", rows=3_000)
    assert counts.select(F.spark_partition_id().alias("p")).distinct().count() == 30
