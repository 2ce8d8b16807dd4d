"""Stream jobs on small made-up inputs agree with the batch jobs when nothing is late."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time
from eventscope.plans import behavior
from eventscope.streaming import stateful

# A time after every test row but not ahead of the clock: moves the watermark past
# all test rows without being taken for a far-future glitch.
FAR_FUTURE = int(time.time()) - 3600


def _write_files(spark, rows, schema, folder, chunks=1):
    df = spark.createDataFrame(rows, schema)
    if chunks == 1:
        df.coalesce(1).write.parquet(os.path.join(folder, "part-0"))
        return
    for k in range(chunks):
        part = rows[k::chunks]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{k}"))


def _burst_logins():
    """Made-up login attempts: bursts of failures for four accounts."""
    rows, seq = [], 0
    for user, base in ((1, 1000), (2, 1003), (7, 1100)):
        for j, kind in enumerate(["fail", "fail", "success", "fail", "fail", "fail", "fail", "success"]):
            rows.append((seq, user, f"10.0.0.{j}", kind, base + j // 2))
            seq += 1
    # One account with fewer failures than a run needs.
    rows += [(seq + j, 8, "10.0.1.1", "fail", 1200 + j) for j in range(3)]
    return rows


def _feed_rows():
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    lines = [f"{u},{10 + (u * 7) % 5},1,pv,{1772409600 + 37 * u}" for u in range(200)]
    lines += ["bad line", None, "1,2,3,PV,1772409600"]
    return [(0, i, ts, line) for i, line in enumerate(lines)]


def test_a_login_run_across_time_buckets_is_found_once():
    """Made-up attempts around second 30, where one bucket ends and the next begins."""
    attempts = [(k, "10.0.0.1", "fail", 27 + k) for k in range(6)]
    runs, drains = stateful.FailRunProcessor(bucket_s=30), stateful.TimerDrainProcessor(bucket_s=30)
    found = [runs.results(1, attempts, start, start + 30) for start in (0, 30)]
    assert found[0].begin_seq.tolist() == [0, 1] and found[1] is None
    emptied = [drains.results(1, attempts, start, start + 30) for start in (0, 30)]
    counts = [dict(zip(f.first_seq, f.event_count)) for f in emptied if f is not None]
    assert counts == [{0: 3}]
