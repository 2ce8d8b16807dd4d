"""Top-N per sliding window on a stream, each window ranked once when it closes.

Events are counted per key and slide step, once each, whatever the number of windows that hold them. The counts are stored
(:mod:`~eventscope.streaming.steps`) and put together when the newest event time seen, less the allowed delay, passes a
window's end. An event that comes later still counts in those of its windows that are open. How many came too late is kept
as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventscope.functions.arith import floor_div
from eventscope.operators import ingest
from eventscope.operators.report import ranking_report
from eventscope.operators.topn import top_n_per_window
from eventscope.operators.windows import duration_micros
from eventscope.streaming.ahead import StreamJob, is_ahead, with_set_aside
from eventscope.streaming.ingest import _start
from eventscope.streaming.late import LATE
from eventscope.streaming.steps import STEP_DAY, StepCounts, window_counts
from eventscope.streaming.tables import BATCH_COL, one_per_core, read_table, write_batch

RANKED = "ranked"
REPORTS = "reports"
CLOCK = T.StructType([T.StructField(BATCH_COL, T.LongType()), T.StructField("newest", T.LongType())])


def start_ranked_windows(
    events: DataFrame,
    key: str,
    count_col: str,
    out_dir: str,
    checkpoint: str,
    size: str,
    slide: str,
    delay: str,
    n: int = 3,
    ts: str = "ts",
    trigger: dict | None = None,
    name: str | None = None,
    report_time_shift: str | None = None,
) -> StreamingQuery:
    """Rank each closed window's keys and append the top ``n`` to ``out_dir/ranked``.

    A window closes with the first micro-batch that brings an event ``delay`` or more past its end, and counts what came
    up to then. ``out_dir/late`` gets, per micro-batch, the events that came too late for all of their windows
    (``dropped``) and for some of them (``partly``).

    With ``report_time_shift`` (e.g. ``"0 seconds"``) the printable ranking block
    of every closed window is also written, as text, to ``out_dir/reports``; the
    time line shows the window end plus the shift.
    """
    size_us, slide_us, delay_us = duration_micros(size), duration_micros(slide), duration_micros(delay)
    span = size_us // slide_us
    store = StepCounts(os.path.join(out_dir, "steps"), key, events.schema[key].dataType.simpleString(), slide_us)

    def clock(batch_id: int) -> str:
        return os.path.join(out_dir, f"_clock-{batch_id % 2}")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        at = F.unix_micros(F.col(ts))
        known = batch.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
        steps = known.groupBy(key, floor_div(at, slide_us).alias("step")).agg(F.count(F.lit(1)).alias("cnt"), F.max(at).alias("newest"))
        steps = one_per_core(steps).persist()
        before = read_table(spark, clock(batch_id - 1), CLOCK).where(F.col(BATCH_COL) == batch_id - 1).first()
        before = before.newest if before else None
        # Numbers of the last closed window's end before this micro-batch and after it.
        closed = -(1 << 62) if before is None else (before - delay_us) // slide_us
        gone, some = F.col("step") + span <= closed, (F.col("step") < closed) & (F.col("step") + span > closed)
        late = [F.coalesce(F.sum(F.when(c, F.col("cnt"))), F.lit(0)).alias(name) for c, name in ((gone, "dropped"), (some, "partly"))]
        seen = steps.agg(F.max("newest").alias("newest"), *late).first()
        newest = max((t for t in (before, seen.newest) if t is not None), default=None)
        store.add(steps.where(~gone), batch_id)
        steps.unpersist()
        write_batch(spark.createDataFrame([(seen.dropped, seen.partly)], "dropped long, partly long"), os.path.join(out_dir, LATE), batch_id)
        closing = closed if newest is None else max(closed, (newest - delay_us) // slide_us)
        if closing > closed:
            step = F.col("step")
            days = [store.day(F.lit(s)) for s in (closed - span, closing)]
            stored = store.read(spark, batch_id).where(F.col(STEP_DAY).between(*days) & (step >= closed - span + 1) & (step < closing))
            counts = window_counts(stored, key, size_us, slide_us, count_col, F.col("end_step").between(closed + 1, closing))
            rank(counts, batch_id)
        spark.createDataFrame([(batch_id, newest)], CLOCK).write.mode("overwrite").parquet(clock(batch_id))

    def rank(counts: DataFrame, batch_id: int) -> None:
        ranked = top_n_per_window(counts, key, count_col, n).select("window_start", "window_end", "rank", key, count_col)
        ranked = one_per_core(ranked).persist()
        write_batch(ranked, os.path.join(out_dir, RANKED), batch_id)
        if report_time_shift is not None:
            shown = F.col("window_end") + F.expr(f"INTERVAL {report_time_shift}")
            reports = ranking_report(ranked, key, count_col, shown).orderBy("window_end")
            reports.select("report").write.mode("overwrite").text(
                os.path.join(out_dir, REPORTS, f"{BATCH_COL}={batch_id}")
            )
        ranked.unpersist()

    return _start(events, per_batch, checkpoint, trigger, name)


def start_hot_items(
    feed: DataFrame, out_dir: str, checkpoint: str, n: int = 3, delay: str = "1 millisecond",
    max_ahead: str = "1 day", trigger: dict | None = None, reports: bool = True,
) -> StreamJob:
    """Hot items on the behaviour stream: windows close 1 ms after their end, by event time; late views are dropped.

    Views stamped more than ``max_ahead`` after their message reached the topic are set aside.
    """
    ahead = is_ahead(F.col("ts"), "kafka_ts", max_ahead)
    views = ingest.page_views(feed, keep=["kafka_ts"]).where(~ahead).drop("kafka_ts")
    main = start_ranked_windows(
        views, "item_id", "view_count", out_dir, checkpoint, "1 hour", "5 minutes", delay, n,
        trigger=trigger, report_time_shift="0 seconds" if reports else None,
    )
    aside = ingest.page_views(feed, keep=ingest.FEED_COLUMNS).where(ahead).select(*ingest.FEED_COLUMNS)
    return with_set_aside(main, aside, out_dir, checkpoint, trigger)


def start_top_traffic(
    lines: DataFrame, out_dir: str, checkpoint: str, n: int = 3, delay: str = "10 seconds",
    max_ahead: str = "1 day", trigger: dict | None = None, reports: bool = True,
    key: str = "ip", arrived: str | None = None,
) -> StreamJob:
    """Top client IPs (or with ``key="url"`` URLs) on arriving log lines.

    A window counts every line that arrives before one timed 10 s past the window's end. Lines shipped twice
    are recognised by a step whose watermark stays a whole window (1 minute) further behind, as it drops older
    lines. Requests stamped more than ``max_ahead`` past ``arrived``
    (past the clock, if the lines carry no arrival time) are set aside.
    """
    place = ["log_file", "line_no", *([arrived] if arrived else [])]
    ahead = is_ahead(F.col("ts"), arrived, max_ahead)
    requests = (
        ingest.parse_access_log(lines, place)
        .where(F.col("valid") & ~ahead)
        .select("log_file", "line_no", key, "ts")
        .withWatermark("ts", f"{(duration_micros(delay) + duration_micros('1 minute')) // 1000} milliseconds")
        .dropDuplicatesWithinWatermark(["log_file", "line_no"])
    )
    main = start_ranked_windows(
        requests, key, "request_count", out_dir, checkpoint, "1 minute", "5 seconds", delay, n,
        trigger=trigger, report_time_shift="9.999 seconds" if reports else None,
    )
    aside = ingest.parse_access_log(lines, [*place, "line"]).where(F.col("valid") & ahead).select(*place, "line")
    return with_set_aside(main, aside, out_dir, checkpoint, trigger)


def start_top_urls(
    lines: DataFrame, out_dir: str, checkpoint: str, n: int = 3, trigger: dict | None = None
) -> StreamJob:
    """Top URLs on log lines that carry the time a collector received them."""
    return start_top_traffic(
        lines, out_dir, checkpoint, n, trigger=trigger, reports=False, key="url", arrived="arrived_at"
    )
