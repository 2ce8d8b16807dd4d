"""Per-key stateful stream processors with event-time timers.

The login and order jobs keep a small buffer of events per key in Spark's state
store and decide once the watermark guarantees that no earlier event can still
arrive. Each processor works on pandas frames of the new rows of a group of keys (Arrow
batches), keeps only the rows it may still need, and clears its state when the
group has nothing pending, so state stays proportional to the open keys. Rows
older than the watermark are dropped as late. Buffers and timers live in the
checkpointed state store (RocksDB), so they survive restarts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from eventscope.functions.parsing import epoch_seconds_to_ts
from eventscope.operators.sequences import BUCKET, HOME, with_time_buckets
from eventscope.streaming.ahead import StreamJob, is_ahead, with_set_aside
from eventscope.streaming.ingest import _start
from eventscope.streaming.late import LateRowLog
from eventscope.streaming.tables import write_batch

ALERTS = "alerts"
MATCHES = "matches"
OUTCOMES = "outcomes"
SUCCESSES = "successes"
TIMEOUTS = "timeouts"

#: States that the keys of a job share. A running job keeps its number.
STATE_GROUPS = 256
GROUP = "_group"

#: Seconds of a user's attempts that are decided together; an alert waits for the end of its bucket.
LOGIN_BUCKET_S = 30

IS_TIMEOUT = "status = 'timeout'"

ALERT_SCHEMA = (
    "user_id long, drain_time timestamp, event_count long, first_seq long, first_ip string, "
    "first_event_type string, first_time timestamp"
)
MATCH_SCHEMA = (
    "user_id long, begin_seq long, begin_time timestamp, begin_ip string, next_ip string, "
    "event_type string, end_time timestamp"
)
OUTCOME_SCHEMA = (
    "order_id long, create_seq long, create_time timestamp, deadline timestamp, "
    "pay_time timestamp, status string"
)


def _utc(seconds) -> pd.Series:
    return pd.to_datetime(pd.Series(seconds, dtype="float64"), unit="s", utc=True)


def _fresh(rows: Iterator[pd.DataFrame], columns: list[str], watermark_ms: int) -> pd.DataFrame:
    """Concatenate a group's new rows, dropping those behind the watermark."""
    frames = [pdf[columns] for pdf in rows]
    new = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=columns)
    return new[new["event_time"] * 1000 >= watermark_ms]


def _by_seq(event: tuple) -> tuple:
    """Sorts events by number, one without a number first."""
    return (event[0] is not None, event[0] or 0)


class GroupedProcessor(StatefulProcessor):
    """Keep the events of a group of keys and decide in one pass all that the watermark has made final.

    Each call to the state store is a round trip, which takes far longer than to decide a key. So keys share
    :data:`STATE_GROUPS` states, in which every event names its key, and a micro-batch makes a few calls per group. A
    timer is set for the first moment at which something in the group becomes final.
    """

    #: Columns of an event, those of its key first.
    COLUMNS: list[str] = []
    #: How many of them are the key.
    key_columns = 1
    BUFFER = ""
    #: Columns of a result, and which of them are times, given in seconds.
    RESULT: list[str] = []
    TIMES: list[str] = []

    def due_s(self, event: tuple) -> int:
        """The second from which on an event can lead to a result or be dropped."""
        raise NotImplementedError

    def decide(self, key: tuple, events: list[tuple], final_s: int) -> tuple[list[tuple], list[tuple]]:
        """Results of one key whose ``events`` before ``final_s`` are complete, and the events still needed."""
        raise NotImplementedError

    def frame(self, results: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(results, columns=self.RESULT)
        return found.assign(**{name: _utc(found[name]) for name in self.TIMES})

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.BUFFER)

    def arrived(self, events: list[tuple]) -> list[tuple]:
        """Rows of state that hold the new ``events`` of a micro-batch."""
        return self.packed(events)

    def packed(self, events: list[tuple]) -> list[tuple]:
        """Rows of state that hold ``events``."""
        return events

    def stored(self) -> list[tuple]:
        """The events in the state."""
        return [tuple(e) for e in self.buffer.get()]

    def wanted(self, new: pd.DataFrame) -> pd.DataFrame:
        """The new events that can matter."""
        return new

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = self.wanted(_fresh(rows, self.COLUMNS, timerValues.getCurrentWatermarkInMs()))
        if len(new):
            # A column of whole numbers with gaps comes as floats.
            new = new.assign(event_seq=pd.Series([None if pd.isna(n) else int(n) for n in new["event_seq"]], new.index, object))
            events = list(new.itertuples(index=False, name=None))
            self.buffer.appendList(self.arrived(events))
            self.handle.registerTimer(min(map(self.due_s, events)) * 1000)
        return iter([])

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        # The first timer of a micro-batch decides everything behind the watermark; another finds nothing due.
        final_s = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()) // 1000
        events = self.stored() if self.buffer.exists() else []
        if not any(self.due_s(e) <= final_s for e in events):
            return
        by_key, results, rest = {}, [], []
        for event in events:
            by_key.setdefault(event[: self.key_columns], []).append(event[self.key_columns :])
        for one, its_events in by_key.items():
            found, needed = self.decide(one, sorted(its_events, key=lambda e: (e[-1], *_by_seq(e))), final_s)
            results += found
            rest += [(*one, *event) for event in needed]
        if rest:
            self.buffer.put(self.packed(rest))
            self.handle.registerTimer(min(map(self.due_s, rest)) * 1000)
        else:
            self.buffer.clear()
        if results:
            yield self.frame(results)

    def close(self) -> None:
        pass


class LoginBucketProcessor(GroupedProcessor):
    """Gather a user's attempts of one time bucket and decide them in one pass once they are final.

    Attempts near a bucket's edge are also given to the neighbour that needs them (see
    :func:`~eventscope.operators.sequences.with_time_buckets`), so buckets are decided alone and a busy
    account is spread over many groups. A bucket is decided when no attempt that it needs can still arrive.

    The state store converts each row on its own, which takes far longer than to decide an attempt, so a row holds many.
    """

    KEYS = ["user_id", "bucket_start"]
    COLUMNS = [*KEYS, "event_seq", "ip", "event_type", "event_time"]
    key_columns = 2
    BUFFER = "attempts string"
    #: Seconds that a result may look back before and ahead after its first attempt.
    back_s = 0
    ahead_s = 0

    def __init__(self, bucket_s: int = LOGIN_BUCKET_S):
        self.bucket_s = bucket_s

    def packed(self, events):
        return [(json.dumps(events),)]

    def stored(self):
        return [tuple(attempt) for row in self.buffer.get() for attempt in json.loads(row[0])]

    def found(self, user, attempts: list[tuple], start: int, end: int) -> list[tuple]:
        """Results for ``attempts`` (by time, then number) that begin in ``[start, end)``."""
        raise NotImplementedError

    def results(self, user, attempts: list[tuple], start: int, end: int) -> pd.DataFrame | None:
        """:meth:`found` as a frame, if there is any."""
        found = self.found(user, attempts, start, end)
        return self.frame(found) if found else None

    def due_s(self, event):
        return event[1] + self.bucket_s + self.ahead_s

    def decide(self, key, events, final_s):
        if self.due_s(key) > final_s:
            return [], events
        return self.found(key[0], events, key[1], key[1] + self.bucket_s), []


class TimerDrainProcessor(LoginBucketProcessor):
    """Attempts that one timer empties from a user's buffer together.

    Every attempt sets a timer ``gap_s`` later and leaves the buffer with the first timer at or after its own
    time: the timer of the earliest attempt at most ``gap_s`` before it. More than one attempt raises an alert
    carrying the one with the lowest ``event_seq``.
    """

    RESULT = ["user_id", "drain_time", "event_count", "first_seq", "first_ip", "first_event_type", "first_time"]
    TIMES = ["drain_time", "first_time"]

    def __init__(self, gap_s: int = 2, bucket_s: int = LOGIN_BUCKET_S):
        super().__init__(bucket_s)
        self.gap_s = self.back_s = self.ahead_s = gap_s

    def found(self, user, attempts, start, end):
        drained, opener = {}, 0
        for attempt in attempts:
            while attempts[opener][3] < attempt[3] - self.gap_s:
                opener += 1
            drained.setdefault(attempts[opener][3], []).append(attempt)
        return [
            (user, t + self.gap_s, len(g), *min(g, key=_by_seq))
            for t, g in drained.items()
            if start <= t < end and len(g) > 1
        ]


class FailRunProcessor(LoginBucketProcessor):
    """A failure whose next attempt also failed, ``times`` failures in all after it, within ``within_s``."""

    RESULT = ["user_id", "begin_seq", "begin_time", "begin_ip", "next_ip", "event_type", "end_time"]
    TIMES = ["begin_time", "end_time"]

    def __init__(self, times: int = 4, within_s: int = 10, bucket_s: int = LOGIN_BUCKET_S):
        super().__init__(bucket_s)
        self.times = times
        self.within_s = self.ahead_s = within_s

    def found(self, user, attempts, start, end):
        fails = [i for i, attempt in enumerate(attempts) if attempt[2] == "fail"]
        out = []
        for k, i in enumerate(fails[: max(len(fails) - self.times, 0)]):
            seq, ip, _, begin = attempts[i]
            last = attempts[fails[k + self.times]][3]
            if start <= begin < end and fails[k + 1] == i + 1 and last - begin < self.within_s:
                out.append((user, seq, begin, ip, attempts[i + 1][1], attempts[i + 1][2], last))
        return out


class OrderTimeoutProcessor(GroupedProcessor):
    """Decide each order creation once its first later payment, or its deadline, is final.

    A creation is decided when the watermark passes either its deadline (no payment in time: ``timeout``) or
    a payment after it (the first such payment decides: ``success`` if before the deadline). A timeout carries
    no payment time. Payments that precede every pending creation and lie behind the watermark can serve
    nobody and are dropped.

    The state store converts each row on its own, so the events that a micro-batch brings are one row, in ``arrived``. The
    few that are still open after a decision get a row each, by which an open order can be found in the state.
    """

    KEYS = ["order_id"]
    COLUMNS = [*KEYS, "event_seq", "event_type", "event_time"]
    BUFFER = "order_id long, event_seq long, event_type string, event_time long, arrived string"
    RESULT = ["order_id", "create_seq", "create_time", "deadline", "pay_time", "status"]
    TIMES = ["create_time", "deadline", "pay_time"]

    def __init__(self, within_s: int = 900):
        self.within_s = within_s

    def arrived(self, events):
        return [(None, None, None, None, json.dumps(events))]

    def packed(self, events):
        return [(*event, None) for event in events]

    def stored(self):
        events = []
        for *event, arrived in self.buffer.get():
            events += [tuple(event)] if arrived is None else map(tuple, json.loads(arrived))
        return events

    def wanted(self, new):
        return new[new["event_type"].isin(["create", "pay"])]

    def due_s(self, event):
        # A payment counts from the next second on: then no other event of its second can arrive.
        return event[-1] + (self.within_s if event[-2] == "create" else 1)

    def decide(self, key, events, final_s):
        out, rest, paid = [], [], None
        for event in reversed(events):
            seq, kind, t = event
            if kind == "pay":
                paid = t if t < final_s else paid
                rest.append(event)
            elif paid is not None or t + self.within_s <= final_s:
                in_time = paid is not None and paid < t + self.within_s
                out.append((*key, seq, t, t + self.within_s, paid if in_time else None, "success" if in_time else "timeout"))
            else:
                rest.append(event)
        while rest and rest[-1][1] == "pay" and rest[-1][2] < final_s:
            rest.pop()
        return out, rest


def _run(
    events: DataFrame,
    processor: GroupedProcessor,
    schema: str,
    out_dir: str,
    tables: dict[str, str],
    checkpoint: str,
    trigger: dict | None,
    delay: str,
    max_ahead: str,
) -> StreamJob:
    """Run ``processor`` on all keys and store its rows below ``out_dir``: in each of ``tables`` those that meet its condition.

    The rows that the watermark dropped are counted in ``out_dir/late``.
    Rows without key or time are ignored and copies count once. Rows stamped more than ``max_ahead`` past their
    ``arrived_at`` (past the clock, where the feed has no such column) are set aside.
    """
    key = processor.KEYS[0]
    known = events.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
    ts = epoch_seconds_to_ts(F.col("event_time"))
    arrived = "arrived_at" if "arrived_at" in events.columns else None
    # A time beyond the timestamp range is ahead if it is positive.
    ahead = is_ahead(ts, arrived, max_ahead) | (ts.isNull() & (F.col("event_time") > 0))
    timely = (
        known.where(~ahead & ts.isNotNull())
        .withColumn("ts", ts)
        .withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(["event_seq"])
        .select(*[c for c in processor.COLUMNS if c in events.columns])
    )
    if isinstance(processor, LoginBucketProcessor):
        timely = with_time_buckets(timely, "event_time", processor.bucket_s, processor.back_s, processor.ahead_s)
        timely = timely.withColumn("bucket_start", F.col(BUCKET) * processor.bucket_s).drop(BUCKET, HOME)
    grouped = timely.withColumn(GROUP, F.pmod(F.hash(*processor.KEYS), F.lit(STATE_GROUPS)))
    results = grouped.groupBy(GROUP).transformWithStateInPandas(
        statefulProcessor=processor,
        outputStructType=schema,
        outputMode="Append",
        timeMode="EventTime",
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Results of stateful steps are computed once, however many tables they go to.
        batch = batch.persist()
        for table, condition in tables.items():
            write_batch(batch.where(condition), os.path.join(out_dir, table), batch_id)
        batch.unpersist()

    late = LateRowLog(events.sparkSession, out_dir)
    main = _start(results, per_batch, checkpoint, trigger, None)
    late.follow(main)
    return with_set_aside(main, known.where(ahead), out_dir, checkpoint, trigger)


def start_repeated_logins(
    logins: DataFrame, out_dir: str, checkpoint: str, gap_s: int = 2, delay: str = "10 seconds",
    max_ahead: str = "1 day", trigger: dict | None = None,
) -> StreamJob:
    """Repeated-login alerts: a user's attempts that one ``gap_s`` event-time timer empties together."""
    return _run(logins, TimerDrainProcessor(gap_s), ALERT_SCHEMA, out_dir, {ALERTS: "true"}, checkpoint,
                trigger, delay, max_ahead)


def start_login_fail_pattern(
    logins: DataFrame, out_dir: str, checkpoint: str, times: int = 4, within_s: int = 10,
    delay: str = "10 seconds", max_ahead: str = "1 day", trigger: dict | None = None,
) -> StreamJob:
    """The failure-run pattern matched per user in event-time order."""
    return _run(logins, FailRunProcessor(times, within_s), MATCH_SCHEMA, out_dir, {MATCHES: "true"}, checkpoint,
                trigger, delay, max_ahead)


def start_order_outcomes(
    orders: DataFrame, out_dir: str, checkpoint: str, within_s: int = 900,
    delay: str = "10 seconds", max_ahead: str = "1 day", trigger: dict | None = None,
) -> StreamJob:
    """Order success or timeout, a timeout emitted once the watermark passes the deadline."""
    return _run(orders, OrderTimeoutProcessor(within_s), OUTCOME_SCHEMA, out_dir, {OUTCOMES: "true"}, checkpoint,
                trigger, delay, max_ahead)


def start_order_timeouts(
    orders: DataFrame, out_dir: str, checkpoint: str, within_s: int = 900,
    delay: str = "10 seconds", max_ahead: str = "1 day", trigger: dict | None = None,
) -> StreamJob:
    """Only the orders not paid in time, in a table of their own."""
    return _run(orders, OrderTimeoutProcessor(within_s), OUTCOME_SCHEMA, out_dir, {TIMEOUTS: IS_TIMEOUT}, checkpoint,
                trigger, delay, max_ahead)


def start_order_outputs(
    orders: DataFrame, out_dir: str, checkpoint: str, within_s: int = 900,
    delay: str = "10 seconds", max_ahead: str = "1 day", trigger: dict | None = None,
) -> StreamJob:
    """Both outputs of the order job from one run: orders paid in time, and those that were not."""
    tables = {SUCCESSES: f"not ({IS_TIMEOUT})", TIMEOUTS: IS_TIMEOUT}
    return _run(orders, OrderTimeoutProcessor(within_s), OUTCOME_SCHEMA, out_dir, tables, checkpoint,
                trigger, delay, max_ahead)
