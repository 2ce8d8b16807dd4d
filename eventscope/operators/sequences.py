"""Per-key event-sequence operators: timer drains, strict-next runs and followed-by.

All order each key's events by ``(time, seq)``. Timer drains and runs look a bounded distance back or forward in
time. Partitioning by the key alone would put every event of a hot key (a shared account, a crawler) into one
sorted task, so their events are partitioned by ``(key, time bucket)`` instead. An event close enough to a bucket
edge to be needed as context by the neighbouring bucket is copied into it; every result is then taken only from
the event's own ("home") bucket. With buckets much longer than the look-around horizon almost no event is
copied, and the largest sorted group is one key's events of one bucket.

``followed_by`` and ``first_before`` have no horizon (a payment may come days later). They work on two levels: each
bucket is scanned alone, and one summary row per bucket is scanned per key, which carries what lies in other buckets
to where it is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div

HOME = "_home"
BUCKET = "_bucket"

# Time bucket of the look-around operators. One minute keeps even a key holding a
# third of all events to a small slice per task (a week has 10,080 buckets), while
# the copies made for a 2 s or 10 s horizon stay a small fraction of the rows.
DEFAULT_BUCKET_S = 60


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` value where rows sharing ``key`` are exact copies.

    Because copies are identical, a ``distinct`` over the row is the same as one
    row per key; unlike keeping the first row per key it runs as a hash aggregate
    (no sort), with map-side combining, so even a row delivered a great many times
    collapses before the shuffle. ``key`` documents which column identifies a row.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


def with_time_buckets(
    df: DataFrame, time_s: str, bucket_s: int, back_s: int = 0, ahead_s: int = 0
) -> DataFrame:
    """Assign each row to its home bucket and copy it to neighbours that need it.

    A home row at time ``t`` may need every row in ``[t - back_s, t + ahead_s]``;
    a row at ``s`` is therefore placed in all buckets from
    ``floor((s - ahead_s) / bucket_s)`` to ``floor((s + back_s) / bucket_s)``.
    Adds ``_bucket`` and the boolean ``_home``.
    """
    t = F.col(time_s)
    first = floor_div(t - F.lit(ahead_s), bucket_s)
    last = floor_div(t + F.lit(back_s), bucket_s)
    return df.withColumn(BUCKET, F.explode(F.sequence(first, last))).withColumn(
        HOME, F.col(BUCKET) == floor_div(t, bucket_s)
    )


def timer_drain_groups(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    first_fields: Sequence[str],
    gap_s: int = 2,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Group events the way a per-key event-time timer of ``gap_s`` drains a buffer.

    Every event sets a timer at ``time + gap_s`` and joins its key's buffer; an
    event is emptied out by the earliest timer at or after its own time, so
    ``drain = gap_s + min(time of the key's events in [time - gap_s, time])``.
    Events of a key with the same drain form a group. Returns one row per group
    with more than one event: ``key, drain_s, event_count`` and, for the event
    with the lowest ``seq``, ``first_seq`` and ``first_<field>`` for each field.
    """
    w = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(time_s))
        .rangeBetween(-gap_s, Window.currentRow)
    )
    drained = (
        with_time_buckets(events, time_s, bucket_s, back_s=gap_s)
        .withColumn("drain_s", F.min(time_s).over(w) + F.lit(gap_s))
        .where(HOME)
    )
    first = F.min(F.struct(F.col(seq).alias("seq"), *[F.col(f) for f in first_fields]))
    groups = (
        drained.groupBy(key, "drain_s")
        .agg(F.count(F.lit(1)).alias("event_count"), first.alias("first"))
        .where(F.col("event_count") > 1)
    )
    return groups.select(
        key,
        "drain_s",
        "event_count",
        F.col("first.seq").alias("first_seq"),
        *[F.col(f"first.{f}").alias(f"first_{f}") for f in first_fields],
    )


def strict_then_repeat(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    is_hit: Column,
    times: int = 4,
    within_s: int = 10,
    carry: Sequence[str] = (),
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Match ``a`` hit, then the very next event ``b`` also a hit, then more hits.

    Per key in ``(time, seq)`` order, a match starts at a hit ``a`` whose
    immediately following event ``b`` (of any kind) is a hit, and ends at the
    ``times``-th hit after ``a`` (``c``; other events may lie between), with
    ``time(c) - time(a) < within_s``. With ``times == 1`` the match is the adjacent
    pair itself. Matches may overlap: every qualifying ``a`` gives one row.

    Returns the rows of ``a`` with ``next_<f>`` (b's value) for each column in
    ``carry``, ``next_time_s``, ``end_time_s`` and ``end_seq`` (c's time and seq).
    """
    if times < 1:
        raise ValueError("times must be at least 1")
    w = Window.partitionBy(key, BUCKET).orderBy(F.col(time_s), F.col(seq))
    staged = with_time_buckets(events, time_s, bucket_s, ahead_s=within_s).withColumn(
        "_hit", F.coalesce(is_hit, F.lit(False))
    )
    nexts = [F.lead(f, 1).over(w).alias(f"next_{f}") for f in carry]
    with_next = staged.select(
        "*",
        F.lead("_hit", 1).over(w).alias("_next_hit"),
        F.lead(time_s, 1).over(w).alias("next_time_s"),
        *nexts,
    )
    hits = with_next.where("_hit")
    ends = {"end_time_s": F.lead(time_s, times).over(w), "end_seq": F.lead(seq, times).over(w)}
    matched = hits.withColumns(ends).where(
        F.col(HOME)
        & F.col("_next_hit")
        & ((F.col("end_time_s") - F.col(time_s)) < F.lit(within_s))
    )
    return matched.drop("_hit", "_next_hit", HOME, BUCKET)


def next_within(
    anchors: DataFrame,
    targets: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    carry: Sequence[str] = (),
    within_s: int = 10,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Anchors followed by a target of the same key less than ``within_s`` later.

    Both frames hold ``key``, ``time_s`` and ``seq``; "followed" is strict in ``(time, seq)`` order.
    The struct column ``target`` holds the first such target's time, seq and ``carry``.
    """
    rows = anchors.withColumn("_anchor", F.lit(True)).unionByName(
        targets.select(key, time_s, seq, F.struct(time_s, seq, *carry).alias("target")), allowMissingColumns=True
    )
    later_rows = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(time_s).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = with_time_buckets(rows, time_s, bucket_s, ahead_s=within_s).withColumn(
        "target", F.min("target").over(later_rows)
    )
    soon = F.col(f"target.{time_s}") - F.col(time_s) < F.lit(within_s)
    return found.where(F.col(HOME) & F.col("_anchor") & soon).drop("_anchor", HOME, BUCKET)


def _placed_in_buckets(events: DataFrame, key: str, time_s: str, bucket_s: int) -> DataFrame:
    return events.where(F.col(key).isNotNull()).withColumn(BUCKET, floor_div(F.col(time_s), bucket_s))


def followed_by(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    is_anchor: Column,
    is_target: Column,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """For every anchor event, the time of the first target event after it, same key.

    Order is ``(time, seq)``; "after" is strict, so a target with an equal time but a lower ``seq`` comes before
    the anchor. One target may follow several anchors. Returns the anchor rows with ``next_time_s`` (null when no
    target follows). Rows without a key take no part.

    Both levels scan backwards with a running ``min``: over the rows of one bucket, and over the first targets of
    the key's buckets for anchors that no target follows in their own.
    """
    rows = _placed_in_buckets(events.where(is_anchor | is_target), key, time_s, bucket_s)
    target_time = F.when(is_target, F.col(time_s))
    later_rows = (
        Window.partitionBy(key, BUCKET)
        .orderBy(F.col(time_s).desc(), F.col(seq).desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_buckets = Window.partitionBy(key).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, BUCKET)
        .agg(F.min(target_time).alias("_first"))
        .select(key, BUCKET, F.min("_first").over(later_buckets).alias("_carried"))
    )
    return (
        rows.withColumn("next_time_s", F.min(target_time).over(later_rows))
        .where(is_anchor)
        .join(carried, [key, BUCKET])
        .select(*events.columns, F.coalesce("next_time_s", "_carried").alias("next_time_s"))
    )


def first_before(
    events: DataFrame,
    key: str,
    time_s: str,
    seq: str,
    is_anchor: Column,
    is_target: Column,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """For every target event, whether an anchor of the same key comes before it.

    Returns the target rows with ``has_anchor`` (the key has any anchor) and ``anchored`` (some anchor precedes
    the target in ``(time, seq)`` order). Rows without a key take no part.
    """
    rows = _placed_in_buckets(events.where(is_anchor | is_target), key, time_s, bucket_s)
    anchor = F.coalesce(is_anchor, F.lit(False))
    earlier_rows = Window.partitionBy(key, BUCKET).orderBy(time_s, seq).rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(key)
    earlier_buckets = whole_key.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(key, BUCKET)
        .agg(F.max(anchor).alias("_any"))
        .select(key, BUCKET, F.max("_any").over(whole_key).alias("has_anchor"), F.max("_any").over(earlier_buckets).alias("_carried"))
    )
    anchored = F.coalesce("_before", F.lit(False)) | F.coalesce("_carried", F.lit(False))
    return (
        rows.withColumn("_before", F.max(anchor).over(earlier_rows))
        .where(is_target)
        .join(carried, [key, BUCKET])
        .select(*events.columns, "has_anchor", anchored.alias("anchored"))
    )
