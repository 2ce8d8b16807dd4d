"""Event counts per key over epoch-aligned sliding (or tumbling) windows.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since the
epoch; an event falls in ``size / slide`` windows and empty windows give no row.

Instead of copying every event into each of its windows, time is cut into blocks as
long as a window. The windows that end in a block reach back into the block before it
and no further, so each event counts in two blocks: one row per key and block holds the
counts of the slide steps of both, and the windows are sums over neighbouring steps of that row. Counting
needs one shuffle, of narrow rows; a very hot key is spread over its blocks. Told how many rows its events come from,
counting takes as many shuffle partitions as keep the memory of a task level, however large the input. Otherwise that
memory follows from ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div
from eventscope.functions.timefmt import MICROS_PER_SECOND

MOST_PLACES = 32
#: Events that one task counts, at a few hundred bytes each.
TASK_EVENTS = 250_000

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
    "week": 7 * 86_400 * MICROS_PER_SECOND,
}


def duration_micros(text: str) -> int:
    """Parse a duration such as ``"5 minutes"`` or ``"1 hour"`` into microseconds."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unknown duration unit in {text!r}")
    return int(float(amount) * _UNITS[unit])


def step_counts(
    events: DataFrame, ts: str, keys: Sequence[str], slide_us: int, count_col: str = "cnt"
) -> DataFrame:
    """Count events per key and slide step ``floor(ts / slide)``."""
    step = floor_div(F.unix_micros(F.col(ts)), slide_us).alias("step")
    return (
        events.where(F.col(ts).isNotNull())
        .groupBy(*keys, step)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def window_bounds(end_step: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """Start and end of the window that ends with a slide step; null where a bound is no timestamp.

    An event near either end of the timestamp range is counted in those of its windows that can be named.
    """
    end_us = F.try_multiply(end_step, F.lit(slide_us))
    return F.timestamp_micros(F.try_subtract(end_us, F.lit(size_us))), F.timestamp_micros(end_us)


def window_counts(
    events: DataFrame, ts: str, keys: Sequence[str], span: int, slide_us: int, count_col: str, rows: int = 0
) -> DataFrame:
    """Count events per key and window of ``span`` slide steps: ``keys..., end_step, count_col``.

    ``rows`` is the most events there can be, such as the rows of the table they come from, where that is known.

    Windows of more than ``MOST_PLACES`` steps would make the rows of blocks too wide: there, the count of each step is
    copied into the windows that hold it.
    """
    if span == 1 or span > MOST_PLACES:
        steps = step_counts(events, ts, keys, slide_us, count_col)
        if span == 1:
            return steps.withColumn("end_step", F.col("step") + 1).drop("step")
        ends = F.explode(F.sequence(F.col("step") + 1, F.col("step") + span)).alias("end_step")
        return steps.select(*keys, ends, count_col).groupBy(*keys, "end_step").agg(F.sum(count_col).cast("bigint").alias(count_col))
    timed = events.where(F.col(ts).isNotNull()).select(*keys, floor_div(F.unix_micros(F.col(ts)), slide_us).alias("step"))
    own_block = floor_div(F.col("step"), span)
    # Places 0 to span - 1 of a block's row are the steps of the block before it, the next ones its own.
    place = (F.col("step") - own_block * span).cast("int")
    copies = F.array(
        F.struct(own_block.alias("block"), (place + span).alias("place")), F.struct((own_block + 1).alias("block"), place.alias("place"))
    )
    steps = [F.count_if(F.col("place") == k).alias(f"_step_{k}") for k in range(1, 2 * span)]
    # Blocks are mostly zeros, which compress well: Spark would merge partitions by their shuffled size into tasks whose
    # windows take many times that memory. A number given here keeps the partitions apart.
    partitions = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_EVENTS))
    placed = timed.select(*keys, F.inline(copies)).repartition(partitions, *keys, "block")
    blocks = placed.groupBy(*keys, "block").agg(*steps)
    windows = [
        F.struct(
            (F.col("block") * span + k).alias("end_step"),
            reduce(add, [F.col(f"_step_{place}") for place in range(k, k + span)]).alias(count_col),
        )
        for k in range(1, span + 1)
    ]
    return blocks.select(*keys, F.inline(F.array(*windows))).where(F.col(count_col) > 0)


def sliding_counts(
    events: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: str,
    slide: str,
    count_col: str = "cnt",
    rows: int = 0,
) -> DataFrame:
    """Count events per key and sliding window.

    Returns ``keys..., window_start, window_end, count_col`` with one row per key
    and window holding at least one event. ``rows`` is as in :func:`window_counts`.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    span = size_us // slide_us
    windows = window_counts(events, ts, keys, span, slide_us, count_col, rows)
    start, end = window_bounds(F.col("end_step"), size_us, slide_us)
    return windows.where(start.isNotNull() & end.isNotNull()).select(
        *keys,
        start.alias("window_start"),
        end.alias("window_end"),
        F.col(count_col).cast("bigint").alias(count_col),
    )


def top_n_sliding(
    events: DataFrame,
    ts: str,
    key: str,
    size: str,
    slide: str,
    n: int = 3,
    count_col: str = "cnt",
    partition_by: Sequence[str] = (),
    rows: int = 0,
) -> DataFrame:
    """Exact top ``n`` keys per sliding window (and optional extra grouping).

    Returns ``window_start, window_end, partition_by..., rank, key, count_col``;
    ties go to the smaller key.

    The ranking keeps ``n`` rows per group before its shuffle. ``rows`` is as in :func:`window_counts`.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    span = size_us // slide_us
    group = list(partition_by)
    start, end = window_bounds(F.col("end_step"), size_us, slide_us)
    counts = window_counts(events, ts, [*group, key], span, slide_us, count_col, rows).where(start.isNotNull() & end.isNotNull())
    w = Window.partitionBy(*group, "end_step").orderBy(F.desc(count_col), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        start.alias("window_start"),
        end.alias("window_end"),
        *group,
        "rank",
        key,
        count_col,
    )
