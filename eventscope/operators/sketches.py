"""Approximate aggregates with stated error bounds.

``approx_top_n_per_window`` ranks keys per sliding window from frequent-item sketches, one per slide step. A sketch
tracks a bounded number of keys and merges on the map side, so no key is ever counted exactly and a step's summary
has the same size limit however many events or keys it holds. Only the keys listed by the summaries are spread over
the windows. Steps are dealt to blocks of time, with copies of those that windows of the next block reach back to, so
that counting and ranking windows needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div
from eventscope.operators.windows import duration_micros, window_bounds

#: Keys that a sketch tracks. It then misses or adds less than 0.0035 of the events it has seen for any key.
TRACKED_KEYS = 1_024
#: Slide steps whose windows are counted in one task, as a multiple of the steps in a window.
BLOCK_WINDOWS = 4


def step_summaries(events: DataFrame, ts: str, key: str, slide: str, tracked: int = TRACKED_KEYS) -> DataFrame:
    """``step, items`` per slide step: its frequent keys as an array of ``(item, count)``.

    A sketch lists only keys that stand out from its error. A few other keys (the first and last, and some by hash) are
    listed with a count of 1, so that a step of many equally rare keys does not look empty.
    """
    step = floor_div(F.unix_micros(F.col(ts)), duration_micros(slide)).alias("step")
    some = [F.min(key), F.max(key), *[F.min_by(key, F.xxhash64(key, F.lit(seed))) for seed in range(4)]]
    found = (
        events.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
        .groupBy(step)
        .agg(F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("sketch"), F.array_distinct(F.array(*some)).alias("some"))
        .select("step", F.expr(f"approx_top_k_estimate(sketch, {tracked})").alias("frequent"), "some")
    )
    others = F.transform(F.array_except("some", "frequent.item"), lambda k: F.struct(k.alias("item"), F.lit(1).cast("bigint").alias("count")))
    return found.select("step", F.concat("frequent", others).alias("items"))


def approx_top_n_per_window(
    events: DataFrame,
    ts: str,
    key: str,
    size: str,
    slide: str,
    n: int = 3,
    tracked: int = TRACKED_KEYS,
    count_col: str = "est_count",
) -> DataFrame:
    """Top ``n`` keys per sliding window estimated from per-step summaries.

    With ``N`` the window's events and ``e = 3.5 / tracked``, every returned estimate is off by ``e * N`` at most, and
    no key left out has ``2 * e * N`` events more than a returned one. A window returns ``min(n, distinct keys)`` rows
    for ``n`` up to 3. Events without a key or time are ignored.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    span = size_us // slide_us
    block_steps = BLOCK_WINDOWS * span
    # Windows end after steps s .. s + span - 1; a block holds the windows whose last step lies in it.
    # Summaries grow when they are spread, so their small size should not lead to fewer tasks.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, last = floor_div(F.col("step"), block_steps), floor_div(F.col("step") + span - 1, block_steps)
    blocks = (
        step_summaries(events, ts, key, slide, tracked)
        .withColumn("block", F.explode(F.sequence(first, last)))
        .repartition(tasks, "block")
    )
    ends = F.sequence(
        F.greatest("step", F.col("block") * block_steps) + 1,
        F.least(F.col("step") + span, (F.col("block") + 1) * block_steps),
    )
    counted = (
        blocks.select("block", "step", F.inline("items"))
        .select("block", F.col("item").alias(key), "count", F.explode(ends).alias("end_step"))
        .groupBy("block", "end_step", key)
        .agg(F.sum("count").cast("bigint").alias(count_col))
    )
    place = F.row_number().over(Window.partitionBy("block", "end_step").orderBy(F.desc(count_col), F.asc(key)))
    start, end = window_bounds(F.col("end_step"), size_us, slide_us)
    ranked = counted.withColumn("rank", place).where((F.col("rank") <= n) & start.isNotNull() & end.isNotNull())
    return ranked.select(start.alias("window_start"), end.alias("window_end"), "rank", key, count_col)


def approx_distinct(col: str, lg_k: int = 12):
    """Distinct count from a mergeable HLL sketch with ``2 ** lg_k`` registers.

    The sketch (Apache DataSketches HLL) keeps exact hash coupons while a group
    is small and only switches to registers as it grows, so the many small
    groups of a fine-grained grouping cost a few bytes each and count almost
    exactly, while large groups have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)``. The sketches merge on the map side before the
    shuffle, so a hot group never gathers its raw values in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
