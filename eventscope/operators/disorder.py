"""How far out of order the rows of a feed arrive, and the watermark delay that would keep most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div
from eventscope.functions.timefmt import MICROS_PER_SECOND

MAX_AHEAD_S = 86_400


def lags(events: DataFrame, max_ahead_s: int = MAX_AHEAD_S) -> DataFrame:
    """``feed, lag`` for ``events(feed, arrived, t)``, with ``t`` in epoch seconds.

    The lag is what lies between a row's time and the greatest time of its feed so far (rows with equal arrival
    included), which is where a watermark without delay would stand. It is null for rows timed more than
    ``max_ahead_s`` after their arrival, which no watermark should follow.

    The running maximum has two levels: over the rows that arrived within one second, and over the maxima of all
    seconds. So no task sorts a whole feed.
    """
    arrived_us = F.unix_micros("arrived")
    placed = events.where("arrived is not null and t is not null").select(
        "feed",
        arrived_us.alias("at"),
        floor_div(arrived_us, MICROS_PER_SECOND).alias("second"),
        "t",
        F.when(F.col("t") <= floor_div(arrived_us + max_ahead_s * MICROS_PER_SECOND, MICROS_PER_SECOND), F.col("t")).alias("usable"),
    )
    within = Window.partitionBy("feed", "second").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seconds_before = Window.partitionBy("feed").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("feed", "second")
        .agg(F.max("usable").alias("newest"))
        .select("feed", "second", F.max("newest").over(seconds_before).alias("before"))
    )
    newest = F.greatest(F.max("usable").over(within), "before")
    return placed.join(before, ["feed", "second"]).select("feed", (newest - F.col("usable")).alias("lag"))


def delay_summary(lagged: DataFrame, late_after: Column) -> DataFrame:
    """One row per feed: its rows, those set aside and late, and the delays that keep 99%, 99.9% and all of them.

    ``late_after`` gives the lag in seconds beyond which a row of ``feed`` is late. Lags are counted by value first,
    so quantiles are exact without sorting rows. Feeds whose rows were all set aside are left out.
    """
    by_lag = lagged.groupBy("feed", "lag").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag") > late_after).alias("late"))
    of_feed = Window.partitionBy("feed")
    reached = F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).over(of_feed.orderBy(F.asc_nulls_first("lag")))
    counted = F.sum(F.when(F.col("lag").isNotNull(), F.col("n"))).over(of_feed)
    shares = by_lag.withColumn("reached", reached).withColumn("counted", counted)

    def delay(per_mille: int) -> Column:
        return F.min(F.when(F.col("reached") * 1000 >= F.col("counted") * per_mille, F.col("lag")))

    return (
        shares.groupBy("feed")
        .agg(
            F.max("counted").alias("counted"),
            F.coalesce(F.sum(F.when(F.col("lag").isNull(), F.col("n"))), F.lit(0)).alias("set_aside"),
            F.sum("late").alias("late"),
            delay(990).alias("delay_99"),
            delay(999).alias("delay_999"),
            F.max("lag").alias("delay_max"),
        )
        .where("counted > 0")
    )
