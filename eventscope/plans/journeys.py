"""Jobs over each user's path through the shop: visits, purchase journeys and item-to-item moves.

A shared account or a crawler can make a large part of all events, so no job sorts the raw events of
one user. Events are first reduced to short time cells, and only the cells, whose number depends on the
time span and not on the traffic, are put in order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div
from eventscope.operators import ingest
from eventscope.operators.topn import top_n
from eventscope.plans.behavior import BEHAVIOR_CODES
from eventscope.sources.tables import behavior_feed

IDLE_S = 1_800
MOVE_CELL_S = 60


def timed_events(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid events with an event time, which ``t`` holds in epoch seconds."""
    parsed = ingest.parse_behavior(feed, keep or []).where(F.col("valid") & F.col("ts").isNotNull())
    return parsed.select(*(keep or []), "user_id", "item_id", "behavior", F.col("epoch_seconds").alias("t"))


def sessions_from(events: DataFrame, idle_s: int = IDLE_S) -> DataFrame:
    """Visits of ``user_id`` in ``events(user_id, item_id, behavior, t)``, split by ``idle_s`` idle seconds.

    Events within one cell of ``idle_s`` seconds are always closer than that and so belong to one visit:
    visits are chains of cells, found from the first and last time of each.
    """
    counts = [F.count_if(F.col("behavior") == code).alias(code) for code in BEHAVIOR_CODES]
    items = events.groupBy("user_id", floor_div(F.col("t"), idle_s).alias("cell"), "item_id").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("events"), *counts
    )
    in_order = Window.partitionBy("user_id").orderBy("cell")
    idle = F.col("first_t") - F.lag("last_t").over(in_order)
    cells = (
        items.groupBy("user_id", "cell")
        .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
        .withColumn("opens", F.when(idle.isNull() | (idle >= idle_s), F.col("first_t")))
        .select("user_id", "cell", F.max("opens").over(in_order).alias("session"))
    )
    per_item = (
        items.join(cells, ["user_id", "cell"])
        .groupBy("user_id", "session", "item_id")
        .agg(F.max("last_t").alias("last_t"), *[F.sum(c).alias(c) for c in ["events", *BEHAVIOR_CODES]])
    )
    return per_item.groupBy("user_id", "session").agg(
        F.timestamp_seconds(F.max("last_t")).alias("session_end"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("items"),
        *[F.sum(c).alias(c) for c in BEHAVIOR_CODES],
    ).select(
        "user_id", F.timestamp_seconds("session").alias("session_start"), "session_end", "events", "items", *BEHAVIOR_CODES
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user, separated by 30 idle minutes, with what each viewed, carted, saved and bought."""
    return sessions_from(timed_events(behavior_feed(spark, data_dir)))


def journeys_from(events: DataFrame) -> DataFrame:
    """For each purchase in ``events``, the buyer's views and cart adds of the item since buying it before.

    Views and cart adds are counted per second, and each second belongs to the first purchase at or after it.
    """
    pair = ["user_id", "item_id"]
    seconds = (
        events.where(F.col("behavior").isin("pv", "cart", "buy"))
        .groupBy(*pair, "t")
        .agg(*[F.count_if(F.col("behavior") == code).alias(code) for code in ("pv", "cart", "buy")])
    )
    from_here = Window.partitionBy(*pair).orderBy(F.desc("t"))
    next_buy = F.min(F.when(F.col("buy") > 0, F.col("t"))).over(from_here)
    viewed = F.when(F.col("pv") > 0, F.col("t"))
    journeys = (
        seconds.withColumn("buy_t", next_buy)
        .where("buy_t is not null")
        .groupBy(*pair, "buy_t")
        .agg(
            F.sum("pv").alias("views"),
            F.sum("cart").alias("carts"),
            F.timestamp_seconds(F.min(viewed)).alias("first_view_time"),
            F.timestamp_seconds(F.max(viewed)).alias("last_view_time"),
        )
    )
    buys = events.where("behavior = 'buy'").withColumnRenamed("t", "buy_t")
    return buys.join(journeys, [*pair, "buy_t"]).select(
        "kafka_partition", "kafka_offset", *pair, F.timestamp_seconds("buy_t").alias("buy_time"),
        "views", "carts", "first_view_time", "last_view_time",
    )


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, how often and since when the buyer had viewed and carted the item."""
    return journeys_from(timed_events(behavior_feed(spark, data_dir), ["kafka_partition", "kafka_offset"]))


def moves_from(views: DataFrame, idle_s: int = IDLE_S, cell_s: int = MOVE_CELL_S) -> DataFrame:
    """``(item_id, next_item_id, moves)``: how often a user's next view, within ``idle_s``, was of another item.

    Views are put in order within cells of ``cell_s`` seconds; a move from one cell to the next is found from
    the last view of one and the first of the other.
    """
    place = F.struct("t", "kafka_partition", "kafka_offset", "item_id")
    placed = views.select("user_id", floor_div(F.col("t"), cell_s).alias("cell"), place.alias("view"))
    inside = placed.select(
        F.lag("view").over(Window.partitionBy("user_id", "cell").orderBy("view")).alias("before"), F.col("view").alias("after")
    )
    cells = placed.groupBy("user_id", "cell").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    across = cells.select(
        F.lag("last").over(Window.partitionBy("user_id").orderBy("cell")).alias("before"), F.col("first").alias("after")
    )
    return (
        inside.unionAll(across)
        .where((F.col("before.item_id") != F.col("after.item_id")) & (F.col("after.t") - F.col("before.t") < idle_s))
        .groupBy(F.col("before.item_id").alias("item_id"), F.col("after.item_id").alias("next_item_id"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def next_item_views(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each item, the ``n`` items that users most often view right after it, with their share of all moves."""
    feed = behavior_feed(spark, data_dir).where(F.col("line").contains(",pv,"))
    moves = moves_from(timed_events(feed, ["kafka_partition", "kafka_offset"]).where("behavior = 'pv'"))
    totals = moves.groupBy("item_id").agg(F.sum("moves").alias("all_moves"))
    best = top_n(moves, ["item_id"], [F.desc("moves"), F.asc("next_item_id")], n)
    return best.join(totals, "item_id").select(
        "item_id", "rank", "next_item_id", "moves", (F.col("moves") / F.col("all_moves")).alias("share")
    )
