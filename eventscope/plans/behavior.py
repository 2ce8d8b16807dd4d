"""Jobs over the behaviour topic: typed ingest, view counts and hot-item rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.timefmt import MICROS_PER_SECOND, seconds_between, utc_date, utc_hour
from eventscope.operators import ingest
from eventscope.operators.report import ranking_report
from eventscope.operators.windows import sliding_counts, top_n_sliding
from eventscope.sources.tables import behavior_feed


def ingest_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every valid behaviour message."""
    return ingest.behavior_events(behavior_feed(spark, data_dir))


def behavior_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour messages that cannot be parsed, with partition, offset, time and text."""
    return ingest.behavior_quarantine(behavior_feed(spark, data_dir))


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid page-view events (behaviour exactly ``pv``) as a typed table."""
    return ingest.page_views(behavior_feed(spark, data_dir)).drop("behavior")


def ranked_behavior(
    feed: DataFrame,
    code: str = "pv",
    key: str = "item_id",
    count_col: str = "view_count",
    size: str = "1 hour",
    slide: str = "5 minutes",
    n: int = 3,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Per sliding window (and optional extra grouping), the ``n`` most frequent keys.

    Columns: ``window_start, window_end, [partition_by...], rank, key, count_col``.
    """
    events = ingest.behavior_of(feed, code, keep=[])
    return top_n_sliding(events, "ts", key, size, slide, n, count_col, partition_by, rows=feed.count())


def hot_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` items with the most page views in the hour ending then."""
    return ranked_behavior(behavior_feed(spark, data_dir), n=n)


def hot_items_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 6 hours, the ``n`` most viewed items of the day ending then."""
    return ranked_behavior(behavior_feed(spark, data_dir), size="1 day", slide="6 hours", n=n)


def hot_items_by_buys(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` items bought most often in the hour ending then."""
    return ranked_behavior(behavior_feed(spark, data_dir), code="buy", count_col="buy_count", n=n)


def hot_categories(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` categories with the most page views in the hour ending then."""
    return ranked_behavior(behavior_feed(spark, data_dir), key="category_id", n=n)


def hot_items_per_category(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` most viewed items of each category in the hour ending then."""
    return ranked_behavior(
        behavior_feed(spark, data_dir), n=n, partition_by=("category_id",)
    )


def top_users_by_views(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 minutes, the ``n`` users with the most page views in the hour ending then."""
    return ranked_behavior(behavior_feed(spark, data_dir), key="user_id", n=n)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable ranking block per 5-minute window of ``hot_items``."""
    ranked = hot_items(spark, data_dir)
    return ranking_report(ranked, "item_id", "view_count")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of every item in every 1-hour window sliding by 5 minutes."""
    feed = behavior_feed(spark, data_dir)
    views = ingest.page_views(feed, keep=[])
    return sliding_counts(views, "ts", ["item_id"], "1 hour", "5 minutes", "view_count", rows=feed.count())


def item_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of every item per UTC clock hour."""
    views = ingest.page_views(behavior_feed(spark, data_dir), keep=[]).withColumn("hour", utc_hour(F.col("ts")))
    # A time that no timestamp can hold falls in no hour.
    return views.where("hour is not null").groupBy("item_id", "hour").agg(F.count(F.lit(1)).alias("view_count"))


# Behaviour codes counted per item and hour, in output column order.
BEHAVIOR_CODES = ["pv", "cart", "fav", "buy"]


def item_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC hour, the number of views, cart adds, favourites and purchases."""
    parsed = ingest.parse_behavior(behavior_feed(spark, data_dir), keep=[]).where("valid")
    events = parsed.withColumn("hour", utc_hour(F.col("ts"))).where(
        F.col("behavior").isin(BEHAVIOR_CODES) & F.col("hour").isNotNull()
    )
    return events.groupBy("item_id", "hour").agg(
        *[F.count_if(F.col("behavior") == c).alias(c) for c in BEHAVIOR_CODES]
    )


def daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day with views: distinct viewers, views and distinct items viewed."""
    views = ingest.page_views(behavior_feed(spark, data_dir), keep=[]).where(F.col("ts").isNotNull())
    return views.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("item_id").alias("items"),
    )


def feed_lateness_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: messages, valid lines, lines over a minute late, largest lag."""
    parsed = ingest.parse_behavior(behavior_feed(spark, data_dir), ["kafka_ts"])
    lag_seconds = F.when(
        F.col("valid") & F.col("ts").isNotNull(), seconds_between(F.col("kafka_ts"), F.col("ts"))
    ).when(
        # An event time beyond the timestamp range: plain double arithmetic.
        F.col("valid"),
        F.unix_micros("kafka_ts") / F.lit(float(MICROS_PER_SECOND)) - F.col("epoch_seconds"),
    )
    return (
        parsed.select(
            utc_hour(F.col("kafka_ts")).alias("arrival_hour"),
            "valid",
            lag_seconds.alias("lag_seconds"),
        )
        .groupBy("arrival_hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("valid").alias("valid"),
            F.count_if(F.col("lag_seconds") > 60).alias("late_1m"),
            F.max("lag_seconds").alias("max_lag_seconds"),
        )
    )


def category_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC day: views, cart adds, favourites, purchases and purchases per view.

    Counts every valid record with one of the four behaviour codes (exact match);
    ``buy_per_view`` is null for a day without views.
    """
    parsed = ingest.parse_behavior(behavior_feed(spark, data_dir), keep=[]).where("valid")
    events = parsed.where(F.col("behavior").isin(BEHAVIOR_CODES) & F.col("ts").isNotNull())
    counts = events.groupBy("category_id", utc_date(F.col("ts")).alias("day")).agg(
        *[F.count_if(F.col("behavior") == c).alias(c) for c in BEHAVIOR_CODES]
    )
    return counts.withColumn(
        "buy_per_view", F.when(F.col("pv") > 0, F.col("buy") / F.col("pv"))
    )
