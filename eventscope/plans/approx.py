"""Approximate jobs: sketch-based rankings, distinct counts and quantile summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.timefmt import utc_date, utc_hour
from eventscope.operators import ingest
from eventscope.operators.sketches import approx_distinct, approx_top_n_per_window
from eventscope.sources.tables import access_log_lines, behavior_feed

# Size of the distinct-count sketches (log2 of the HLL register count): 2^12
# registers give a relative standard error near 1.6%, so 99% of estimates fall
# within 5%; small groups stay in the sketch's exact list mode.
DISTINCT_LG_K = 12


def hot_items_approx(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Hot items per 1-hour window every 5 minutes, estimated within 0.5% of the window's views."""
    views = ingest.page_views(behavior_feed(spark, data_dir), keep=[])
    return approx_top_n_per_window(views, "ts", "item_id", "1 hour", "5 minutes", n)


def top_traffic_ip_approx(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top client IPs per 1-minute window every 5 seconds, within 0.5% of the window's requests."""
    requests = ingest.access_requests(access_log_lines(spark, data_dir), ["ip", "ts"])
    return approx_top_n_per_window(requests, "ts", "ip", "1 minute", "5 seconds", n)


def distinct_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewers of each item per UTC day."""
    views = ingest.page_views(behavior_feed(spark, data_dir), keep=[]).where(F.col("ts").isNotNull())
    return views.groupBy("item_id", utc_date(F.col("ts")).alias("day")).agg(
        approx_distinct("user_id", DISTINCT_LG_K).alias("est_viewers")
    )


def distinct_clients_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and URL: exact requests and approximate distinct client IPs."""
    requests = ingest.access_requests(access_log_lines(spark, data_dir), ["ip", "url", "ts"])
    return requests.groupBy(utc_hour(F.col("ts")).alias("hour"), "url").agg(
        F.count(F.lit(1)).alias("requests"),
        approx_distinct("ip", DISTINCT_LG_K).alias("est_clients"),
    )
