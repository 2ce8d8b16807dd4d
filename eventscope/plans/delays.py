"""Choosing watermark delays: how late the rows of each feed arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators import ingest
from eventscope.operators.disorder import delay_summary, lags
from eventscope.sources.tables import behavior_feed, read_table

#: Seconds by which the running jobs let a watermark trail; the others wait a millisecond.
LOG_DELAY_S = 10


def feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, arrived, t`` of every usable row of the four feeds with arrival times, copies once."""
    messages = ingest.parse_behavior(behavior_feed(spark, data_dir), ["kafka_ts"]).where("valid and ts is not null")
    lines = ingest.parse_access_log(read_table(spark, data_dir, "access_log_feed"), ["log_file", "line_no", "arrived_at"])
    lines = lines.where("valid").select("log_file", "line_no", "arrived_at", "ts").distinct()
    feeds = [
        messages.select(F.lit("behavior_feed").alias("feed"), F.col("kafka_ts").alias("arrived"), F.col("epoch_seconds").alias("t")),
        lines.select(F.lit("access_log_feed").alias("feed"), F.col("arrived_at").alias("arrived"), F.unix_seconds("ts").alias("t")),
    ]
    for name in ("login_feed", "order_feed"):
        rows = read_table(spark, data_dir, name).where("event_time is not null").select("event_seq", "arrived_at", "event_time").distinct()
        feeds.append(rows.select(F.lit(name).alias("feed"), F.col("arrived_at").alias("arrived"), F.col("event_time").alias("t")))
    return reduce(DataFrame.unionByName, feeds)


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, how far rows arrive behind the newest time seen, and which watermark delay keeps 99% of them."""
    late_after = F.when(F.col("feed") == "access_log_feed", LOG_DELAY_S).otherwise(0)
    return delay_summary(lags(feed_times(spark, data_dir)), late_after)
