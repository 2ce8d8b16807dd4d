"""Sources and sinks: Kafka message mapping round trip, numbered log-file lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventscope.plans import publish
from eventscope.sources import kafka
from eventscope.sources.tables import BEHAVIOR_FEED


def test_line_messages_round_trip(spark, small_dir):
    feed = spark.read.schema(BEHAVIOR_FEED).parquet(os.path.join(small_dir, "behavior_feed.parquet"))
    messages = publish.publish_behavior_feed(spark, small_dir)
    assert messages.columns == ["topic", "key", "value"]
    assert messages.where(F.col("key").isNotNull() | (F.col("topic") != "test")).count() == 0
    decoded = messages.select(F.decode("value", "UTF-8").alias("line"))
    want = feed.where(F.col("line").isNotNull()).select("line")
    assert decoded.exceptAll(want).count() == 0 and want.exceptAll(decoded).count() == 0


def test_kafka_rows_map_to_feed_layout(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # A made-up Kafka source row: binary key/value, topic, partition, offset, time.
    raw = spark.createDataFrame(
        [(None, bytearray("1,2,3,pv,1772409600".encode()), "test", 4, 17, ts, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int",
    )
    row = kafka.as_feed(raw).first()
    assert (row.kafka_partition, row.kafka_offset, row.line) == (4, 17, "1,2,3,pv,1772409600")
    assert kafka.as_feed(raw).columns == kafka.TOPIC_COLUMNS
