"""Publish behaviour lines to a message topic as keyless text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventscope.sources.kafka import line_messages
from eventscope.sources.tables import behavior_feed

DEFAULT_TOPIC = "test"


def publish_behavior_feed(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """The messages that publishing the behaviour feed writes: one per non-null line.

    Pass the result to :func:`eventscope.sources.kafka.write_messages` to send it.
    """
    return line_messages(behavior_feed(spark, data_dir), topic)
