"""Kafka topics as sources and sinks.

Reading uses Spark's ``kafka`` source with values decoded as UTF-8 text; writing
sends a ``topic, key, value`` DataFrame with the ``kafka`` sink. Both need the
Spark Kafka connector on the classpath (``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout the behaviour jobs expect from a topic read.
TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "line"]


def line_messages(df: DataFrame, topic: str, line: str = "line") -> DataFrame:
    """One keyless message per non-null line: ``topic, key (null), value (UTF-8 bytes)``.

    Lines are not validated or trimmed; empty lines give empty messages.
    """
    return df.where(F.col(line).isNotNull()).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line), "UTF-8").alias("value"),
    )


def write_messages(messages: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Write a ``topic, key, value`` DataFrame to Kafka (batch)."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Read a topic as ``kafka_partition, kafka_offset, kafka_ts, line`` (keys are ignored)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return as_feed(reader.load())


def as_feed(raw: DataFrame) -> DataFrame:
    """Map Kafka source columns to the behaviour-feed layout."""
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("line"),
    )
