"""Fixed-schema readers for the four raw feeds.

Schemas are declared, never inferred, so a scan reads only the columns a job
selects (Parquet column pruning) and filters on them reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_FEED = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

ACCESS_LOG_LINES = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

# The time a collector received a log line, login or order event.
ARRIVED_AT = T.StructField("arrived_at", T.TimestampType())

SCHEMAS = {
    "behavior_feed": BEHAVIOR_FEED,
    "access_log_lines": ACCESS_LOG_LINES,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "access_log_feed": T.StructType([*ACCESS_LOG_LINES, ARRIVED_AT]),
    "login_feed": T.StructType([*LOGIN_EVENTS, ARRIVED_AT]),
    "order_feed": T.StructType([*ORDER_EVENTS, ARRIVED_AT]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw feeds with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the behaviour topic: partition, offset, broker time, line."""
    return read_table(spark, data_dir, "behavior_feed")


def access_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web access-log lines with file name and line number."""
    return read_table(spark, data_dir, "access_log_lines")


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login attempts in arrival order."""
    return read_table(spark, data_dir, "login_events")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order state events in arrival order."""
    return read_table(spark, data_dir, "order_events")
