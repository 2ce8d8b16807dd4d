"""Micro-batch-addressed Parquet tables: the idempotent sink used by the stream jobs.

A micro-batch writes its rows into its own ``batch_id=N`` partition with dynamic
partition overwrite. When a job restarts, Structured Streaming replays the last
uncommitted batch with the same input, and the replay simply replaces whatever a
failed attempt left behind, so each input row lands exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def one_per_core(df: DataFrame) -> DataFrame:
    """``df`` in no more partitions than the cluster has cores, each working through its share one after another.

    Spark does not join the small partitions of a shuffle where it plans a micro-batch or a cached frame.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt."""
    write_partitions(df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path, [BATCH_COL])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned sink table; an absent table reads as empty with ``schema``."""
    try:
        return spark.read.parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def start_console(stream: DataFrame, output_mode: str = "append", rows: int = 20, **trigger):
    """Print a stream's rows as they are produced (for watching a job, not for storage)."""
    writer = (
        stream.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", rows)
        .option("truncate", "false")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
