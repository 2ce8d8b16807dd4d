"""Folders for a job's own tables, under the shared folder that the session names."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, or one in the warehouse where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run of ``name`` that no other run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex[:12]}"


def saved(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` as Parquet, replacing what is there, and read back."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
