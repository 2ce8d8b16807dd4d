"""Connected components of a table of links, by repeated joins."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def saved(frame: DataFrame) -> DataFrame:
    """The rows written to the session's checkpoint folder and read back: a short plan that survives lost executors.

    Where ``spark.checkpoint.dir`` is unset (as on a single machine), a folder in the warehouse is used.
    """
    spark: SparkSession = frame.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    path = f"{folder.rstrip('/')}/table-{uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its smallest node.

    Each round every node takes the smallest label among its neighbours and their labels' labels, so
    labels jump along paths and the number of rounds grows with the logarithm of the longest path.
    A node with very many links is pre-aggregated before each shuffle. Links with a null end, links of
    a node with itself and repeated links change nothing; an empty table gives an empty result.
    """
    known = links.where("a is not null and b is not null")
    edges = saved(known.select("a", "b").union(known.select("b", "a")).distinct())
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        # Where a node finds a lower label, its old label's node moves there as well.
        moved = lower.where("low < component").groupBy(F.col("component").alias("node")).agg(F.min("low").alias("to"))
        hooked = lower.join(moved, "node", "left").select("node", "component", F.least("low", "to").alias("low"))
        jump = hooked.select(F.col("node").alias("low"), F.col("low").alias("further"))
        stepped = saved(
            hooked.join(jump, "low", "left").select("node", F.least("low", "further").alias("label"), F.col("component").alias("old"))
        )
        labels = stepped.select("node", F.col("label").alias("component"))
        if stepped.where("label < old").isEmpty():
            return labels
