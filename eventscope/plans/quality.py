"""Feed-health job: valid and invalid line counts per raw source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.operators import ingest
from eventscope.sources.tables import access_log_lines, behavior_feed


def ingest_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid and invalid lines of both line feeds, and the behaviour feed's page views."""
    feed = ingest.parse_behavior(behavior_feed(spark, data_dir), [])
    behavior = feed.agg(
        F.lit("behavior_feed").alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid").alias("valid"),
        F.count_if(F.col("valid") & (F.col("behavior") == "pv")).alias("page_views"),
    )
    lines = (
        ingest.parse_access_log(access_log_lines(spark, data_dir), ["log_file", "line_no"])
        .select("log_file", "line_no", "valid")
        .distinct()
    )
    access = lines.agg(
        F.lit("access_log_lines").alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid").alias("valid"),
        F.lit(None).cast("bigint").alias("page_views"),
    )
    return behavior.unionByName(access).select(
        "source", "rows", "valid", (F.col("rows") - F.col("valid")).alias("invalid"), "page_views"
    )
