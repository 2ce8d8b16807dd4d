"""Jobs over the web access log: typed ingest, request counts and top-client rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.parsing import decoded_parameter, query_parameter, search_key
from eventscope.functions.timefmt import utc_date, utc_hour
from eventscope.operators import ingest
from eventscope.operators.report import ranking_report
from eventscope.operators.windows import sliding_counts, top_n_sliding
from eventscope.sources.tables import access_log_lines


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per distinct (log_file, line_no) with a valid line."""
    return ingest.access_requests(access_log_lines(spark, data_dir))


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log lines that cannot be parsed, with file name and line number."""
    return ingest.access_quarantine(access_log_lines(spark, data_dir))


def ranked_requests(
    lines: DataFrame,
    key: str = "ip",
    size: str = "1 minute",
    slide: str = "5 seconds",
    n: int = 3,
    event_time: Column | None = None,
) -> DataFrame:
    """Per sliding window, the ``n`` keys (``ip`` or ``url``) with the most requests.

    ``event_time`` overrides the request time (e.g. a clock-quirk correction) and
    may use the parsed columns ``ts`` and ``hour_field``.
    """
    requests = ingest.access_requests(lines, [key, "ts", "hour_field"])
    if event_time is not None:
        requests = requests.withColumn("ts", event_time)
    return top_n_sliding(requests, "ts", key, size, slide, n, "request_count", rows=lines.count())


def top_traffic_ip(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 seconds, the ``n`` client IPs with the most requests in the minute ending then."""
    return ranked_requests(access_log_lines(spark, data_dir), "ip", n=n)


def top_traffic_url(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every 5 seconds, the ``n`` URLs requested most in the minute ending then."""
    return ranked_requests(access_log_lines(spark, data_dir), "url", n=n)


def top_traffic_noon_as_midnight(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """As ``top_traffic_ip`` with a 12-hour-clock reading: hour 12 counts as hour 0."""
    quirk = ingest.noon_as_midnight(F.col("ts"), F.col("hour_field"))
    return ranked_requests(access_log_lines(spark, data_dir), "ip", n=n, event_time=quirk)


def top_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable ranking block per 5-second window of ``top_traffic_ip``.

    The time line shows the window end plus 9.999 s (when a streaming report for
    that window is released, 10 s after its end) and the rank lines use the same
    labels as the item report, so both reports parse alike.
    """
    ranked = top_traffic_ip(spark, data_dir)
    shown = F.col("window_end") + F.expr("INTERVAL 9.999 SECONDS")
    return ranking_report(ranked, "ip", "request_count", shown)


def ip_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of every client IP in every 1-minute window sliding by 5 seconds."""
    lines = access_log_lines(spark, data_dir)
    requests = ingest.access_requests(lines, ["ip", "ts"])
    return sliding_counts(requests, "ts", ["ip"], "1 minute", "5 seconds", "request_count", rows=lines.count())


def url_hits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL and method per UTC clock hour."""
    requests = ingest.access_requests(access_log_lines(spark, data_dir), ["url", "method", "ts"])
    return requests.groupBy(utc_hour(F.col("ts")).alias("hour"), "url", "method").agg(
        F.count(F.lit(1)).alias("request_count")
    )


def search_terms_from(lines: DataFrame) -> DataFrame:
    """Searches and distinct clients per day and term, however the term was typed or encoded.

    Only terms cross the shuffles, not the URLs with their long query strings. Each client's searches for a term are added
    up before clients are counted, so a popular term is spread over tasks.
    """
    requests = ingest.parse_access_log(lines.where(F.col("line").contains(" /search?")), ["log_file", "line_no"]).where("valid")
    term = search_key(decoded_parameter(query_parameter(F.col("url"), "/search", "q")))
    searches = requests.select("log_file", "line_no", "ip", utc_date(F.col("ts")).alias("day"), term.alias("term"))
    per_client = searches.where("term <> ''").distinct().groupBy("day", "term", "ip").agg(F.count(F.lit(1)).alias("searches"))
    return per_client.groupBy("day", "term").agg(F.sum("searches").alias("searches"), F.count("ip").alias("clients"))


def search_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors search for: searches and distinct clients per search term and day."""
    return search_terms_from(access_log_lines(spark, data_dir))
