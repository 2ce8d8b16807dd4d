"""Job registry and writers: run any job by name and store its result.

Ranked and typed results are written as Parquet (the page-view table partitioned
by event date); ranking reports are written as plain text, one block per window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.timefmt import utc_date
from eventscope.plans import approx, behavior, delays, journeys, logins, orders, publish, quality, recommendations, shoppers, traffic

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hot_items": behavior.hot_items,
    "hot_items_report": behavior.hot_items_report,
    "hot_items_daily": behavior.hot_items_daily,
    "hot_items_by_buys": behavior.hot_items_by_buys,
    "hot_categories": behavior.hot_categories,
    "hot_items_per_category": behavior.hot_items_per_category,
    "top_users_by_views": behavior.top_users_by_views,
    "item_view_counts": behavior.item_view_counts,
    "item_views_hourly": behavior.item_views_hourly,
    "item_behavior_counts": behavior.item_behavior_counts,
    "daily_viewers": behavior.daily_viewers,
    "category_funnel_daily": behavior.category_funnel_daily,
    "page_view_events": behavior.page_view_events,
    "ingest_behavior_lines": behavior.ingest_behavior_lines,
    "behavior_quarantine": behavior.behavior_quarantine,
    "user_retention": shoppers.user_retention,
    "trending_items": shoppers.trending_items,
    "suspect_purchases": shoppers.suspect_purchases,
    "personal_recommendations": recommendations.personal_recommendations,
    "visitor_sessions": journeys.visitor_sessions,
    "purchase_journeys": journeys.purchase_journeys,
    "next_item_views": journeys.next_item_views,
    "feed_lateness_hourly": behavior.feed_lateness_hourly,
    "ingest_line_quality": quality.ingest_line_quality,
    "watermark_delays": delays.watermark_delays,
    "hot_items_approx": approx.hot_items_approx,
    "distinct_viewers_approx": approx.distinct_viewers_approx,
    "publish_behavior_feed": publish.publish_behavior_feed,
    "ingest_access_log": traffic.ingest_access_log,
    "access_log_quarantine": traffic.access_log_quarantine,
    "top_traffic_ip": traffic.top_traffic_ip,
    "top_traffic_url": traffic.top_traffic_url,
    "top_traffic_noon_as_midnight": traffic.top_traffic_noon_as_midnight,
    "top_traffic_report": traffic.top_traffic_report,
    "ip_request_counts": traffic.ip_request_counts,
    "url_hits_hourly": traffic.url_hits_hourly,
    "search_terms_daily": traffic.search_terms_daily,
    "top_traffic_ip_approx": approx.top_traffic_ip_approx,
    "distinct_clients_hourly_approx": approx.distinct_clients_hourly_approx,
    "repeated_logins": logins.repeated_logins,
    "repeated_failures": logins.repeated_failures,
    "repeated_logins_by_ip": logins.repeated_logins_by_ip,
    "login_fail_pattern": logins.login_fail_pattern,
    "login_fail_pattern_by_ip": logins.login_fail_pattern_by_ip,
    "consecutive_failures": logins.consecutive_failures,
    "login_breaches": logins.login_breaches,
    "login_fail_rate_hourly": logins.login_fail_rate_hourly,
    "login_alerts_daily": logins.login_alerts_daily,
    "order_outcomes": orders.order_outcomes,
    "order_successes": orders.order_successes,
    "order_timeouts": orders.order_timeouts,
    "late_payments": orders.late_payments,
    "order_outcomes_daily": orders.order_outcomes_daily,
    "payment_latency_quantiles": orders.payment_latency_quantiles,
    "unmatched_payments": orders.unmatched_payments,
}


def write_result(name: str, df: DataFrame, out: str, mode: str = "overwrite") -> None:
    """Store a job's result at ``out`` in the form that suits it."""
    if name.endswith("_report"):
        df.orderBy("window_end").select("report").write.mode(mode).text(out)
    elif name == "page_view_events":
        df.withColumn("event_date", utc_date(F.col("ts"))).write.mode(mode).partitionBy(
            "event_date"
        ).parquet(out)
    else:
        df.write.mode(mode).parquet(out)


def write_order_outputs(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the order job's two outputs: successes and timeouts, as separate tables."""
    outcomes = orders.order_outcomes(spark, data_dir).persist()
    outcomes.where(F.col("status") == orders.SUCCESS).drop("status").write.mode("overwrite").parquet(
        f"{out}/successes"
    )
    outcomes.where(F.col("status") == orders.TIMEOUT).drop("status").write.mode("overwrite").parquet(
        f"{out}/timeouts"
    )
    outcomes.unpersist()
