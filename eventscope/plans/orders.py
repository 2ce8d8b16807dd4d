"""Jobs over order events: paid-on-time versus timed-out creations and their side views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.parsing import epoch_seconds_to_ts
from eventscope.functions.timefmt import utc_date
from eventscope.operators.sequences import dedupe_copies, first_before, followed_by
from eventscope.sources.tables import order_events

CREATE = "create"
PAY = "pay"
SUCCESS = "success"
TIMEOUT = "timeout"


def clean_orders(events: DataFrame) -> DataFrame:
    """Drop rows without a time that a timestamp can hold, and keep one row per ``event_seq``.

    A time written in microseconds and read as seconds is such a row: it lies past the last timestamp.
    """
    return dedupe_copies(events.where(epoch_seconds_to_ts(F.col("event_time")).isNotNull()), "event_seq")


def order_outcomes_from(events: DataFrame, within_s: int = 900) -> DataFrame:
    """One row per creation: the first later payment and whether it came within ``within_s``.

    The end of the data is final: a creation with no payment in time is a timeout.
    """
    rows = clean_orders(events)
    t = F.col("event_type")
    matched = followed_by(rows, "order_id", "event_time", "event_seq", t == CREATE, t == PAY)
    deadline_s = F.col("event_time") + F.lit(within_s)
    status = F.when(F.col("next_time_s") < deadline_s, SUCCESS).otherwise(TIMEOUT)
    return matched.select(
        "order_id",
        F.col("event_seq").alias("create_seq"),
        epoch_seconds_to_ts(F.col("event_time")).alias("create_time"),
        epoch_seconds_to_ts(deadline_s).alias("deadline"),
        epoch_seconds_to_ts(F.col("next_time_s")).alias("pay_time"),
        status.alias("status"),
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation, with 'success' if paid within 15 minutes, else 'timeout'."""
    return order_outcomes_from(order_events(spark, data_dir))


def order_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main output of the order job: creations paid within 15 minutes."""
    return order_outcomes(spark, data_dir).where(F.col("status") == SUCCESS).drop("status")


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of the order job: creations with no payment within 15 minutes."""
    return order_outcomes(spark, data_dir).where(F.col("status") == TIMEOUT).drop("status")


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed-out creations that were paid after all, with the delay in whole seconds."""
    outcomes = order_outcomes(spark, data_dir)
    return outcomes.where((F.col("status") == TIMEOUT) & F.col("pay_time").isNotNull()).select(
        "order_id",
        "create_seq",
        "create_time",
        "pay_time",
        (F.unix_seconds("pay_time") - F.unix_seconds("create_time")).alias("delay_seconds"),
    )


def order_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of creation: creations, successes, timeouts and the success rate."""
    outcomes = order_outcomes(spark, data_dir)
    return (
        outcomes.groupBy(utc_date(F.col("create_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("creates"),
            F.count_if(F.col("status") == SUCCESS).alias("successes"),
            F.count_if(F.col("status") == TIMEOUT).alias("timeouts"),
        )
        .withColumn("success_rate", F.col("successes") / F.col("creates"))
    )


def payment_latency_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Per UTC day: on-time payments and approximate 50th, 90th and 99th latency percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per day, so no day's
    latencies are ever gathered in one place; its rank error is ``1 / accuracy``.
    """
    outcomes = order_outcomes(spark, data_dir).where(F.col("status") == SUCCESS)
    latency = (F.unix_seconds("pay_time") - F.unix_seconds("create_time")).cast("double")
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    return (
        outcomes.groupBy(utc_date(F.col("create_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("successes"), q.alias("q"))
        .select("day", "successes", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no earlier creation of the same order, and whether the order has any."""
    rows = clean_orders(order_events(spark, data_dir))
    t = F.col("event_type")
    checked = first_before(rows, "order_id", "event_time", "event_seq", t == CREATE, t == PAY)
    return checked.where(~F.col("anchored")).select(
        "order_id",
        F.col("event_seq").alias("pay_seq"),
        epoch_seconds_to_ts(F.col("event_time")).alias("pay_time"),
        F.col("has_anchor").alias("has_create"),
    )
