"""Jobs over login attempts: timer-drained repeated logins and failure-run patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.functions.parsing import epoch_seconds_to_ts
from eventscope.functions.timefmt import utc_date, utc_hour
from eventscope.operators.sequences import dedupe_copies, next_within, strict_then_repeat, timer_drain_groups
from eventscope.sources.tables import login_events

FAIL = "fail"
SUCCESS = "success"


def clean_logins(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Drop rows without ``key`` or a time that a timestamp can hold, and keep one row per ``event_seq``.

    A time written in microseconds and read as seconds is such a row: it lies past the last timestamp.
    """
    timed = epoch_seconds_to_ts(F.col("event_time")).isNotNull()
    return dedupe_copies(events.where(F.col(key).isNotNull() & timed), "event_seq")


def repeated_logins_from(
    events: DataFrame,
    key: str = "user_id",
    gap_s: int = 2,
    only_failures: bool = False,
) -> DataFrame:
    """Alerts for groups of more than one login attempt drained by one ``gap_s`` timer."""
    rows = clean_logins(events, key)
    if only_failures:
        rows = rows.where(F.col("event_type") == FAIL)
    other = "ip" if key == "user_id" else "user_id"
    first_fields = [other, "event_type", "event_time"]
    groups = timer_drain_groups(rows, key, "event_time", "event_seq", first_fields, gap_s)
    return groups.select(
        key,
        epoch_seconds_to_ts(F.col("drain_s")).alias("drain_time"),
        "event_count",
        "first_seq",
        F.col(f"first_{other}").alias(f"first_{other}"),
        "first_event_type",
        epoch_seconds_to_ts(F.col("first_event_time")).alias("first_time"),
    )


def repeated_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, groups of more than one attempt emptied together by a 2-second timer."""
    return repeated_logins_from(login_events(spark, data_dir))


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """``repeated_logins`` where only failed attempts set timers and join groups."""
    return repeated_logins_from(login_events(spark, data_dir), only_failures=True).drop(
        "first_event_type"
    )


def repeated_logins_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``repeated_logins`` keyed by client address instead of user."""
    return repeated_logins_from(login_events(spark, data_dir), key="ip")


def fail_pattern_from(
    events: DataFrame, key: str = "user_id", times: int = 4, within_s: int = 10
) -> DataFrame:
    """Failure runs: a failure, the very next attempt also failed, ``times`` failures in all after it.

    With the defaults this is five failures within ten seconds whose first two are
    back to back.
    """
    other = "ip" if key == "user_id" else "user_id"
    rows = clean_logins(events, key)
    matches = strict_then_repeat(
        rows,
        key,
        "event_time",
        "event_seq",
        F.col("event_type") == FAIL,
        times=times,
        within_s=within_s,
        carry=[other, "event_type"],
    )
    return matches.select(
        key,
        F.col("event_seq").alias("begin_seq"),
        epoch_seconds_to_ts(F.col("event_time")).alias("begin_time"),
        F.col(other).alias(f"begin_{other}"),
        F.col(f"next_{other}").alias(f"next_{other}"),
        F.col("next_event_type").alias("event_type"),
        epoch_seconds_to_ts(F.col("end_time_s")).alias("end_time"),
    )


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with five failed logins within 10 s whose first two are back to back."""
    return fail_pattern_from(login_events(spark, data_dir))


def login_fail_pattern_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-failure pattern keyed by client address, to catch attacks across accounts."""
    return fail_pattern_from(login_events(spark, data_dir), key="ip").drop("event_type")


def consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back failed logins of one user less than 10 s apart (runs give overlapping pairs)."""
    return fail_pattern_from(login_events(spark, data_dir), times=1)


def breaches_from(events: DataFrame, times: int = 4, within_s: int = 10) -> DataFrame:
    """Successes less than ``within_s`` after the last failure of a failure run of the same user.

    ``matches`` counts the (overlapping) runs that lead to the success.
    """
    rows = clean_logins(events)
    runs = strict_then_repeat(
        rows, "user_id", "event_time", "event_seq", F.col("event_type") == FAIL, times=times, within_s=within_s
    ).select(
        "user_id",
        F.col("event_time").alias("begin_time"),
        F.col("end_time_s").alias("event_time"),
        F.col("end_seq").alias("event_seq"),
    )
    successes = rows.where(F.col("event_type") == SUCCESS)
    led = next_within(runs, successes, "user_id", "event_time", "event_seq", ["ip"], within_s)
    return (
        led.groupBy("user_id", "target")
        .agg(F.count(F.lit(1)).alias("matches"), epoch_seconds_to_ts(F.min("begin_time")).alias("first_fail_time"))
        .select(
            "user_id",
            F.col("target.event_seq").alias("success_seq"),
            epoch_seconds_to_ts(F.col("target.event_time")).alias("success_time"),
            F.col("target.ip").alias("success_ip"),
            "matches",
            "first_fail_time",
        )
    )


def login_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins right after a burst of failures: passwords that may just have been guessed."""
    return breaches_from(login_events(spark, data_dir))


def login_fail_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: attempts, failures, successes, other outcomes and the failure rate."""
    rows = dedupe_copies(
        login_events(spark, data_dir)
        .where(epoch_seconds_to_ts(F.col("event_time")).isNotNull())
        .select("event_seq", "event_type", "event_time"),
        "event_seq",
    )
    t = F.col("event_type")
    return (
        rows.groupBy(utc_hour(epoch_seconds_to_ts(F.col("event_time"))).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(t == FAIL).alias("fails"),
            F.count_if(t == SUCCESS).alias("successes"),
        )
        .withColumn("other", F.col("attempts") - F.col("fails") - F.col("successes"))
        .withColumn("fail_rate", F.col("fails") / F.col("attempts"))
        .select("hour", "attempts", "fails", "successes", "other", "fail_rate")
    )


def login_alerts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day, the timer alerts and failure-pattern matches raised.

    Both detectors start from the same cleaned rows, so the scan and the
    de-duplication shuffle can be shared between them.
    """
    events = clean_logins(login_events(spark, data_dir))
    return alerts_per_day(repeated_logins_from(events), fail_pattern_from(events))


def alerts_per_day(repeated: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the rows of both detectors, batch or stream, per user and UTC day."""
    timer = repeated.select(
        "user_id",
        utc_date(F.col("drain_time")).alias("day"),
        F.lit(1).alias("timer"),
        F.lit(0).alias("pattern"),
    )
    pattern = patterns.select(
        "user_id",
        utc_date(F.col("begin_time")).alias("day"),
        F.lit(0).alias("timer"),
        F.lit(1).alias("pattern"),
    )
    return (
        timer.unionByName(pattern)
        .groupBy("user_id", "day")
        .agg(
            F.sum("timer").cast("bigint").alias("timer_alerts"),
            F.sum("pattern").cast("bigint").alias("pattern_matches"),
        )
    )
