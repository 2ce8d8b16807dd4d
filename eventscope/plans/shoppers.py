"""Jobs on how shoppers behave over days: who comes back, what is rising, and purchases by accounts that were broken into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.functions.arith import floor_div
from eventscope.functions.parsing import epoch_seconds_to_ts
from eventscope.functions.timefmt import utc_date
from eventscope.operators import ingest
from eventscope.operators.sequences import BUCKET, HOME, with_time_buckets
from eventscope.operators.topn import top_n
from eventscope.plans.journeys import timed_events
from eventscope.plans.logins import breaches_from
from eventscope.sources.tables import behavior_feed, login_events

HOUR_S = 3_600
DAY_S = 86_400
BREACH_BUCKET_S = 6 * HOUR_S


def retention_from(events: DataFrame) -> DataFrame:
    """Cohorts of ``events(user_id, day)``: users by their first day, and how many of them were there on each later day.

    Repeated days of a user are combined before the shuffle, so a user brings a row per day at most.
    """
    days = events.distinct().withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    active = days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort was there on its first day.
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return active.select(
        "first_day", "days_since", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("share")
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many came back on each later day."""
    events = ingest.behavior_events(behavior_feed(spark, data_dir)).where("ts is not null")
    return retention_from(events.select("user_id", utc_date(F.col("ts")).alias("day")))


def trends_from(views: DataFrame, n: int = 3, past_hours: int = 24) -> DataFrame:
    """Per hour, the ``n`` items of ``views(item_id, t)`` with the most views beyond their usual share.

    The usual share is an item's part of all views in the ``past_hours`` before. Gains are compared as whole numbers: those
    of one hour have the same divisor. Views are counted per item and hour first; only these counts are put in order.
    """
    counts = views.groupBy("item_id", floor_div(F.col("t"), HOUR_S).alias("h")).agg(F.count(F.lit(1)).alias("views"))
    past = Window.partitionBy("item_id").orderBy("h").rangeBetween(-past_hours, -1)
    own = counts.withColumn("before", F.coalesce(F.sum("views").over(past), F.lit(0)))
    totals = counts.groupBy("h").agg(F.sum("views").alias("all_views"))
    later = F.explode(F.sequence(F.col("h") + 1, F.col("h") + past_hours)).alias("h")
    all_before = totals.select(later, "all_views").groupBy("h").agg(F.sum("all_views").alias("all_before"))

    def whole(name: str) -> F.Column:
        return F.col(name).cast("decimal(18,0)")

    beyond = whole("views") * whole("all_before") - whole("all_views") * whole("before")
    rising = own.join(totals.join(all_before, "h"), "h").withColumn("beyond", beyond).where("beyond > 0")
    usual = F.col("all_views") * F.col("before") / F.col("all_before")
    return top_n(rising, ["h"], [F.desc("beyond"), F.asc("item_id")], n).select(
        F.timestamp_seconds(F.col("h") * HOUR_S).alias("hour"),
        "rank",
        "item_id",
        "views",
        usual.alias("usual_views"),
        (F.col("beyond").cast("double") / F.col("all_before")).alias("gain"),
    )


def trending_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every hour, the ``n`` items that drew the most views beyond their usual share of the day before."""
    return trends_from(timed_events(behavior_feed(spark, data_dir)).where("behavior = 'pv'"), n)


def purchases_after(breaches: DataFrame, purchases: DataFrame, within_s: int = DAY_S) -> DataFrame:
    """``purchases`` less than ``within_s`` after a breach of the same ``user_id``, with ``breaches`` counted and the ``last`` one.

    Both have a time ``t`` in epoch seconds. They meet in one scan per user and quarter of a day, for which breaches, few as
    they are, are copied to the quarters they reach into. So no purchase is paired with each breach of a busy account.
    """
    reached = with_time_buckets(breaches, "t", BREACH_BUCKET_S, back_s=within_s - 1).drop(HOME)
    placed = purchases.withColumn(BUCKET, floor_div(F.col("t"), BREACH_BUCKET_S)).withColumn("bought", F.lit(True))
    recent = Window.partitionBy("user_id", BUCKET).orderBy("t").rangeBetween(1 - within_s, Window.currentRow)
    breach = F.struct("t", "success_seq", "success_ip")
    return (
        placed.unionByName(reached, allowMissingColumns=True)
        .withColumn("breaches", F.count("success_seq").over(recent))
        .withColumn("last", F.max(F.when(F.col("bought").isNull(), breach)).over(recent))
        .where("bought and breaches > 0")
        .select(*purchases.columns, "breaches", "last")
    )


def suspect_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases made within a day after their account's password was probably guessed, to review or cancel them."""
    breaches = breaches_from(login_events(spark, data_dir)).select(
        "user_id", F.unix_seconds("success_time").alias("t"), "success_seq", "success_ip"
    )
    bought = timed_events(behavior_feed(spark, data_dir), ["kafka_partition", "kafka_offset"]).where("behavior = 'buy'").drop("behavior")
    return purchases_after(breaches, bought).select(
        "kafka_partition",
        "kafka_offset",
        "user_id",
        "item_id",
        epoch_seconds_to_ts(F.col("t")).alias("buy_time"),
        "breaches",
        "last.success_seq",
        epoch_seconds_to_ts(F.col("last.t")).alias("success_time"),
        "last.success_ip",
    )
