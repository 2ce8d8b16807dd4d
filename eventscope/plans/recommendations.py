"""What to recommend to each user: items liked by those who like the same things."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventscope.operators import ingest
from eventscope.operators.topn import top_n
from eventscope.sources.tables import behavior_feed

LIKES = ["cart", "fav", "buy"]
BLOCK = 64


def liked_items(feed: DataFrame) -> DataFrame:
    """Distinct ``user_id, item_id`` of valid lines that cart, save or buy an item."""
    telling = reduce(or_, [F.col("line").contains(f",{code},") for code in LIKES])
    parsed = ingest.parse_behavior(feed.where(telling), [])
    return parsed.where(F.col("valid") & F.col("behavior").isin(LIKES)).select("user_id", "item_id").distinct()


def similar_items(likes: DataFrame) -> DataFrame:
    """``item_id, other_id, similarity``, both ways round, for items that two users or more have in common.

    ``likes`` holds distinct ``user_id, item_id``. The similarity is the number of common users over that of all users of the
    two. Pairs are found through each item's users but for its busiest one: of two common users, the less busy one is the
    busiest of neither item. So an account that likes everything brings no pairs; whether it is common to a pair found
    otherwise is looked up.
    """
    busy = likes.join(likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked")), "user_id")
    user = F.struct("liked", "user_id")
    items = busy.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"), F.max(user).alias("busiest"))
    others = busy.join(items, "item_id").where(user < F.col("busiest")).select("user_id", F.struct("item_id", "users", "busiest").alias("a"))
    found = (
        others.join(others.withColumnRenamed("a", "b"), "user_id")
        .where("a.item_id < b.item_id")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("common"))
        .withColumn("user_id", F.least("a.busiest", "b.busiest")["user_id"])
        .withColumn("item_id", F.when(F.col("a.busiest") <= F.col("b.busiest"), F.col("b.item_id")).otherwise(F.col("a.item_id")))
    )
    looked_up = found.join(likes.withColumn("one_more", F.lit(1)), ["user_id", "item_id"], "left")
    common = F.col("common") + F.coalesce("one_more", F.lit(0))
    pairs = looked_up.select(F.col("a.item_id").alias("x"), F.col("b.item_id").alias("y"), common.alias("common"), F.expr("a.users + b.users").alias("users"))
    scored = pairs.where("common >= 2").withColumn("similarity", F.col("common") / (F.col("users") - F.col("common")))
    both = F.expr("inline(array(named_struct('item_id', x, 'other_id', y), named_struct('item_id', y, 'other_id', x)))")
    return scored.select(both, "similarity")


def recommended(likes: DataFrame, n: int = 3) -> DataFrame:
    """``user_id, rank, item_id, score, because_item_id``: the ``n`` items most similar to one that the user likes.

    ``likes`` holds distinct ``user_id, item_id``. Of an item's similar ones in order, a user with ``k`` likes needs the first
    ``k - 1 + n`` at most, as the user may like ``k - 1`` of them. Likes meet blocks of these lists, so a popular item with a long
    list isn't read to its end for each of its users.
    """
    in_order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "other_id")
    lists = similar_items(likes).withColumn("place", F.row_number().over(in_order) - 1).withColumn("block", F.expr(f"place div {BLOCK}"))
    lengths = lists.groupBy("item_id").agg(F.count(F.lit(1)).alias("length"))
    needed = likes.groupBy("user_id").agg((F.count(F.lit(1)) - 1 + n).alias("needed"))
    last_block = F.expr(f"(least(needed, length) - 1) div {BLOCK}")
    asked = likes.join(lengths, "item_id").join(needed, "user_id").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    best = (
        asked.join(lists, ["item_id", "block"])
        .where("place < needed")
        .groupBy("user_id", F.col("other_id").alias("item_id"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("less"), F.col("item_id").alias("because"))).alias("best"))
        .join(likes, ["user_id", "item_id"], "left_anti")
    )
    return top_n(best, ["user_id"], [F.asc("best.less"), F.asc("item_id")], n).select(
        "user_id", "rank", "item_id", (-F.col("best.less")).alias("score"), F.col("best.because").alias("because_item_id")
    )


def personal_recommendations(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """For each user, the ``n`` items not yet carted, saved or bought that are most like one that was."""
    return recommended(liked_items(behavior_feed(spark, data_dir)), n)
