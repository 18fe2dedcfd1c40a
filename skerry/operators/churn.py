"""Which users are about to fall silent, learned from who did so before.

A user is active by reacting or posting. The model compares each user's recent activity at
a few earlier times with whether an action followed within ``DAYS`` days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 7
FEATURES = ["recency", "actions", "recent_actions", "days_of_3", "days_of_7", "days_of_14"]


def actions_before(events: DataFrame, posts: DataFrame, as_of: Column) -> DataFrame:
    """``user_id, created_at`` of every reaction and post before ``as_of``."""
    return events.select("user_id", "created_at").unionByName(
        posts.select(F.col("author_id").alias("user_id"), "created_at")).where(F.col("created_at") < as_of)


def activity_at(actions: DataFrame, times: list[Column]) -> DataFrame:
    """``FEATURES`` of each user active before each of the times, and ``silent``: 1 if no
    action follows within ``DAYS`` days.

    Days with actions are bits of one number, so a user costs a row per task and time."""
    micros = lambda time: F.unix_micros(time.cast("timestamp"))
    age = (micros(F.col("at")) - micros(F.col("created_at"))) / F.lit(86400e6)
    aged = actions.withColumn("at", F.explode(F.array(*times))).select("user_id", "at", age.alias("age")).where(F.col("age") > -DAYS)
    past = F.col("age") > 0
    day = F.call_function("shiftleft", F.lit(1), F.least(F.ceil("age") - 1, F.lit(30)).cast("int"))
    users = aged.groupBy("user_id", "at").agg(
        F.log1p(F.min(F.when(past, F.col("age")))).alias("recency"), F.log1p(F.count_if(past)).alias("actions"),
        F.log1p(F.count_if(past & (F.col("age") <= DAYS))).alias("recent_actions"), F.bit_or(F.when(past, day)).alias("_days"),
        (F.count_if(~past) == 0).cast("double").alias("silent")).where("recency is not null")
    within = {f"days_of_{n}": F.bit_count(F.col("_days").bitwiseAND(F.lit(2**n - 1))) for n in (3, 7, 14)}
    return users.withColumns(within).drop("_days")


def churn_risk(events: DataFrame, posts: DataFrame, as_of: str, earlier: tuple[int, ...] = (7, 9, 11)) -> DataFrame:
    """``user_id, risk``: the probability that a user active before ``as_of`` is not active
    in the ``DAYS`` days from then on.

    Learns from the times ``earlier`` days before ``as_of`` and reads no later rows. If
    nobody was active then, every risk is a half."""
    end = F.lit(as_of).cast("timestamp_ntz")
    actions = actions_before(events, posts, end)
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = gather.transform(activity_at(actions, [end - F.expr(f"INTERVAL {d} DAYS") for d in earlier])).select("features", "silent").persist()
    now = gather.transform(activity_at(actions, [end]))
    try:
        share = past.agg(F.avg("silent")).first()[0]
        if share in (None, 0.0, 1.0):
            return now.select("user_id", F.lit(0.5 if share is None else share).alias("risk"))
        model = LogisticRegression(labelCol="silent", regParam=0.001).fit(past)
    finally:
        past.unpersist()
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("risk"))
