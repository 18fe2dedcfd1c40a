"""Influence of users: PageRank over weighted reactions.

A reaction passes weight from the reacting user to the post's author. A user's influence
is shared out in proportion to the weight given; that of users who give none is spread
over everybody."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from skerry.operators.engagement import LIKE, LIKE_WEIGHT, REPOST, REPOST_WEIGHT
from skerry.session import stored


def given_weights(events: DataFrame, posts: DataFrame) -> DataFrame:
    """``user_id, author_id, weight``: what each user gave to each other author.

    Reactions are counted per user and post before they meet the post's author."""
    weight = F.when(F.col("event_type") == LIKE, LIKE_WEIGHT).when(F.col("event_type") == REPOST, REPOST_WEIGHT)
    per_post = events.where(F.col("event_type").isin(LIKE, REPOST)).groupBy("user_id", "post_id").agg(F.sum(weight).alias("weight"))
    return (per_post.join(posts.select("post_id", "author_id"), "post_id").where("user_id <> author_id")
            .groupBy("user_id", "author_id").agg(F.sum("weight").alias("weight")))


ROUNDS_PER_STEP = 4


def influence(spark: SparkSession, weights: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
              most_rounds: int = 200) -> DataFrame:
    """``user_id, influence`` of every user in ``weights``; the values sum to 1.

    Rounds end when no scaled value changed by more than ``tolerance`` of itself. What is still
    missing then is about ``damping / (1 - damping)`` times that.

    What idle users spread over everybody raises all values by the same factor. So it is left
    out of the rounds, and the values are scaled to a sum of 1 at the end.

    Each round is one join and one aggregate, and shuffles a number per link at most: users
    have short ids, links stay partitioned by giver, and received sums arrive in the same
    partitions. Values are stored once in ``ROUNDS_PER_STEP`` rounds."""
    weights = stored(spark, weights, "weights")
    givers = weights.groupBy("user_id").agg(F.sum("weight").alias("total"))
    receivers = weights.select(F.col("author_id").alias("user_id")).distinct()
    users = stored(spark, givers.join(receivers, "user_id", "full").select("user_id", F.monotonically_increasing_id().alias("id"), "total"), "users")
    count = users.count()
    if not count:
        return users.select("user_id", F.lit(0.0).alias("influence"))
    authors = users.select(F.col("user_id").alias("author_id"), F.col("id").alias("receiver"))
    shares = weights.join(users, "user_id").join(authors, "author_id").select(F.col("id").alias("giver"), "receiver", (F.col("weight") / F.col("total")).alias("share"))
    # The link of every user to themselves keeps those in the rounds who receive nothing.
    selves = users.select(F.col("id").alias("giver"), F.col("id").alias("receiver"), F.lit(0.0).alias("share"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (stored(spark, shares.unionByName(selves), "links").repartition(partitions, "giver")
             .sortWithinPartitions("giver").persist(StorageLevel.MEMORY_AND_DISK))

    values = users.select("id", F.lit(1.0 / count).alias("value"))
    received = F.lit(1.0 / count) + damping * F.sum(F.col("value") * F.col("share"))
    before = F.max(F.when(F.col("giver") == F.col("receiver"), F.col("value")))
    growth = F.col("value") / F.col("before")

    def passed(values: DataFrame) -> GroupedData:
        return links.join(values, F.col("giver") == F.col("id")).groupBy("receiver")

    try:
        for _ in range(0, most_rounds, ROUNDS_PER_STEP):
            for _ in range(ROUNDS_PER_STEP - 1):
                values = passed(values).agg(received.alias("value")).withColumnRenamed("receiver", "id")
            seen = Observation()
            last = passed(values).agg(received.alias("value"), before.alias("before")).withColumnRenamed("receiver", "id").observe(
                seen, F.min(growth).alias("least"), F.max(growth).alias("most"), F.sum("value").alias("sum"), F.sum("before").alias("sum_before"))
            values = stored(spark, last.drop("before"), "influence")
            all_grew = seen.get["sum"] / seen.get["sum_before"]
            if max(seen.get["most"] / all_grew - 1, 1 - seen.get["least"] / all_grew) <= tolerance:
                break
    finally:
        links.unpersist()
    return users.join(values, "id").select("user_id", (F.col("value") / seen.get["sum"]).alias("influence"))
