"""The churn forecast against what users did next, and without looking ahead."""

import datetime as dt
import os

from skerry.operators.churn import churn_risk
from skerry.plans import engagement

EVENTS, POSTS = "user_id string, created_at timestamp_ntz", "author_id string, created_at timestamp_ntz"


def test_forecast_beats_a_constant(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    events = spark.read.parquet(f"{base}/stored_events.parquet").select("user_id", "created_at")
    posts = spark.read.parquet(f"{base}/stored_posts.parquet").selectExpr("author_id AS user_id", "created_at")
    actions = events.unionByName(posts).toPandas()
    day = (actions.created_at - dt.datetime(2025, 1, 1)) / dt.timedelta(days=1) + 1
    active = lambda start, end: set(actions.user_id[(day >= start) & (day < end)])
    risks = engagement.churn_forecast(spark, base).toPandas().set_index("user_id").risk
    assert set(risks.index) == active(1, 25) and risks.between(0, 1).all() and risks.index.is_unique
    silent = ~risks.index.isin(list(active(25, 32)))
    ranks, n = risks.rank(), silent.sum()
    assert (ranks[silent].sum() - n * (n + 1) / 2) / (n * (len(risks) - n)) >= 0.6
    constant = len(active(1, 18) - active(18, 25)) / len(active(1, 18))
    assert ((risks - silent) ** 2).mean() < ((constant - silent) ** 2).mean()


def test_later_rows_change_nothing_and_small_tables_have_a_result(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [(f"u{u}", day(d)) for u in range(40) for d in range(u % 24 + 1) if (u + d) % 3]
    frame = lambda some: spark.createDataFrame(some, EVENTS)
    none = spark.createDataFrame([], POSTS)
    risk = lambda some: {r.user_id: round(r.risk, 6) for r in churn_risk(frame(some), none, "2025-01-25").collect()}
    assert risk(rows) == risk(rows + [("u1", day(24)), ("new", day(25))])
    assert risk([("a", day(23))]) == {"a": 0.5} and risk([]) == {}
