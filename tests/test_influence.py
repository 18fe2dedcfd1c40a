"""Influence of users against the exact solution of its equations."""

import random

import numpy as np

from skerry.operators import influence
from skerry.plans import engagement
from skerry.session import stored

EVENTS = "event_type string, user_id string, post_id string"


def exact(events, posts, damping=0.85) -> dict:
    author = dict(posts)
    weight = {"like": 3, "repost": 37}
    given = [(u, author[p], weight[t]) for t, u, p in events if t in weight and p in author and author[p] != u]
    users = sorted({x for u, a, _ in given for x in (u, a)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    passed = np.zeros((n, n))
    for u, a, w in given:
        passed[at[a], at[u]] += w
    total = passed.sum(axis=0)
    passed = np.where(total > 0, passed / np.where(total > 0, total, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))
    return dict(zip(users, values))


def check(found: dict, wanted: dict) -> None:
    assert found.keys() == wanted.keys()
    assert abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[u] / wanted[u] - 1) for u in wanted) < 1e-3


def test_influence_equals_the_exact_solution(spark):
    draw = random.Random(6)
    posts = [(f"p{i}", f"u{int(60 * draw.random() ** 3)}") for i in range(150)]
    events = [(draw.choice(["like", "like", "repost", "comment"]), f"u{draw.randint(20, 99)}", f"p{int(180 * draw.random() ** 2)}") for _ in range(1200)]
    events += [("repost", "far", "p0")] * 3 + [("like", "u1", p) for p, a in posts if a == "u1"]
    weights = influence.given_weights(spark.createDataFrame(events, EVENTS), spark.createDataFrame(posts, "post_id string, author_id string"))
    check(dict(influence.influence(spark, weights).collect()), exact(events, posts))


def test_a_slowly_mixing_chain_is_solved_too(spark):
    posts = [(f"p{i}", f"u{i}") for i in range(40)]
    events = [("like", f"u{i + 1}", f"p{i}") for i in range(39)] + [("like", "u0", "p1")]
    weights = influence.given_weights(spark.createDataFrame(events, EVENTS), spark.createDataFrame(posts, "post_id string, author_id string"))
    check(dict(influence.influence(spark, weights).collect()), exact(events, posts))


def test_influence_of_stored_users(spark, odd):
    events = spark.read.parquet(f"{odd}/stored_events.parquet").select("event_type", "user_id", "post_id").collect()
    posts = spark.read.parquet(f"{odd}/stored_posts.parquet").select("post_id", "author_id").collect()
    check(dict(engagement.user_influence(spark, odd).collect()), exact(events, posts))


def test_nobody_reacts(spark):
    none = influence.given_weights(spark.createDataFrame([], EVENTS), spark.createDataFrame([], "post_id string, author_id string"))
    assert influence.influence(spark, none).isEmpty()


def test_values_are_stored_once_in_several_rounds(spark, monkeypatch):
    names = []
    monkeypatch.setattr(influence, "stored", lambda s, df, name: names.append(name) or stored(s, df, name))
    posts = [(f"p{i}", f"u{i}") for i in range(40)]
    events = [("like", f"u{i + 1}", f"p{i}") for i in range(39)] + [("like", "u0", "p1")]
    weights = influence.given_weights(spark.createDataFrame(events, EVENTS), spark.createDataFrame(posts, "post_id string, author_id string"))
    check(dict(influence.influence(spark, weights, tolerance=0, most_rounds=80).collect()), exact(events, posts))
    assert names.count("influence") <= 20
