"""Merging old ingest batches: readers, replays and restarts see the same rows."""

import os

from pyspark.sql import functions as F

from skerry.plans import erasure, ingest
from skerry.plans import warehouse as whm
from skerry.sources import tables, topic
from skerry.streaming import compaction
from skerry.streaming import ingest as stream_ingest
from tests.compare import spark_rows


def test_merges_keep_few_batches():
    spans = []
    for i in range(1000):
        while span := compaction.due([s for s in spans if s[1] < i], 4):
            spans = [s for s in spans if not span[0] <= s[0] <= span[1]] + [span]
        spans.append((i, i))
        covered = [n for a, b in spans for n in range(a, b + 1)]
        assert sorted(covered) == list(range(i + 1)) and len(spans) <= 4 * 5 + 1


def test_ingest_merges_old_batches_and_survives_replays(spark, sf0001, tmp_path):
    source, wh = str(tmp_path / "topic"), whm.Warehouse(str(tmp_path / "wh"))
    messages = topic.read_topic(spark, tables.table_path(sf0001, "feed_messages"))
    messages.repartition(14).write.parquet(source)
    seen = []

    def watch(batch_id):
        seen.append(whm.stored_reactions(spark, wh).count())

    want = spark_rows(ingest.topic_reactions(spark, sf0001))
    got = stream_ingest.run_ingest(spark, wh, source, max_per_trigger=1, after_batch=watch, fan_in=3)
    assert spark_rows(got) == want and seen == sorted(seen) and seen[-1] == len(want)
    live, covered = wh.batches(spark, "events")
    assert len(live) <= 7 and whm.stream_batch(0, 8) in live
    rejected = wh.quarantine(spark).count()
    assert rejected == ingest.event_validate(spark, sf0001).where("reject_reason is not null").count()

    # A covered batch that is replayed adds nothing.
    whm.store_batch(spark, wh, messages.limit(200), whm.stream_batch(4))
    assert spark_rows(whm.stored_reactions(spark, wh)) == want
    # New messages after a restart are merged with the batches of the first run.
    messages.repartition(6).write.mode("append").parquet(source)
    again = stream_ingest.run_ingest(spark, wh, source, max_per_trigger=1, fan_in=3)
    assert again.count() == 2 * len(want) and wh.quarantine(spark).count() == 2 * rejected
    assert len(wh.batches(spark, "events")[0]) <= 9

    user = again.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first().user_id
    wh = erasure.erase_users(spark, wh, spark.createDataFrame([(user,)], "user_id string"))
    assert whm.stored_reactions(spark, wh).count() == 2 * sum(r[3] != user for r in want)
    for folder in os.listdir(tmp_path / "wh/events"):
        if folder.startswith("batch="):
            assert spark.read.parquet(str(tmp_path / "wh/events" / folder)).where(F.col("user_id") == user).isEmpty()
