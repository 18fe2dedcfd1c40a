"""How the parsing of a topic dump is spread over tasks."""

import os

import pytest

from skerry.plans import streams
from skerry.sources import tables, topic


@pytest.fixture
def dump(spark, sf0001, monkeypatch):
    """A dump of eleven times what one task parses."""
    path = tables.table_path(sf0001, "feed_messages")
    monkeypatch.setattr(topic, "TASK_BYTES", -(-os.path.getsize(path) // 11))
    return path


def test_a_large_dump_is_read_by_more_tasks(spark, dump):
    assert topic.parse_tasks(spark, dump) == 11
    assert topic.read_topic(spark, dump).rdd.getNumPartitions() == 11


def test_a_large_dump_is_streamed_by_more_tasks(spark, sf0001, dump):
    # Each task of the only batch writes one file.
    assert len(streams.stream_ingest(spark, sf0001).inputFiles()) == 11
