"""Session and path helpers."""

from skerry.session import ensure_checkpoint_dir, join_path, work_dir
from skerry.sources.topic import as_stream_path


def test_join_path_keeps_uri_schemes():
    assert join_path("s3a://bucket/root/", "skerry", "/wh") == "s3a://bucket/root/skerry/wh"
    assert join_path("/data", "t.parquet") == "/data/t.parquet"


def test_single_dump_file_streams_through_a_glob():
    assert as_stream_path("/data/feed_messages.parquet") == "/data/{feed_messages.parquet}"
    assert as_stream_path("s3a://b/topic/") == "s3a://b/{topic}"
    assert as_stream_path("/data/topic/*.parquet") == "/data/topic/*.parquet"


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = ensure_checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
