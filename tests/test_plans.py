"""Physical plan shapes the jobs rely on at scale: filters and column pruning
reach the Parquet scan, aggregates combine before shuffling, top-k stays
bounded, and the hot post is collapsed before its join."""

import contextlib
import io

from skerry.plans import engagement, ratings


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_range_filter_reaches_scan(spark, sf001):
    text = plan(engagement.hour_range_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(engagement.hourly_user_actions(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("post_id" not in line and "event_id" not in line for line in read)


def test_counts_combine_before_shuffle(spark, sf001):
    text = plan(engagement.hourly_post_stats(spark, sf001))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_reactions_are_aggregated_before_author_join(spark, sf001):
    text = plan(engagement.events_with_authors(spark, sf001))
    first_join = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    # In the formatted tree the join sits above an aggregate of the reactions.
    assert "HashAggregate" in text[first_join:]


def test_leaderboards_use_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(engagement.hourly_leaderboards(spark, sf001))


def test_samples_are_bounded_top_n(spark, sf001):
    assert "TakeOrderedAndProject" in plan(ratings.tag_sample(spark, sf001))


def test_single_hour_report_reads_only_its_hour(spark, sf001):
    text = plan(engagement.most_liked_users(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert sum("GreaterThanOrEqual(created_at" in line for line in scans) >= 2


def test_post_leaderboard_uses_group_limit(spark, sf001):
    assert "WindowGroupLimit" in plan(engagement.most_liked_posts(spark, sf001))
