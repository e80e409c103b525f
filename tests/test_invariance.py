"""Results do not depend on the session time zone or on the number of shuffle partitions."""

import pytest

from hostelry.plans.registry import JOBS

TIME_JOBS = ["daily_revenue", "occupancy_metrics", "kpi_changes", "daypart_tags", "overdue_report",
             "task_completion_report", "upcoming_birthdays", "offer_validity", "provider_todo_board",
             "operations_snapshot", "shop_order_pricing", "distinct_guests_by_channel_approx", "staff_performance",
             "task_stats", "member_profiles"]
SHUFFLE_JOBS = ["chat_history", "loyalty_ledger", "cart_replay", "complaint_duplicates", "task_details",
                "notification_feed", "review_ranking", "profile_edit_coalescing", "proposal_status_notices"]


def snapshot(spark, root, names):
    out = {}
    for n in names:
        df = JOBS[n](spark, root)
        cols = [c for c, t in df.dtypes if t != "timestamp"]
        out[n] = sorted(map(str, df.select(*cols).collect()))
    return out


@pytest.fixture
def restore(spark):
    tz = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    yield
    spark.conf.set("spark.sql.session.timeZone", tz)
    spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_session_time_zone_does_not_matter(spark, sf_dir, restore):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = snapshot(spark, sf_dir, TIME_JOBS)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    assert snapshot(spark, sf_dir, TIME_JOBS) == utc


def test_shuffle_partitioning_does_not_matter(spark, sf_dir, restore):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = snapshot(spark, sf_dir, SHUFFLE_JOBS)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    assert snapshot(spark, sf_dir, SHUFFLE_JOBS) == one
