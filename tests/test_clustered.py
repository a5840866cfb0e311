"""Wide rows are brought together by request before they are grouped or ranked."""

from transit_analytics.functions.frames import clustered
from transit_analytics.plans import jobs

from .builders import tiny_tables, trip_events


def below_the_shuffle(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString().split("RepartitionByExpression")[-1].split("Exchange")[-1]


def test_rows_are_not_grouped_or_ranked_where_they_are_read(spark, sf0001):
    for job in (jobs.distinct_event_rows_job, jobs.latest_event_per_status_job):
        plan = below_the_shuffle(job(spark, sf0001))
        assert "Scan" in plan and "Aggregate" not in plan and "WindowGroupLimit" not in plan


def test_clustered_rows_keep_their_repeats(spark):
    events = tiny_tables(spark, trip_events(1, 10, 12, 20) * 2 + trip_events(2, 30, 32, 40)).events
    rows = clustered(events, "transport_request_id")
    assert rows.count() == 15 and rows.distinct().count() == 10
