"""Why requests are no trips, on made-up requests that fail one rule each."""

from transit_analytics.operators.outcomes import request_outcomes
from transit_analytics.plans.pipelines import EventPipeline

from .builders import at, event, tiny_tables, trip_events


def test_each_rule_names_its_requests(spark):
    rows = trip_events(1, 5, 9, 20) + trip_events(2, 5, 9, 20)[:-1] + [event(2, "Completed", at(20), transporter=8)]
    rows += trip_events(3, 5, 9, 20, current_status="Canceled") + trip_events(4, 5, 9, 20, from_loc=99)
    rows += [event(5, "Pending", at(1)), event(5, None, at(2))]
    rows += trip_events(6, 5, 9, 20) + [event(6, s, at(6)) for s in ("Postponed", "Delayed", "Future")]
    rows += [r for r in trip_events(7, 5, 9, 20) if "Assigned" not in r] + [r for r in trip_events(8, 5, 9, 20) if "In Progress" not in r]
    rows += trip_events(9, 5, 5, 5) + trip_events(9, 5, 5, 5)
    ev = EventPipeline(tiny_tables(spark, rows))
    got = request_outcomes(ev.enriched, ev.mapped, ev.trips(), ev.trips(key="request")).collect()
    assert len(got) == 9 and {r.transport_request_id: r.outcome for r in got} == {
        1: "trip", 2: "split", 3: "not_completed", 4: "no_department", 5: "no_status", 6: "interrupted", 7: "unassigned",
        8: "missing_leg", 9: "no_duration"}
