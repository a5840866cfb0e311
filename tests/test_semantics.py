"""Hand-worked cases for the trip, name, rounding, histogram and end-location rules."""

import pytest
from pyspark.sql import functions as F

from transit_analytics.functions.names import canonical_name
from transit_analytics.functions.numeric import round_half_even
from transit_analytics.operators import audit, estimates, lookups, pairs
from transit_analytics.plans.pipelines import EventPipeline, NamePipeline

from .builders import at, event, tiny_tables, trip_events


def trips_of(spark, rows, **kw):
    return EventPipeline(tiny_tables(spark, rows)).trips(**kw)


def test_latest_acknowledgement_wins(spark):
    rows = trip_events(1, ack=2, ip=5, done=15) + [event(1, "Acknowledged", at(0))]
    got = trips_of(spark, rows).collect()
    assert [r["duration"] for r in got] == [13.0]


def test_handover_splits_unless_keyed_by_request(spark):
    rows = trip_events(1, ack=2, ip=5, done=15)
    rows = [r if r[20] not in ("In Progress", "Completed") else
            event(1, r[20], r[21], transporter=99) for r in rows]
    assert trips_of(spark, rows).count() == 0
    by_request = trips_of(spark, rows, key="request").collect()
    assert [(r["duration"], r["transporter_id"]) for r in by_request] == [(13.0, 99)]


def test_leg_units_in_both_assemblies(spark):
    rows = trip_events(1, ack=0, ip=0.75, done=90.75)
    assert [r["duration"] for r in trips_of(spark, rows).collect()] == [90.75]
    name_trips = NamePipeline(tiny_tables(spark, rows)).trips.collect()
    assert [(r["ack_to_ip"], r["ip_to_completed"], r["duration"]) for r in name_trips] == [(0, 90, 90)]


def test_interruption_rules(spark):
    rows = trip_events(1, ack=2, ip=5, done=15) + [event(1, "Delayed", at(3))]
    assert trips_of(spark, rows, drop_when="all").count() == 1
    assert trips_of(spark, rows, drop_when="any").count() == 0
    every = rows + [event(1, "Postponed", at(3)), event(1, "Future", at(3))]
    assert trips_of(spark, every, drop_when="all").count() == 0


def test_canonical_names(spark):
    df = spark.createDataFrame([("site 4 west",), ("a site b",), (" lrk-4 west ",), ("LRK 4 WEST",),
                                ("café lrk.2",)], "n string")
    got = [r[0] for r in df.select(canonical_name("n", "SITE")).collect()][:2]
    assert got == ["4 WEST", "AB"]
    got = [r[0] for r in df.select(canonical_name("n")).collect()][2:]
    assert got == ["4 WEST ", "4 WEST", "CAFÉ2"]


def test_null_names_match_in_the_name_join(spark):
    rows = trip_events(1, ack=0, ip=3, done=10, transport_from_location=None)
    tables = tiny_tables(spark, rows)
    tables = tables.__class__(**{**tables.__dict__, "hierarchy": spark.createDataFrame(
        [(None, "LRK DEPT X"), ("2 B", "LRK DEPT B")], "loc_descr string, dept_descr string")})
    got = NamePipeline(tables).enriched.select("from_dept").distinct().collect()
    assert [r[0] for r in got] == ["DEPT X"]


def test_placeholder_and_null_departments(spark):
    h = spark.createDataFrame([("4 WEST", "UNASSIGNED DEPARTMENT"), ("5 EAST", None),
                               ("6 NORTH", "LRK 6 NORTH")], "loc_descr string, dept_descr string")
    got = {r["loc"]: r["dept"] for r in lookups.location_name_lookup(h).collect()}
    assert got == {"4 WEST": "4 WEST", "5 EAST": None, "6 NORTH": "6 NORTH"}


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(2.25,), (2.35,), (0.1 + 0.2 + 2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [2.2, 2.4, 2.3, None]


def test_histogram_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([("a", "b", 1.5), ("a", "b", 1.6), ("a", "b", 4.0)],
                               "from_dept string, to_dept string, duration double")
    got = sorted((r["bin"], r["n_trips"]) for r in pairs.duration_histogram(df).collect())
    assert got == [(1, 1), (2, 1), (3, 0), (4, 1)]


def test_end_location_codes(spark):
    df = spark.createDataFrame([("A", 1, 2), ("B", 1, 2), ("D", 1, 2), ("I", 1, 2), (None, 1, 2)],
                               "code string, f long, t long")
    out = df.select(estimates.end_department(lookups.rule_code_expr(F.col("code")), F.col("f"), F.col("t")))
    assert [r[0] for r in out.collect()] == [1, 2, 4100200000363, None, None]


def test_overlap_audit_returns_context(spark):
    # Six consecutive made-up trips of one transporter; the third ends after
    # the fourth is acknowledged.
    rows = []
    for i in range(6):
        done = at(10 * i + 8) if i != 2 else at(10 * (i + 1) + 2)
        rows.append((7, 100 + i, "A", "B", at(10 * i), done))
    df = spark.createDataFrame(rows, "transporter_id long, order_id long, from_dept string, "
                                     "to_dept string, acknowledged_at timestamp_ntz, "
                                     "completed_at timestamp_ntz")
    got = sorted(r["order_id"] for r in audit.overlap_audit(df).collect())
    assert got == [101, 102, 103, 104]


def test_rank_has_no_gaps_or_ties(spark):
    trips = spark.createDataFrame([(1, 2)] * 3 + [(2, 1)] * 3 + [(3, 3)] * 5 + [(1, 3)],
                                  "from_dept long, to_dept long")
    got = sorted((r["rank"], r["from_dept"], r["to_dept"], r["count"])
                 for r in pairs.rank_busiest_pairs(trips).collect())
    assert got == [(1, 3, 3, 5), (2, 1, 2, 3), (3, 2, 1, 3), (4, 1, 3, 1)]
