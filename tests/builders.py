"""Small hand-built inputs for the semantic tests."""

from __future__ import annotations

import datetime as dt

from transit_analytics.sources.tables import (DEPT_UNIT_SCHEMA, EVENT_SCHEMA, HIERARCHY_SCHEMA,
                                              LOCATION_SCHEMA, UNIT_RULE_SCHEMA, UNITS, Tables)

DAY = dt.datetime(2024, 6, 3)


def at(minutes: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minutes)


def event(request, status, when, transporter=7, from_loc=1, to_loc=2, **extra):
    row = {f.name: None for f in EVENT_SCHEMA.fields}
    row.update(
        transport_request_id=request, transport_type="Patient", transport_from_location="LRK 1 A",
        transport_from_location_id=from_loc, transport_to_location="LRK 2 B", transport_to_location_id=to_loc,
        transport_mode="Stretcher", request_source="Scheduling", region_id=11,
        region_name="Larkspur Health Region", current_status="Completed", assignment_status=status,
        event_instant_local_dttm=when, transporter_id=transporter, transport_date=DAY,
        etl_load_dttm=DAY + dt.timedelta(days=1),
    )
    row.update(extra)
    return tuple(row[f.name] for f in EVENT_SCHEMA.fields)


def trip_events(request, ack, ip, done, transporter=7, **extra):
    """Assigned, acknowledged, in progress and completed rows of one request."""
    return [
        event(request, "Pending", at(ack - 2), transporter=None, **extra),
        event(request, "Assigned", at(ack - 1), transporter, **extra),
        event(request, "Acknowledged", at(ack), transporter, **extra),
        event(request, "In Progress", at(ip), transporter, **extra),
        event(request, "Completed", at(done), transporter, **extra),
    ]


def tiny_tables(spark, events):
    locations = [(1, "LRK 1 A", 100, "DEPT A"), (2, "LRK 2 B", 200, "DEPT B")]
    units = [(100, "Dept A", "north_tower"), (200, "Dept B", "imaging")]
    rules = [tuple(["north_tower"] + ["B"] * len(UNITS)), tuple(["imaging"] + ["A"] * len(UNITS))]
    hierarchy = [("1 A", "LRK DEPT A"), ("2 B", "LRK DEPT B")]
    return Tables(
        events=spark.createDataFrame(events, EVENT_SCHEMA),
        locations=spark.createDataFrame(locations, LOCATION_SCHEMA),
        dept_units=spark.createDataFrame(units, DEPT_UNIT_SCHEMA),
        unit_rules=spark.createDataFrame(rules, UNIT_RULE_SCHEMA),
        hierarchy=spark.createDataFrame(hierarchy, HIERARCHY_SCHEMA),
    )
