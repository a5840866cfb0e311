"""Approach times on made-up trips, and their laws on whole tables."""

import os

from transit_analytics.plans import approach, jobs

from .builders import at
from .conftest import data_root

TRIPS = ("order_id long, from_dept long, to_dept long, transporter_id long, assigned_at timestamp_ntz, "
         "acknowledged_at timestamp_ntz, in_progress_at timestamp_ntz, completed_at timestamp_ntz")


def test_starts_follow_the_previous_trip(spark):
    rows = [
        (1, 1, 2, 7, at(0), at(1), at(2), at(10)),
        (2, 3, 4, 7, at(11), at(12), at(15), at(20)),    # from 5, where pair 1-2 ends: 3 minutes
        (3, 1, 2, 7, at(13), at(14), at(22), at(30)),    # acknowledged before the previous trip was over
        (4, 6, 1, 7, at(900), at(901), at(905), at(910)),  # more than eight hours later
        (5, 1, 2, 8, at(0), at(1), at(2), at(10)),
        (6, 1, 2, None, at(20), at(21), at(22), at(30)),
    ]
    ends = spark.createDataFrame([(1, 2, 5), (1, 2, 6), (3, 4, None)], "from_dept long, to_dept long, end_dept long")
    starts = approach.trip_starts(spark.createDataFrame(rows, TRIPS), ends)
    assert {r.order_id: r.start_dept for r in starts.collect()} == {2: 5, 3: 4, 4: 5}
    assert [tuple(r) for r in approach.approaches(starts).collect()] == [(5, 3, 3.0)]


def test_matrix_falls_back_to_paths(spark):
    walks = [(1, 2, 4.0)] * 5 + [(2, 3, 6.0)] * 5 + [(1, 3, 1.0)] * 2 + [(8, 9, 2.0)] * 4
    got = approach.approach_time_matrix(spark.createDataFrame(walks, "from_dept long, to_dept long, duration double"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        (1, 1): (0, 0.0), (1, 2): (5, 4.0), (1, 3): (2, 10.0), (2, 1): (0, 4.0), (2, 2): (0, 0.0),
        (2, 3): (5, 6.0), (3, 1): (0, 10.0), (3, 2): (0, 6.0), (3, 3): (0, 0.0)}


def test_opposite_unobserved_pairs_are_equal(spark):
    """On the largest tables; smaller ones have no pair with enough approaches."""
    matrix = jobs.approach_time_matrix_job(spark, os.path.join(data_root(), "sf0.1")).collect()
    found = {(r.start_dept, r.pickup_dept): r for r in matrix}
    assert found and len(found) == len(matrix)
    guessed = [r for pair, r in found.items() if max(r.n_approaches, found[pair[::-1]].n_approaches) < 5]
    assert any(r.approach_minutes for r in guessed)
    assert all(r.approach_minutes == found[r.pickup_dept, r.start_dept].approach_minutes for r in guessed)
