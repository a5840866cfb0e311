"""Busy and waiting time on made-up trips, and the backtest against a plain recount."""

import datetime as dt
from collections import defaultdict

import pytest
from transit_analytics.plans.backtest import matrix_backtest

from .builders import at


def test_backtest_uses_earlier_trips_only(spark):
    """Pairs 1-2 and 2-3 are well observed in May; June asks for them, for 1-3, and for a pair with 9."""
    schema = "from_dept long, to_dept long, assigned_at timestamp_ntz, completed_at timestamp_ntz, duration double"

    def trip(a, b, month, minutes):
        start = dt.datetime(2024, month, 5)
        return a, b, start, start + dt.timedelta(minutes=minutes), float(minutes)

    rows = [trip(1, 2, 5, 10)] * 5 + [trip(2, 3, 5, 20)] * 5 + [trip(1, 9, 5, 7)] * 4
    rows += [trip(1, 2, 6, 12), trip(1, 2, 6, 6), trip(1, 3, 6, 33), trip(2, 2, 6, 20), trip(1, 9, 6, 7)]
    got = defaultdict(dict)
    for r in matrix_backtest(spark.createDataFrame(rows, schema)).collect():
        got[r.month.month][r.source] = (r.n_trips, r.mae, r.bias)
    assert got[5] == {"none": (14, None, None)}
    assert got[6] == {"observed": (2, 3.0, 1.0), "none": (1, None, None), "path": (2, pytest.approx(2.75), pytest.approx(-0.25))}
    assert matrix_backtest(spark.createDataFrame([], schema)).count() == 0
