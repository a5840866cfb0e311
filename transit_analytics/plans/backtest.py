"""Test of the estimate matrix on trips that came after the ones it was built from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import cut_lineage
from transit_analytics.functions.timing import exact_minutes, seconds_from_minutes
from transit_analytics.operators import pairs
from transit_analytics.plans.pipelines import MatrixPipeline

_PAIR = ["from_dept", "to_dept"]


def matrix_backtest(trips: DataFrame, min_trips: int = config.MIN_TRIPS) -> DataFrame:
    """Error of each month's trips against estimates from trips completed before the month.

    ``source`` tells whether a pair's estimate was observed, a path through
    other departments, or none.  Trips are first counted per pair, months and
    whole seconds; everything after that grows with the pairs and not with
    the trips, however many one pair has.
    """
    def month(time):
        return F.trunc(F.to_date(time), "month")

    counts = cut_lineage(trips.groupBy(
        *_PAIR, month("assigned_at").alias("month"), month("completed_at").alias("done"),
        seconds_from_minutes(F.col("duration")).alias("seconds")).agg(F.count(F.lit(1)).alias("n")))
    months = [r.month for r in counts.select("month").distinct().orderBy("month").collect()]
    known = [_estimates_before(counts, m, min_trips) for m in months]
    if not known:
        known = [counts.limit(0).select("month", *_PAIR, F.lit("").alias("source"), F.lit(0.0).alias("estimate"))]
    judged = counts.join(reduce(DataFrame.unionByName, known), ["month", *_PAIR], "left")
    error = F.col("estimate") - exact_minutes(F.col("seconds"))
    return judged.groupBy("month", F.coalesce("source", F.lit("none")).alias("source")).agg(
        F.sum("n").alias("n_trips"), (F.sum(F.abs(error) * F.col("n")) / F.sum("n")).alias("mae"),
        (F.sum(error * F.col("n")) / F.sum("n")).alias("bias"))


def _estimates_before(counts: DataFrame, month, min_trips: int) -> DataFrame:
    stats = counts.where(F.col("done") < F.lit(month)).groupBy(*_PAIR).agg(
        F.sum("n").alias("count"), F.sum(F.col("seconds") * F.col("n")).alias("total"),
    ).where(F.col("count") >= min_trips).select(*_PAIR, "count", pairs.mean_from_sums().alias("avg_time"))
    found = MatrixPipeline(None, None, None, pair_stats=stats).estimates
    return found.where(F.col("transit_time_pred").isNotNull()).select(
        F.lit(month).alias("month"), *_PAIR,
        F.when(F.col("avg_time").isNotNull(), "observed").otherwise("path").alias("source"),
        F.col("transit_time_pred").alias("estimate"))
