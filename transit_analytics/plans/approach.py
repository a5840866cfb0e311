"""How long a transporter without a patient takes to the next pick-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import cut_lineage, with_neighbours
from transit_analytics.functions.timing import exact_minutes, seconds_between
from transit_analytics.operators import pairs
from transit_analytics.plans.pipelines import MatrixPipeline

_PAIR = ["from_dept", "to_dept"]
MAX_GAP_HOURS = 8


def trip_starts(trips: DataFrame, matrix: DataFrame) -> DataFrame:
    """Trips with where and when the transporter's previous trip ended (``start_dept``, ``free_since``).

    A trip ends at the department that the estimate matrix names for its pair,
    else at its destination.  A transporter's first trip has no start and is
    left out, as are trips without a transporter.  Trips are read in ranges
    that borrow the row before them, so a busy transporter is no single task.
    """
    ends = matrix.groupBy(*_PAIR).agg(F.min("end_dept").alias("__end"))
    ended = trips.where(F.col("transporter_id").isNotNull()).join(ends, _PAIR, "left").withColumn(
        "__end", F.coalesce("__end", "to_dept"))
    order = ["assigned_at", "order_id", *_PAIR]
    ranges = with_neighbours(ended, [F.col(c) for c in ("transporter_id", *order)], 1, 0)
    previous = Window.partitionBy("range", "transporter_id").orderBy(*order)
    return ranges.withColumns({
        "start_dept": F.lag("__end").over(previous), "free_since": F.lag("completed_at").over(previous),
    }).where(F.col("own") & F.col("start_dept").isNotNull()).drop("range", "own", "__end")


def approaches(starts: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Walks to a pick-up: from ``from_dept``, where the transporter was, to ``to_dept``, in minutes.

    Counts trips acknowledged when the previous one was over, and at most
    ``max_gap_hours`` later; the walk lasts until the trip is in progress.
    """
    walk = seconds_between("acknowledged_at", "in_progress_at")
    latest = F.col("free_since") + F.make_dt_interval(F.lit(0), F.lit(max_gap_hours))
    return starts.where(
        (F.col("free_since") <= F.col("acknowledged_at")) & (F.col("acknowledged_at") <= latest) & (walk >= 0)
    ).select(F.col("start_dept").alias("from_dept"), F.col("from_dept").alias("to_dept"),
             exact_minutes(walk).alias("duration"))


def approach_time_matrix(walks: DataFrame, min_walks: int = config.MIN_TRIPS) -> DataFrame:
    """Minutes of approach for every pair of departments that end a well-observed pair.

    The mean of at least ``min_walks`` approaches, else the shortest path over
    such means in either direction, null if there is none.  Staying in a
    department without a mean of its own takes no time.
    """
    sums = cut_lineage(pairs.pair_duration_sums(walks))
    stats = sums.where(F.col("count") >= min_walks).select(*_PAIR, "count", pairs.mean_from_sums().alias("avg_time"))
    estimates = MatrixPipeline(None, None, None, same_dept_value=0.0, pair_stats=stats).estimates
    return estimates.join(sums.select(*_PAIR, "count"), _PAIR, "left").select(
        F.col("from_dept").alias("start_dept"), F.col("to_dept").alias("pickup_dept"),
        F.coalesce("count", F.lit(0)).cast("long").alias("n_approaches"),
        F.col("transit_time_pred").alias("approach_minutes"))
