"""What became of requests: which rule kept them from being trips, and what delays cost the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import bounded_broadcast
from transit_analytics.functions.timing import seconds_between
from transit_analytics.operators.pairs import PAIR, pair_duration_stats
from transit_analytics.operators.trips import latest_event_per_status, pivot_status_times, trip_keys

# The rules of trip assembly in their order, by what a request lacks that fails them.
ROW_RULES = ("not_completed", "no_department", "no_unit", "no_status")
GROUP_RULES = ("interrupted", "unassigned", "missing_leg", "no_duration")


def _passed(rules) -> F.Column:
    """How many of the rules hold one after the other."""
    out = F.lit(len(rules))
    for k, rule in reversed([*enumerate(rules)]):
        out = F.when(F.coalesce(rule, F.lit(False)), out).otherwise(k)
    return out


def request_outcomes(enriched: DataFrame, mapped: DataFrame, trips: DataFrame, by_request: DataFrame) -> DataFrame:
    """One row per request: ``trip``, ``split`` (a trip only if its rows need not agree), or the
    first rule that leaves none of its rows or groups."""
    col = F.col
    rows = _passed([
        col("current_status") == "Completed", col("from_dept").isNotNull() & col("to_dept").isNotNull(),
        col("from_unit").isNotNull() & col("to_unit").isNotNull(),
        col("assignment_status").isNotNull() & (col("assignment_status") != "Pending")])
    got_rows = enriched.groupBy("order_id").agg(F.max(rows).alias("rows"))
    latest = latest_event_per_status(mapped)
    wide = pivot_status_times(latest, trip_keys(latest), suffix="_at")
    first, second = seconds_between("acknowledged_at", "in_progress_at"), seconds_between("in_progress_at", "completed_at")
    halted = [col(config.STATUS_COLUMNS[s] + "_at").isNotNull() for s in config.INTERRUPTION_STATUSES]
    groups = _passed([~(halted[0] & halted[1] & halted[2]), col("assigned_at").isNotNull(),
                      first.isNotNull() & second.isNotNull(), first + second > 0])
    got_groups = wide.groupBy("order_id").agg(F.max(groups).alias("groups"))
    ends = trips.select("order_id", F.lit("trip").alias("kind")).unionByName(by_request.select("order_id", F.lit("split").alias("kind"))).groupBy(
        "order_id").agg(F.max("kind").alias("kind"))  # "trip" comes after "split"
    name = lambda rules, at: F.element_at(F.array(*map(F.lit, rules)), at + 1)
    return got_rows.join(got_groups, "order_id", "left").join(ends, "order_id", "left").select(
        col("order_id").alias("transport_request_id"),
        F.coalesce("kind", F.when(col("rows") < len(ROW_RULES), name(ROW_RULES, col("rows"))).otherwise(name(GROUP_RULES, col("groups")))).alias("outcome"))


def delay_costs(trips: DataFrame, events: DataFrame, min_trips: int = config.MIN_TRIPS) -> DataFrame:
    """Trips and extra minutes per origin department and delay reason.

    A trip is compared with the mean of its pair's undelayed trips, if there
    are ``min_trips`` of them.  A trip with several reasons counts under each.
    """
    reasons = events.where(F.col("transport_delay_reason").isNotNull()).select(
        F.col("transport_request_id").alias("order_id"), F.col("transport_delay_reason").alias("delay_reason")).distinct()
    usual = bounded_broadcast(pair_duration_stats(trips.join(reasons, "order_id", "left_anti"), min_trips).select(*PAIR, "avg_time"))
    extra = F.col("duration") - F.col("avg_time")
    return trips.join(reasons, "order_id").join(usual, [*PAIR], "left").groupBy("from_dept", "delay_reason").agg(
        F.count("*").alias("n_trips"), F.count("avg_time").alias("n_compared"),
        F.sum(F.when(F.abs(extra) < 1e-6, 0.0).otherwise(extra)).alias("extra_minutes"))
