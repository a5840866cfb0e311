"""Data-quality diagnostics: name cleaning, unmatched ids, handovers, overlaps, load lag,
column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import bounded_broadcast, with_neighbours
from transit_analytics.functions.names import canonical_name
from transit_analytics.operators.trips import latest_event_per_status


def canonicalize_location_names(events: DataFrame, token: str = config.SITE_TOKEN) -> DataFrame:
    """Every distinct raw location name, its cleaned form and its number of
    occurrences over both sides."""
    names = (
        events.select(F.col("transport_from_location").alias("raw_name"))
        .unionByName(events.select(F.col("transport_to_location").alias("raw_name")))
        .where(F.col("raw_name").isNotNull())
    )
    return names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_name", canonical_name("raw_name", token).alias("clean_name"), "n_rows")


def unmatched_location_report(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Per side and location id (null included) without a mapped department:
    event rows and distinct requests."""
    mapped = bounded_broadcast(
        locations.where(F.col("department_id").isNotNull()).select(
            F.col("location_id").alias("__mapped")).distinct())
    sides = []
    for side, col in (("from", "transport_from_location_id"), ("to", "transport_to_location_id")):
        s = events.select(F.lit(side).alias("side"), F.col(col).alias("location_id"),
                          "transport_request_id")
        sides.append(s.join(mapped, s["location_id"] == mapped["__mapped"], "left_anti"))
    rows = sides[0].unionByName(sides[1])
    return rows.groupBy("side", "location_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("transport_request_id").alias("n_requests"),
    )


_HANDOVER_STATUSES = ("Assigned", "Acknowledged", "In Progress", "Completed")


def handover_requests(events: DataFrame) -> DataFrame:
    """Completed requests whose kept timed-status rows name two or more transporters."""
    rows = events.where(
        (F.col("current_status") == F.lit("Completed"))
        & F.col("assignment_status").isin(*_HANDOVER_STATUSES)
    ).select("transport_request_id", "assignment_status", "event_instant_local_dttm",
             "transporter_id").repartition("transport_request_id")  # serves both steps below
    latest = latest_event_per_status(rows, "transport_request_id", "assignment_status",
                                     "event_instant_local_dttm")
    per_request = latest.groupBy("transport_request_id").agg(
        # At most one row per status is left, so the sets stay tiny.
        F.size(F.collect_set("transporter_id")).cast("long").alias("n_transporters"),
        F.max(F.when(F.col("assignment_status") == F.lit("Completed"), F.col("transporter_id")))
        .alias("completed_by"),
    )
    return per_request.where(F.col("n_transporters") >= 2)


def overlap_audit(trips: DataFrame) -> DataFrame:
    """Trips a transporter completed after acknowledging the next trip, with
    one trip before and two after each flagged one.

    Trips are ordered per transporter by acknowledgement time, then request;
    trips without a transporter form one group.  The trips of all transporters
    are dealt to tasks by ranges of that order, and each range borrows the few
    trips around it from its neighbours, so a busy transporter spreads over
    many tasks.
    """
    columns = ["transporter_id", "order_id", "from_dept", "to_dept", "acknowledged_at", "completed_at"]
    order = [F.col("acknowledged_at").asc_nulls_first(), F.col("order_id").asc(),
             F.col("from_dept").asc_nulls_first(), F.col("to_dept").asc_nulls_first()]
    ranged = with_neighbours(trips.select(*columns), [F.col("transporter_id").asc_nulls_first(), *order], before=2, after=2)
    w = Window.partitionBy("range", "transporter_id").orderBy(*order)
    flagged = ranged.withColumn("next_acknowledged_at", F.lead("acknowledged_at").over(w))
    flagged = flagged.withColumn(
        "flag",
        F.when(F.col("completed_at").isNotNull() & F.col("next_acknowledged_at").isNotNull(),
               (F.col("completed_at") > F.col("next_acknowledged_at")).cast("int")),
    )
    near = flagged.withColumns({
        "__prev1": F.lag("flag", 1).over(w),
        "__prev2": F.lag("flag", 2).over(w),
        "__next1": F.lead("flag", 1).over(w),
    })
    hit = F.lit(1)
    return near.where("own").where(
        (F.col("flag") == hit) | (F.col("__prev1") == hit) | (F.col("__prev2") == hit)
        | (F.col("__next1") == hit)
    ).select(*columns, "next_acknowledged_at", "flag")


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Rows and distinct requests per whole day (truncated) from event to load."""
    lag = F.expr("timestampdiff(SECOND, event_instant_local_dttm, etl_load_dttm) div 86400")
    rows = events.where(F.col("event_instant_local_dttm").isNotNull()).select(
        lag.cast("long").alias("lag_days"), "transport_request_id")
    return rows.groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("transport_request_id").alias("n_requests"),
    )


def column_completeness(df: DataFrame, columns) -> DataFrame:
    """Non-null share of each column over all rows; null when there are no rows."""
    cols = list(columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(cols)],
    )
    shares = wide.select(*[
        F.try_divide(F.col(f"__nn_{i}").cast("double"), F.col("__rows")).alias(c)
        for i, c in enumerate(cols)
    ])
    return shares.unpivot([], cols, "column", "completeness")
