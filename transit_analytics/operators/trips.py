"""Trip assembly: latest event per status, pivot to one time per status, legs and filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.timing import exact_minutes, seconds_between, truncated_minutes

# Columns never part of a trip's grouping key: the event's own time and status
# and the columns that vary per row of a request.
_NON_KEY_COLUMNS = ("datetime", "assignment_status", "transport_delay_reason",
                    "transport_date", "etl_load_dttm")


def latest_event_per_status(df: DataFrame, request_col: str = "order_id",
                            status_col: str = "assignment_status",
                            time_col: str = "datetime", by: tuple[str, ...] = ()) -> DataFrame:
    """Keep the whole newest row of each request and status, within the columns ``by``.

    A null time counts as older than any time.  Ties on the time are broken
    on the remaining columns, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in (request_col, status_col, time_col, *by)]
    w = Window.partitionBy(request_col, *by, status_col).orderBy(
        F.col(time_col).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in rest]
    )
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def status_time_columns(statuses=config.STATUSES, status_col: str = "assignment_status",
                        time_col: str = "datetime", suffix: str = ""):
    """One aggregate per declared status: that status's time in the group."""
    return [
        F.max(F.when(F.col(status_col) == F.lit(s), F.col(time_col)))
        .alias(config.STATUS_COLUMNS.get(s, s.lower().replace(" ", "_")) + suffix)
        for s in statuses
    ]


def pivot_status_times(latest: DataFrame, keys, statuses=config.STATUSES,
                       status_col: str = "assignment_status", time_col: str = "datetime",
                       suffix: str = "") -> DataFrame:
    """Long to wide: one row per key, one timestamp column per declared status.

    A declared status that never occurs still gives a column of nulls.
    """
    return latest.groupBy(*keys).agg(
        *status_time_columns(statuses, status_col, time_col, suffix))


def trip_keys(df: DataFrame) -> list[str]:
    """The columns on which all rows of a trip agree."""
    return [c for c in df.columns if c not in _NON_KEY_COLUMNS]


def _interrupted(drop_when: str):
    cols = [F.col(config.STATUS_COLUMNS[s] + "_at").isNotNull() for s in config.INTERRUPTION_STATUSES]
    if drop_when == "all":
        return cols[0] & cols[1] & cols[2]
    if drop_when == "any":
        return cols[0] | cols[1] | cols[2]
    raise ValueError("drop_when must be 'all' or 'any'")


def assemble_trips(filtered: DataFrame, key: str = "all", drop_when: str = "all",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """One timed trip per group of a request's mapped, completed events.

    ``key="all"`` groups by the request and every carried column, so a
    request handed over to another transporter splits into partial groups
    that the leg rule drops.  ``key="request"`` groups by request and
    departments only and takes the transporter of the Completed row.
    ``drop_when`` removes trips whose Postponed, Delayed and Future times
    are all set ("all") or any is set ("any").  Duration is minutes from
    acknowledged to completed, from whole seconds.  Rows that differ in the
    columns ``by`` are assembled apart, and their trips keep these columns.
    """
    latest = latest_event_per_status(filtered, by=by)
    if key == "all":
        wide = pivot_status_times(latest, trip_keys(latest), suffix="_at")
    elif key == "request":
        wide = latest.groupBy("order_id", "from_dept", "to_dept", *by).agg(
            F.max(F.when(F.col("assignment_status") == F.lit("Completed"), F.col("transporter_id")))
            .alias("transporter_id"),
            F.max("transport_type").alias("transport_type"),
            F.max("transport_mode").alias("transport_mode"),
            F.max("request_source").alias("request_source"),
            F.max("additional_requirements").alias("additional_requirements"),
            *status_time_columns(suffix="_at"),
        )
    else:
        raise ValueError("key must be 'all' or 'request'")
    ack_ip = seconds_between("acknowledged_at", "in_progress_at")
    ip_done = seconds_between("in_progress_at", "completed_at")
    trips = (
        wide.where(~F.coalesce(_interrupted(drop_when), F.lit(False)))
        .withColumns({"__ack_ip": ack_ip, "__ip_done": ip_done})
        .where(
            F.col("assigned_at").isNotNull()
            & F.col("__ack_ip").isNotNull() & F.col("__ip_done").isNotNull()
            & ((F.col("__ack_ip") + F.col("__ip_done")) > 0)
        )
    )
    return trips.select(
        "order_id", "from_dept", "to_dept", "transporter_id", "transport_type",
        F.coalesce(F.col("transport_mode"), F.lit("Missing")).alias("transport_mode"),
        "request_source",
        F.col("additional_requirements").isNotNull().cast("int").alias("additional_requirements_flag"),
        "assigned_at", "acknowledged_at", "in_progress_at", "completed_at",
        exact_minutes(F.col("__ack_ip") + F.col("__ip_done")).alias("duration"), *by,
    )


def assemble_trips_by_name(clean_events: DataFrame) -> DataFrame:
    """The older assembly: name-keyed groups timed in whole minutes per leg."""
    latest = latest_event_per_status(clean_events.select(
        "order_id", "transport_from_location", "transport_to_location", "from_dept", "to_dept",
        "assignment_status", "datetime", "transporter_id"))
    wide = pivot_status_times(
        latest,
        ["order_id", "transport_from_location", "transport_to_location", "from_dept", "to_dept",
         "transporter_id"],
        statuses=("Acknowledged", "In Progress", "Completed"), suffix="_at",
    )
    legs = wide.withColumns({
        "ack_to_ip": truncated_minutes(seconds_between("acknowledged_at", "in_progress_at")),
        "ip_to_completed": truncated_minutes(seconds_between("in_progress_at", "completed_at")),
    }).withColumn("duration", F.col("ack_to_ip") + F.col("ip_to_completed"))
    return legs.where(
        F.col("ack_to_ip").isNotNull() & F.col("ip_to_completed").isNotNull()
        & F.col("from_dept").isNotNull() & F.col("to_dept").isNotNull()
        & (F.col("duration") > 0)
    ).select(
        "order_id",
        F.col("transport_from_location").alias("from_location"),
        F.col("transport_to_location").alias("to_location"),
        "from_dept", "to_dept", "transporter_id", "acknowledged_at", "in_progress_at",
        "completed_at", "ack_to_ip", "ip_to_completed", "duration",
    )


def trip_calendar_features(trips: DataFrame) -> DataFrame:
    """Hour (0-23) and weekday (Sunday = 1) of assignment, as wall-clock time."""
    return trips.select(
        "order_id", "from_dept", "to_dept",
        F.hour("assigned_at").alias("hour_assigned"),
        F.dayofweek("assigned_at").alias("day_assigned"),
    )
