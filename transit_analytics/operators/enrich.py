"""Event enrichment with departments, units and end-location rules, and the event filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import bounded_broadcast
from transit_analytics.functions.names import canonical_name

# What the name-keyed trip assembly needs of an event.
NAMED_TRIP_COLUMNS = ("transport_request_id", "transport_from_location", "transport_to_location", "assignment_status",
                      "event_instant_local_dttm", "transporter_id")

_TIMED_STATUSES = ("Acknowledged", "In Progress", "Completed")


def _side(lookup: DataFrame, side: str) -> DataFrame:
    return lookup.select(
        F.col("loc").alias(f"__{side}_loc"),
        F.col("loc_desc").alias(f"{side}_loc_desc"),
        F.col("dept").alias(f"{side}_dept"),
        F.col("dept_desc").alias(f"{side}_dept_desc"),
        F.col("unit").alias(f"{side}_unit"),
    )


def enrich_events_by_id(extract: DataFrame, lookup: DataFrame, rules: DataFrame,
                        cluster_by_request: bool = True) -> DataFrame:
    """Attach origin and destination location, department and unit by id, then
    the end-location rule of the unit pair.

    Exact duplicate rows are removed after the joins.  The lookup is a small
    dimension and is broadcast after a size check, so the hot emergency
    origin does not skew a shuffle.  With ``cluster_by_request`` the rows
    are hash-partitioned by request before deduplication; dedup, latest
    status and pivot then reuse that one shuffle.
    """
    lk = bounded_broadcast(lookup)
    fr, to = _side(lk, "from"), _side(lk, "to")
    joined = (
        extract.join(fr, extract["transport_from_location_id"] == fr["__from_loc"], "left")
        .join(to, extract["transport_to_location_id"] == to["__to_loc"], "left")
        .drop("__from_loc", "__to_loc")
    )
    if cluster_by_request:
        joined = joined.repartition("transport_request_id")
    deduped = joined.distinct().withColumnsRenamed(
        {"transport_request_id": "order_id", "event_instant_local_dttm": "datetime"}
    )
    r = bounded_broadcast(rules.select(
        F.col("from_unit").alias("__ru_from"), F.col("to_unit").alias("__ru_to"), "final_dest"))
    return (
        deduped.join(r, (deduped["from_unit"] == r["__ru_from"]) & (deduped["to_unit"] == r["__ru_to"]),
                     "left")
        .drop("__ru_from", "__ru_to")
    )


def filter_mapped_events(enriched: DataFrame) -> DataFrame:
    """Completed requests with both departments and units resolved, without
    pending or statusless rows."""
    return enriched.where(
        (F.col("current_status") == F.lit("Completed"))
        & F.col("from_dept").isNotNull() & F.col("to_dept").isNotNull()
        & F.col("from_unit").isNotNull() & F.col("to_unit").isNotNull()
        & F.col("assignment_status").isNotNull()
        & (F.col("assignment_status") != F.lit("Pending"))
    )


def enrich_events_by_name(events: DataFrame, name_lookup: DataFrame,
                          token: str = config.SITE_TOKEN,
                          cluster_by_request: bool = True) -> DataFrame:
    """Clean both location names and attach departments by cleaned name.

    Null names match null lookup keys, as the name hierarchy join did.
    """
    cleaned = events.withColumns({
        "transport_from_location": canonical_name("transport_from_location", token),
        "transport_to_location": canonical_name("transport_to_location", token),
    })
    lk = bounded_broadcast(name_lookup)
    fr = lk.select(F.col("loc").alias("__from_loc"), F.col("dept").alias("from_dept"))
    to = lk.select(F.col("loc").alias("__to_loc"), F.col("dept").alias("to_dept"))
    joined = (
        cleaned.join(fr, cleaned["transport_from_location"].eqNullSafe(fr["__from_loc"]), "left")
        .join(to, cleaned["transport_to_location"].eqNullSafe(to["__to_loc"]), "left")
        .drop("__from_loc", "__to_loc")
    )
    if cluster_by_request:
        joined = joined.repartition("transport_request_id")
    return joined.distinct().withColumnsRenamed(
        {"transport_request_id": "order_id", "event_instant_local_dttm": "datetime"}
    )


def filter_clean_events(enriched: DataFrame) -> DataFrame:
    """Rows of completed, uncancelled, undelayed, one-way patient transports in
    the three timed statuses, with a 0/1 extra-requirements flag.

    The delay test is per row, so a request keeps its other rows.
    """
    return enriched.where(
        F.col("cancel_event_dttm").isNull()
        & F.col("transport_delay_reason").isNull()
        & (F.col("current_status") == F.lit("Completed"))
        & F.col("assignment_status").isin(*_TIMED_STATUSES)
        & (F.col("transport_type") == F.lit("Patient"))
        & F.col("round_trip_yn").isNull()
    ).withColumn(
        "addl_requirements_flag", F.col("additional_requirements").isNotNull().cast("int")
    )
