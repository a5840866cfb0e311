"""The region and period extract of the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config

# Columns of the extract the estimate jobs carry, in extract order.
EXTRACT_COLUMNS = (
    "transport_request_id", "transport_type",
    "transport_from_location", "transport_from_location_id",
    "transport_to_location", "transport_to_location_id",
    "round_trip_yn", "transport_mode", "request_source", "request_department",
    "cancel_event_dttm", "region_id", "region_name", "sector_id", "sector_name",
    "transport_priority", "transport_from_type", "transport_to_type",
    "current_status", "additional_requirements", "assignment_status",
    "event_instant_local_dttm", "transporter_id",
)


def region_period_condition(region: str = config.DEFAULT_REGION,
                            start: dt.datetime = config.DEFAULT_PERIOD_START,
                            end: dt.datetime = config.DEFAULT_PERIOD_END):
    """Exact region name and ``start <= transport_date < end``; null dates fail."""
    return (
        (F.col("region_name") == F.lit(region))
        & (F.col("transport_date") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("transport_date") < F.lit(end).cast("timestamp_ntz"))
    )


def scan_region_period(events: DataFrame, region: str = config.DEFAULT_REGION,
                       start: dt.datetime = config.DEFAULT_PERIOD_START,
                       end: dt.datetime = config.DEFAULT_PERIOD_END,
                       columns=EXTRACT_COLUMNS) -> DataFrame:
    """Rows of one region and period with the extract columns.

    The condition references only source columns, so Catalyst pushes it
    into the Parquet scan (row-group pruning) before any projection.
    """
    return events.where(region_period_condition(region, start, end)).select(*columns)
