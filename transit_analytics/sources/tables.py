"""Declared schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()

EVENT_SCHEMA = T.StructType([
    T.StructField("transport_request_id", _L),
    T.StructField("transport_type", _S),
    T.StructField("transport_from_location", _S),
    T.StructField("transport_from_location_id", _L),
    T.StructField("transport_to_location", _S),
    T.StructField("transport_to_location_id", _L),
    T.StructField("round_trip_yn", _S),
    T.StructField("transport_mode", _S),
    T.StructField("request_source", _S),
    T.StructField("request_department", _S),
    T.StructField("cancel_event_dttm", _TS),
    T.StructField("region_id", _L),
    T.StructField("region_name", _S),
    T.StructField("sector_id", _L),
    T.StructField("sector_name", _S),
    T.StructField("transport_priority", _S),
    T.StructField("transport_from_type", _S),
    T.StructField("transport_to_type", _S),
    T.StructField("current_status", _S),
    T.StructField("additional_requirements", _S),
    T.StructField("assignment_status", _S),
    T.StructField("event_instant_local_dttm", _TS),
    T.StructField("transporter_id", _L),
    T.StructField("transport_delay_reason", _S),
    T.StructField("transport_date", _TS),
    T.StructField("etl_load_dttm", _TS),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", _L),
    T.StructField("location_description", _S),
    T.StructField("department_id", _L),
    T.StructField("department_description", _S),
])

DEPT_UNIT_SCHEMA = T.StructType([
    T.StructField("dept", _L),
    T.StructField("dept_name", _S),
    T.StructField("unit", _S),
])

# The twelve units, in the column order of the rule matrix.
UNITS = (
    "north_tower", "south_tower", "heart_center", "imaging", "surgery", "emergency",
    "womens", "childrens", "oncology", "rehab", "outpatient", "support",
)

UNIT_RULE_SCHEMA = T.StructType(
    [T.StructField("origin", _S)] + [T.StructField(u, _S) for u in UNITS]
)

HIERARCHY_SCHEMA = T.StructType([
    T.StructField("loc_descr", _S),
    T.StructField("dept_descr", _S),
])

SCHEMAS = {
    "transport_events": EVENT_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "dept_units": DEPT_UNIT_SCHEMA,
    "unit_rules": UNIT_RULE_SCHEMA,
    "location_hierarchy": HIERARCHY_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The five inputs of the transit jobs, read lazily from one folder."""

    events: DataFrame
    locations: DataFrame
    dept_units: DataFrame
    unit_rules: DataFrame
    hierarchy: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Tables":
        return cls(
            events=read_table(spark, base_dir, "transport_events"),
            locations=read_table(spark, base_dir, "locations"),
            dept_units=read_table(spark, base_dir, "dept_units"),
            unit_rules=read_table(spark, base_dir, "unit_rules"),
            hierarchy=read_table(spark, base_dir, "location_hierarchy"),
        )
