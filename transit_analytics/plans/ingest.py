"""Validated ingestion of the raw event extract into an event table and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.session import new_work_dir
from transit_analytics.sources.sinks import open_partitions
from transit_analytics.sources.tables import EVENT_SCHEMA


def reject_reason() -> Column:
    """The first failing check, or null for a good row."""
    status = F.col("assignment_status")
    return (
        F.when(F.col("transport_request_id").isNull(), F.lit("missing_request"))
        .when(F.col("event_instant_local_dttm").isNull(), F.lit("missing_time"))
        .when(status.isNull() | ~status.isin(*config.STATUSES), F.lit("unknown_status"))
    )


def validate(events: DataFrame) -> DataFrame:
    """Every row with ``accepted`` and ``reject_reason``; values pass unchanged."""
    return events.withColumn("reject_reason", reject_reason()).withColumn(
        "accepted", F.col("reject_reason").isNull())


def read_raw_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw extract with the declared schema and lower-case names."""
    df = spark.read.schema(EVENT_SCHEMA).parquet(path)
    return df.toDF(*[c.lower() for c in df.columns])


def write_validated(validated: DataFrame, table_dir: str, quarantine_dir: str,
                    mode: str = "append") -> None:
    """Accepted rows go to the event table, partitioned by month of transport
    date; rejected rows keep their reason in the quarantine table."""
    good = validated.where("accepted").drop("accepted", "reject_reason").withColumn(
        "transport_month", F.date_format("transport_date", "yyyy-MM"))
    with open_partitions(validated.sparkSession):
        good.write.mode(mode).partitionBy("transport_month").parquet(table_dir)
    validated.where(~F.col("accepted")).drop("accepted").write.mode(mode).parquet(quarantine_dir)


def read_validated(spark: SparkSession, table_dir: str, quarantine_dir: str) -> DataFrame:
    """The event table and the quarantine read back as one validated log."""
    # Declared, since a table without rows has no file to take the columns from.
    columns = ("transport_request_id long, assignment_status string, event_instant_local_dttm timestamp_ntz, "
               "etl_load_dttm timestamp_ntz")
    good = spark.read.schema(columns).parquet(table_dir).select(
        "transport_request_id", "assignment_status", "event_instant_local_dttm", "etl_load_dttm",
        F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason"))
    bad = spark.read.schema(f"{columns}, reject_reason string").parquet(quarantine_dir).select(
        "transport_request_id", "assignment_status", "event_instant_local_dttm", "etl_load_dttm",
        F.lit(False).alias("accepted"), "reject_reason")
    return good.unionByName(bad)


def event_log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the event extract of ``base_dir`` into fresh event and quarantine tables."""
    work = new_work_dir(spark, "ingest")
    raw = read_raw_extract(spark, f"{base_dir.rstrip('/')}/transport_events.parquet")
    write_validated(validate(raw), f"{work}/events", f"{work}/quarantine", mode="overwrite")
    return read_validated(spark, f"{work}/events", f"{work}/quarantine")
