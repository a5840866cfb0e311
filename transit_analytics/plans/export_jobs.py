"""Jobs that write the estimate matrix as the dated file planners receive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transit_analytics.functions.frames import cut_lineage
from transit_analytics.operators.estimates import MATRIX_COLUMNS
from transit_analytics.plans.pipelines import EventPipeline, MatrixPipeline, NamePipeline
from transit_analytics.session import new_work_dir
from transit_analytics.sources.sinks import read_dated_csv_text, write_dated_csv
from transit_analytics.sources.tables import Tables


def build_transit_matrix(spark: SparkSession, base_dir: str, directed: bool = False) -> DataFrame:
    ev = EventPipeline(Tables.load(spark, base_dir))
    return MatrixPipeline(ev.trips(), ev.tables.dept_units, ev.rules, directed=directed).matrix


def export_transit_matrix(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          run_date: dt.date | None = None) -> tuple[DataFrame, str]:
    """Build the matrix once, write it as a dated CSV and return it with the folder."""
    matrix = cut_lineage(build_transit_matrix(spark, base_dir))
    folder = write_dated_csv(matrix, out_dir or new_work_dir(spark, "estimates"), run_date)
    return matrix, folder


def transit_matrix_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       run_date: dt.date | None = None) -> DataFrame:
    """The main job: the labelled estimate matrix, also written as a dated CSV."""
    matrix, _ = export_transit_matrix(spark, base_dir, out_dir, run_date)
    return matrix


def transit_matrix_by_name_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               run_date: dt.date | None = None) -> DataFrame:
    """The older name-keyed estimate matrix with the 8-minute allowance, also written as a dated CSV."""
    matrix = cut_lineage(NamePipeline(Tables.load(spark, base_dir)).matrix())
    write_dated_csv(matrix, out_dir or new_work_dir(spark, "estimates"), run_date, estimate="transit_time_pred")
    return matrix


def sink_dated_csv_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       run_date: dt.date | None = None) -> DataFrame:
    """The dated estimate file read back as text, one row per data line."""
    _, folder = export_transit_matrix(spark, base_dir, out_dir, run_date)
    return read_dated_csv_text(spark, folder, MATRIX_COLUMNS)
