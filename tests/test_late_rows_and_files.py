"""Late rows, old files, padded text and rare levels, on rows made up for the tests."""

import datetime as dt
import os

import pytest

from transit_analytics.operators.estimates import fallback_mape
from transit_analytics.operators.features import FeatureRecipe, pool_rare_levels_table
from transit_analytics.plans.ingest import read_validated, validate, write_validated
from transit_analytics.sources.tables import EVENT_SCHEMA


def test_percentage_errors_are_not_cut(spark):
    paths = spark.createDataFrame([(1, 2, 8.75)], "from_dept long, to_dept long, shortest_path_dept double")
    stats = spark.createDataFrame([(1, 2, 7.1)], "from_dept long, to_dept long, avg_time double")
    row = fallback_mape(paths, stats).first()
    assert row.n_pairs == 1 and row.mape == pytest.approx(1.65 / 7.1, abs=1e-12)


def test_levels_of_a_nearly_constant_column_are_kept(spark):
    rows = [("Patient", "Wheelchair" if i else None, "Phone" if i % 2 else "Discharge", 0, float(i)) for i in range(100)]
    train = spark.createDataFrame(
        rows, "transport_type string, transport_mode string, request_source string, additional_requirements_flag int, avg_ip_to_complete double")
    recipe = FeatureRecipe.fit(train)
    assert "transport_mode" in recipe.dropped and not recipe.indicators.get("transport_mode")
    got = {(r.column, r.level): (r.train_share, r.pooled_level) for r in pool_rare_levels_table(train, recipe, train).collect()}
    assert got["transport_mode", "Wheelchair"] == (0.99, "Wheelchair")
    assert got["transport_mode", None] == (0.01, "other")


def test_ingest_without_accepted_rows(spark, tmp_path):
    none = validate(spark.createDataFrame([], EVENT_SCHEMA))
    write_validated(none, str(tmp_path / "events"), str(tmp_path / "quarantine"), mode="overwrite")
    assert read_validated(spark, str(tmp_path / "events"), str(tmp_path / "quarantine")).count() == 0
