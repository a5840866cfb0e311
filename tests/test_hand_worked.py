"""Single steps on a few made-up rows, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transit_analytics.functions.frames import with_neighbours
from transit_analytics.operators import audit, features, models, pairs
from transit_analytics.plans import ingest, jobs
from transit_analytics.plans.pipelines import NamePipeline
from transit_analytics.sources.tables import EVENT_SCHEMA, Tables

from .builders import at, event
from .compare import assert_same_rows, rows_of_spark

TRIP = ("order_id long, from_dept long, to_dept long, duration double, transport_type string, transport_mode string, "
        "request_source string, additional_requirements_flag int, avg_ip_to_complete double")


def model_rows(spark):
    rows = [(i, 1, 2, 10.0 + i, "Patient", mode, source, i % 2, estimate) for i, (mode, source, estimate) in enumerate([
        ("Stretcher", "Scheduling", 10.0), ("Stretcher", "Discharge", 20.0), ("Missing", "Scheduling", None),
        ("Missing", None, 30.0), ("Bed", "Scheduling", None)])]
    return spark.createDataFrame(rows, TRIP)


def test_model_table_takes_every_estimate_of_a_pair(spark):
    trips = model_rows(spark).drop("avg_ip_to_complete")
    matrix = spark.createDataFrame([(1, 2, 7.5), (1, 2, 8.5), (2, 1, 1.0)], "from_dept long, to_dept long, avg_ip_to_complete double")
    got = features.model_table(trips, matrix)
    assert rows_of_spark(got.groupBy("order_id").agg(F.sum("avg_ip_to_complete").alias("s")), ["order_id", "s"]).count((0, 16.0)) == 1
    assert got.count() == 10
    assert features.model_table(trips, matrix.limit(0)).where("avg_ip_to_complete is null").count() == 5


def test_completeness(spark):
    got = {r.column: r.completeness for r in audit.column_completeness(model_rows(spark), ["duration", "request_source", "avg_ip_to_complete"]).collect()}
    assert got == {"duration": 1.0, "request_source": 0.8, "avg_ip_to_complete": 0.6}
    empty = audit.column_completeness(model_rows(spark).limit(0), ["duration"]).collect()
    assert [(r.column, r.completeness) for r in empty] == [("duration", None)]


def test_imputed_mean_and_indicators(spark):
    train = model_rows(spark)
    recipe = features.FeatureRecipe.fit(train, threshold=0.3)
    assert recipe.fill == 20.0
    got = train.select(recipe.imputed().alias("e")).collect()
    assert [r.e for r in got] == [10.0, 20.0, 20.0, 30.0, 20.0]
    # Bed, Discharge and no source are rarer than 0.3; Missing and Scheduling are the baselines.
    names = recipe.indicator_columns()
    assert sorted(names) == ["request_source_other", "transport_mode_Stretcher", "transport_mode_other"]
    rows = train.select("order_id", *[names[n].alias(n) for n in sorted(names)]).orderBy("order_id").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 1, 0), (1, 1, 0), (0, 0, 0), (1, 0, 0), (0, 0, 1)]


def test_near_constant_predictors_without_training_rows(spark):
    got = features.near_zero_variance(model_rows(spark).limit(0)).collect()
    assert sorted(r.predictor for r in got) == sorted(features.PREDICTORS)
    assert all(r.freq_ratio is None and r.percent_unique is None and r.dropped for r in got)
    full = {r.predictor: r for r in features.near_zero_variance(model_rows(spark)).collect()}
    assert full["transport_type"].dropped and full["request_source"].freq_ratio == 3.0 and full["transport_mode"].percent_unique == 60.0


def test_errors_of_both_models(spark):
    scored = spark.createDataFrame([(1, 10.0, 12.0, 9.0), (2, 0.0, 1.0, -1.0)], "order_id long, duration double, preds_rpart double, preds_lm double")
    got = models.model_errors(scored).select("order_id", "error_tree", "error_lm", "pct_error_tree", "pct_error_lm")
    assert_same_rows([tuple(r) for r in got.collect()], [(1, 2.0, 1.0, 0.2, 0.1), (2, 1.0, 1.0, None, None)])


def node(number, values, left=-1, right=-1):
    return {"id": number, "prediction": sum(values) / len(values), "leftChild": left, "rightChild": right, "gain": 1.0, "split": {},
            "impurityStats": [float(len(values)), float(sum(values)), float(sum(v * v for v in values))]}


def test_pruning_counts_what_hangs_on_a_split():
    # The root's error is 400; its split saves 398, and of the splits below the left one saves nothing
    # by itself but 1.6 with the one under it: under 1% of 400 for each of two splits, so both go.
    low, high = [0.0, 0.8, 0.0, 0.8], [20.0, 20.0, 21.0, 19.0]
    nodes = {0: node(0, low + high, 1, 2), 1: node(1, low, 3, 4), 2: node(2, high), 3: node(3, low[:2]), 4: node(4, low[2:], 5, 6),
             5: node(5, low[2:3]), 6: node(6, low[3:])}
    kept = models.prune({k: dict(v) for k, v in nodes.items()}, 0.01)
    assert [(n["id"], n["leftChild"], n["rightChild"], n["prediction"]) for n in kept] == [(0, 1, 2, 10.2), (1, -1, -1, 0.4), (2, -1, -1, 20.0)]
    # A split that saves nothing stays for what the splits below it save.
    xor = {0: node(0, [0, 9, 9, 0], 1, 2), 1: node(1, [0, 9], 3, 4), 2: node(2, [9, 0], 5, 6),
           **{k: node(k, [v]) for k, v in zip((3, 4, 5, 6), (0, 9, 9, 0), strict=True)}}
    assert len(models.prune(xor, 0.01)) == 7


def test_fitted_tree_is_pruned_and_summed_up(spark):
    rows = [(float(i % 2), float(i % 50), 10.0 * (i % 2) + 0.01 * (i % 3)) for i in range(400)]
    train = spark.createDataFrame(rows, "a double, b double, duration double")
    tree = models.fit_regression_tree(train, ("a", "b"))
    got = {(t, s): v for t, s, v in models.tree_summary(tree, ("a", "b"))}
    assert got == {("a", "importance"): 1.0, ("b", "importance"): 0.0, ("(tree)", "depth"): 1.0, ("(tree)", "nodes"): 3.0}
    scored = tree.transform(models.assemble(train, ("a", "b"))).groupBy("a").agg(F.max("preds_rpart").alias("p")).collect()
    assert {r.a: round(r.p) for r in scored} == {0.0: 0, 1.0: 10}


def test_captions(spark):
    trips = spark.createDataFrame([("4 WEST ICU", "MRI"), ("4 WEST ICU", "MRI"), ("o'neil ward", "4 west icu")], "from_dept string, to_dept string")
    assert sorted(r.caption for r in pairs.pair_captions(trips).collect()) == [
        "Historical Transit Times from 4 West Icu to Mri", "Historical Transit Times from O'neil Ward to 4 West Icu"]


def test_quantiles_of_pairs_with_enough_trips(spark):
    trips = spark.createDataFrame([(1, 2, float(d)) for d in range(1, 11)] + [(2, 1, 5.0)] * 4, "from_dept long, to_dept long, duration double")
    assert [tuple(r) for r in pairs.approx_pair_duration_quantiles(trips).collect()] == [(1, 2, 10, 5.0, 9.0)]


def test_reasons_to_reject_event_rows(spark):
    rows = [event(1, "Completed", at(1)), event(None, None, None), event(2, "Assigned", None), event(3, "completed", at(1)), event(4, None, at(1))]
    got = ingest.validate(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [(r.accepted, r.reject_reason) for r in got] == [
        (True, None), (False, "missing_request"), (False, "missing_time"), (False, "unknown_status"), (False, "unknown_status")]


def test_location_reports_name_ids_and_departments(spark, tmp_path):
    spark.createDataFrame([(1, "A", 10, "a"), (1, "A2", 20, "b"), (2, "B", 30, "c"), (3, "C", None, None)],
                          "location_id long, location_description string, department_id long, department_description string").write.parquet(
        f"{tmp_path}/locations.parquet")
    spark.createDataFrame([(10, "a", "north_tower"), (20, "b", None)], "dept long, dept_name string, unit string").write.parquet(
        f"{tmp_path}/dept_units.parquet")
    for name in ("transport_events", "unit_rules", "location_hierarchy"):
        spark.createDataFrame([], "x int").write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.location_lookup_job(spark, str(tmp_path), f"{tmp_path}/reports").count() == 4
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/reports/repeated_location_ids").collect()] == [(1, 2)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/reports/departments_without_unit").collect()] == [(30,)]


@pytest.mark.parametrize("rows", [3, 7, 1000])
def test_overlaps_do_not_depend_on_the_ranges(spark, monkeypatch, rows):
    day = dt.datetime(2024, 5, 1)
    minute = lambda m: day + dt.timedelta(minutes=m)
    trips = [(None if i % 3 == 1 else 7, i, "a", "b", minute(4 * (i // 2)), minute(4 * (i // 2) + (i * 7) % 11)) for i in range(60)]
    trips += [(8, 100, "a", "b", None, minute(5)), (8, 101, "a", "b", minute(1), None)]
    df = spark.createDataFrame(trips, "transporter_id long, order_id long, from_dept string, to_dept string, acknowledged_at timestamp_ntz, completed_at timestamp_ntz")
    want = set()
    for who in (None, 7, 8):
        own = sorted((t for t in trips if t[0] == who), key=lambda t: (t[4] or dt.datetime.min, t[1]))
        following = [t[4] for t in own[1:]] + [None]
        flags = [int(t[5] > n) if t[5] and n else None for t, n in zip(own, following, strict=True)]
        for i, t in enumerate(own):
            if 1 in (flags[i], *flags[max(0, i - 2) : i], *flags[i + 1 : i + 2]):
                want.add((who, t[1], following[i], flags[i]))
    monkeypatch.setattr(with_neighbours, "__defaults__", (rows,))
    got = audit.overlap_audit(df).select("transporter_id", "order_id", "next_acknowledged_at", "flag").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and len(want) > 20


def test_only_needed_columns_are_shuffled_for_named_trips(spark, sf0001):
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = NamePipeline(Tables.load(spark, sf0001)).trips._jdf.queryExecution().explainString(mode)
    assert "EqualTo(current_status,Completed)" in plan and "sector_name" not in plan
    exchange = next(part for part in plan.split("\n\n") if ") Exchange" in part and "hashpartitioning(transport_request_id" in part)
    assert "Input [8]" in exchange, exchange
