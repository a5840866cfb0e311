"""Feature preparation and duration models against NumPy and hand-built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.operators import features, models
from transit_analytics.plans.model_jobs import ModelPipeline
from transit_analytics.sources.tables import Tables


@pytest.fixture(scope="module")
def pipeline(spark, sf001):
    return ModelPipeline(Tables.load(spark, sf001))


def test_linear_model_matches_numpy_lstsq(pipeline):
    rows = pipeline.design_train.select("duration", *config.MODEL_PREDICTORS).collect()
    y = np.array([r["duration"] for r in rows])
    x = np.array([[1.0] + [r[p] for p in config.MODEL_PREDICTORS] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = dict(models.coefficient_table(pipeline.linear_model))
    assert got["(Intercept)"] == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    for p, b in zip(config.MODEL_PREDICTORS, beta[1:]):
        assert got[p] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_linear_summary_standard_errors(pipeline):
    rows = pipeline.design_train.select("duration", *config.MODEL_PREDICTORS).collect()
    y = np.array([r["duration"] for r in rows])
    x = np.array([[1.0] + [r[p] for p in config.MODEL_PREDICTORS] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    stats = {(t, s): v for t, s, v in models.linear_model_summary_rows(pipeline.linear_model,
                                                                        pipeline.design_train)}
    assert stats[("(Intercept)", "std_error")] == pytest.approx(se[0], rel=1e-5)
    for name, e in zip(config.MODEL_PREDICTORS, se[1:]):
        assert stats[(name, "std_error")] == pytest.approx(e, rel=1e-5)
    assert stats[("(model)", "df_residual")] == n - p
    assert stats[("(model)", "residual_median")] == pytest.approx(np.median(resid), abs=1e-6)
    assert stats[("(model)", "residual_q1")] == pytest.approx(np.quantile(resid, 0.25), abs=1e-6)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert stats[("(model)", "r_squared")] == pytest.approx(r2, rel=1e-6)


def test_split_share_and_stability(pipeline):
    split = pipeline.split.select("order_id", "from_dept", "to_dept", "split")
    n = split.count()
    share = split.where("split = 'train'").count() / n
    assert abs(share - 0.75) <= (0.01 if n >= 10_000 else 0.05)
    again = features.train_test_split(pipeline.model_table.repartition(7).orderBy("duration"))
    a = {tuple(r[:3]): r[3] for r in split.collect()}
    b = {tuple(r[:3]): r[3] for r in again.select("order_id", "from_dept", "to_dept", "split").collect()}
    assert a == b


def test_recipe_ignores_test_rows(pipeline):
    base = pipeline.recipe
    changed = pipeline.split.withColumn(
        "avg_ip_to_complete",
        F.when(F.col("split") == "test", F.lit(999.0)).otherwise(F.col("avg_ip_to_complete")),
    ).withColumn(
        "transport_mode",
        F.when(F.col("split") == "test", F.lit("Hovercraft")).otherwise(F.col("transport_mode")),
    )
    refit = features.FeatureRecipe.fit(changed.where("split = 'train'"))
    assert refit.to_json() == base.to_json()
    assert features.FeatureRecipe.from_json(base.to_json()) == base


def test_missing_indicator_is_an_error(spark):
    # Made-up training rows in which the Stretcher level never occurs.
    rows = [(i, 1, 2, float(10 + i % 7), "Patient", "Wheelchair" if i % 2 else "Missing",
             "Scheduling" if i % 3 else "Discharge", i % 2, float(i % 5)) for i in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        features.MODEL_COLUMNS,
        ["long", "long", "long", "double", "string", "string", "string", "int", "double"])))
    recipe = features.FeatureRecipe.fit(df)
    with pytest.raises(ValueError, match="transport_mode_Stretcher"):
        recipe.design(df.withColumn("split", F.lit("train")))


def test_near_zero_variance_rules(spark):
    # Made-up rows: a constant, a 96/4 split and an even split.
    rows = [("Patient", "A" if i < 96 else "B", "X" if i % 2 else "Y", 1, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "transport_type string, transport_mode string, "
                                     "request_source string, additional_requirements_flag int, "
                                     "avg_ip_to_complete double")
    got = {r["predictor"]: r for r in features.near_zero_variance(df).collect()}
    assert got["transport_type"]["dropped"] and got["transport_type"]["freq_ratio"] is None
    assert got["transport_mode"]["freq_ratio"] == 24.0 and got["transport_mode"]["dropped"]
    assert not got["request_source"]["dropped"]
    assert got["avg_ip_to_complete"]["percent_unique"] == 100.0
    assert not got["avg_ip_to_complete"]["dropped"]


def test_tree_recovers_a_step_function(spark):
    # Made-up design rows: duration is 10 below a threshold of the estimate and 30 above it.
    rows = [(float(i % 40), 30.0 if i % 40 >= 20 else 10.0, 0.0, 0.0, 0.0, 0.0) for i in range(400)]
    df = spark.createDataFrame(rows, "avg_ip_to_complete double, duration double, "
                                     "transport_mode_Stretcher double, transport_mode_Wheelchair double, "
                                     "request_source_Discharge double, additional_requirements_flag double")
    tree = models.fit_regression_tree(df)
    preds = {r["preds_rpart"] for r in tree.transform(models.assemble(df)).select("preds_rpart").collect()}
    assert preds == {10.0, 30.0}


def test_saved_models_replay(spark, pipeline):
    from pyspark.ml.regression import DecisionTreeRegressionModel, LinearRegressionModel

    from transit_analytics.plans.model_jobs import load_recipe
    from transit_analytics.session import new_work_dir

    folder = pipeline.save(new_work_dir(spark, "saved-models"))
    assert load_recipe(spark, folder) == pipeline.recipe
    lm = LinearRegressionModel.load(f"{folder}/linear_model")
    tree = DecisionTreeRegressionModel.load(f"{folder}/tree_model")
    again = models.score_models(pipeline.design_test, lm, tree).select("order_id", "preds_lm", "preds_rpart")
    first = pipeline.scored.select("order_id", "preds_lm", "preds_rpart")
    assert again.exceptAll(first).count() == 0


def test_tree_nodes_add_up(spark, pipeline, tmp_path):
    pipeline.tree_model.write().save(f"{tmp_path}/tree")
    nodes = {r["node"]: r for r in models.tree_nodes(spark, f"{tmp_path}/tree").collect()}
    assert nodes[1]["n"] == pipeline.design_train.count()
    leaves = [k for k, r in nodes.items() if r["split_predictor"] is None]
    for k, r in nodes.items():
        if k not in leaves:
            parts = [nodes[2 * k], nodes[2 * k + 1]]
            assert r["n"] == sum(p["n"] for p in parts)
            spread = sum(p["n"] * (p["mse"] + (p["mean"] - r["mean"]) ** 2) for p in parts)
            assert r["n"] * r["mse"] == pytest.approx(spread)
    said = {r[0] for r in pipeline.scored.select("preds_rpart").distinct().collect()}
    assert said <= {nodes[k]["mean"] for k in leaves}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (4.0, 1.0, 1.0, None, 9.0)], "v double")
    assert models.exact_quantiles(df, "v", (0.0, 0.25, 0.5, 0.9, 1.0)) == pytest.approx([1.0, 1.0, 2.5, 7.5, 9.0])
    assert all(np.isnan(models.exact_quantiles(df.limit(0), "v", (0.5,))))
