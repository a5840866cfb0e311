"""Duration models: least squares with inference, a regression tree, scoring and errors.

Both models are MLlib estimators fitted on the training design table;
only coefficients and summary statistics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressionModel, DecisionTreeRegressor,
                                   LinearRegression, LinearRegressionModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import cut_lineage, dense_number
from transit_analytics.session import new_work_dir

FEATURES = "features"


def assemble(df: DataFrame, predictors=config.MODEL_PREDICTORS) -> DataFrame:
    return VectorAssembler(inputCols=list(predictors), outputCol=FEATURES,
                           handleInvalid="error").transform(df)


def check_full_rank(train: DataFrame, predictors=config.MODEL_PREDICTORS) -> None:
    """Raise when the predictors (with an intercept) are collinear.

    The Gram matrix is summed on executors; only its 6 x 6 entries come
    back, and its rank is checked with NumPy.
    """
    import numpy as np

    cols = ["__one", *predictors]
    df = train.withColumn("__one", F.lit(1.0))
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).first()
    k = len(cols)
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"{i}_{j}"] or 0.0
            g[i, j] = g[j, i] = v
    if np.linalg.matrix_rank(g) < k:
        raise ValueError("predictors are collinear; the least-squares fit is not unique")


def fit_linear_model(train: DataFrame, predictors=config.MODEL_PREDICTORS,
                     label: str = "duration") -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty."""
    check_full_rank(train, predictors)
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol="preds_lm",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, standardization=False)
    return lr.fit(assemble(train, predictors))


def coefficient_table(model: LinearRegressionModel, predictors=config.MODEL_PREDICTORS):
    return [("(Intercept)", float(model.intercept))] + [
        (p, float(c)) for p, c in zip(predictors, model.coefficients.toArray())]


def exact_quantiles(df: DataFrame, column: str, shares) -> list[float]:
    """Quantiles interpolated between order statistics, at most two rows read back for each."""
    numbered = cut_lineage(dense_number(df.select(column).where(F.col(column).isNotNull()), [F.col(column)], "rank"))
    places = [share * (numbered.count() - 1) for share in shares]
    wanted = {int(at) + step for at in places for step in (1, 2)}
    value = {r["rank"]: float(r[column]) for r in numbered.where(F.col("rank").isin(*wanted)).collect()}
    if not value:
        return [float("nan")] * len(places)
    return [value[int(at) + 1] + (at % 1) * (value.get(int(at) + 2, 0.0) - value[int(at) + 1] if at % 1 else 0.0)
            for at in places]


def linear_model_summary_rows(model: LinearRegressionModel, train: DataFrame,
                              predictors=config.MODEL_PREDICTORS, label: str = "duration"):
    """(term, statistic, value) rows: per-term inference and model fit statistics.

    Residual quantiles are exact, interpolated linearly between order
    statistics; the residuals are sorted and numbered across tasks.
    """
    s = model.summary
    terms = list(predictors) + ["(Intercept)"]
    est = list(model.coefficients.toArray()) + [model.intercept]
    rows = []
    for t, e, se, tv, pv in zip(terms, est, s.coefficientStandardErrors, s.tValues, s.pValues):
        rows += [(t, "estimate", float(e)), (t, "std_error", float(se)),
                 (t, "t_value", float(tv)), (t, "p_value", float(pv))]
    n = s.numInstances
    p = len(predictors) + 1
    r2 = s.r2
    f_stat = (r2 / (p - 1)) / ((1 - r2) / (n - p)) if n > p and r2 < 1 else float("inf")
    q = exact_quantiles(s.residuals, "residuals", (0.0, 0.25, 0.5, 0.75, 1.0))
    rows += [
        ("(model)", "r_squared", float(r2)),
        ("(model)", "adj_r_squared", float(s.r2adj)),
        ("(model)", "f_statistic", float(f_stat)),
        ("(model)", "df_model", float(p - 1)),
        ("(model)", "df_residual", float(n - p)),
        ("(model)", "residual_min", q[0]),
        ("(model)", "residual_q1", q[1]),
        ("(model)", "residual_median", q[2]),
        ("(model)", "residual_q3", q[3]),
        ("(model)", "residual_max", q[4]),
    ]
    return rows


@dataclass
class TreeSettings:
    """Regression-tree controls: at least 7 training rows per leaf, and a split
    stays only if what hangs on it saves ``complexity`` of the whole tree's
    squared error per split."""

    min_rows_per_leaf: int = 7
    max_depth: int = 10
    max_bins: int = 128
    complexity: float = 0.01


def squared_error(node) -> float:
    """Total squared error of a stored node's training rows around their mean."""
    count, total, squares = node["impurityStats"]
    return max(0.0, squares - total * total / count)


def prune(nodes: dict[int, dict], complexity: float) -> list[dict]:
    """Cut stored nodes back from the leaves up and number them anew, parents first.

    ``nodes`` are by id, with the root at 0.  The tree's depth bounds their number.
    """
    least = complexity * squared_error(nodes[0])

    def cost(at: int) -> tuple[float, int]:
        """Squared error of the leaves below and the number of splits left."""
        node = nodes[at]
        own = squared_error(node)
        if node["leftChild"] < 0:
            return own, 0
        (left, a), (right, b) = cost(node["leftChild"]), cost(node["rightChild"])
        if own - left - right < least * (a + b + 1):
            node.update(leftChild=-1, rightChild=-1, gain=-1.0,
                        split={"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1})
            return own, 0
        return left + right, a + b + 1

    cost(0)
    out = []

    def keep(at: int) -> int:
        node = dict(nodes[at], id=len(out))
        out.append(node)
        if node["leftChild"] >= 0:
            node.update(leftChild=keep(nodes[at]["leftChild"]), rightChild=keep(nodes[at]["rightChild"]))
        return node["id"]

    keep(0)
    return out


def fit_regression_tree(train: DataFrame, predictors=config.MODEL_PREDICTORS, label: str = "duration",
                        settings: TreeSettings = TreeSettings()) -> DecisionTreeRegressionModel:
    """Grow a tree and prune it by total squared error."""
    grown = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, predictionCol="preds_rpart",
                                  impurity="variance", maxDepth=settings.max_depth,
                                  maxBins=settings.max_bins,
                                  minInstancesPerNode=settings.min_rows_per_leaf,
                                  seed=config.SPLIT_SEED).fit(assemble(train, predictors))
    # The library has no way to change a fitted tree but through its stored form.
    spark, folder = train.sparkSession, new_work_dir(train.sparkSession, "duration-tree")
    grown.write().save(f"{folder}/grown")
    stored = spark.read.parquet(f"{folder}/grown/data")
    kept = prune({r["id"]: r.asDict(recursive=True) for r in stored.collect()}, settings.complexity)
    spark.createDataFrame(kept, stored.schema).coalesce(1).write.parquet(f"{folder}/pruned/data")
    spark.read.text(f"{folder}/grown/metadata").coalesce(1).write.text(f"{folder}/pruned/metadata")
    return DecisionTreeRegressionModel.load(f"{folder}/pruned")


def score_models(test: DataFrame, lm: LinearRegressionModel, tree: DecisionTreeRegressionModel,
                 predictors=config.MODEL_PREDICTORS) -> DataFrame:
    """Both models' predictions for every test row."""
    scored = tree.transform(lm.transform(assemble(test, predictors)))
    return scored.drop(FEATURES)


def model_errors(scored: DataFrame) -> DataFrame:
    """Absolute and relative error of each model per row; relative error is
    null when the duration is 0."""
    err_tree = F.abs(F.col("preds_rpart") - F.col("duration"))
    err_lm = F.abs(F.col("preds_lm") - F.col("duration"))
    return scored.select(
        "order_id", "duration", "preds_rpart", "preds_lm",
        err_tree.alias("error_tree"), err_lm.alias("error_lm"),
        F.try_divide(err_tree, F.col("duration")).alias("pct_error_tree"),
        F.try_divide(err_lm, F.col("duration")).alias("pct_error_lm"),
    )


def tree_summary(tree: DecisionTreeRegressionModel, predictors=config.MODEL_PREDICTORS):
    """Variable importance of the fitted tree, with its size."""
    imp = tree.featureImportances.toArray()
    rows = [(p, "importance", float(v)) for p, v in zip(predictors, imp)]
    rows += [("(tree)", "depth", float(tree.depth)), ("(tree)", "nodes", float(tree.numNodes))]
    return rows


TREE_NODE_SCHEMA = ("node long, n long, mean double, mse double, split_predictor string, split_value double")


def tree_nodes(spark: SparkSession, saved: str, predictors=config.MODEL_PREDICTORS) -> DataFrame:
    """Size, mean, squared error and split of every node of a tree saved under ``saved``.

    The root is node 1 and node k has the children 2k and 2k + 1.  The tree's
    depth bounds the number of nodes.
    """
    stored = {r["id"]: r for r in spark.read.parquet(f"{saved}/data").collect()}
    rows, open_nodes = [], [(1, 0)]
    while open_nodes:
        number, at = open_nodes.pop()
        r = stored[at]
        inner = r["leftChild"] >= 0
        count, total, squares = r["impurityStats"]  # saved leaves carry no impurity of their own
        rows.append((number, int(count), r["prediction"], max(0.0, squares / count - (total / count) ** 2),
                     predictors[r["split"]["featureIndex"]] if inner else None,
                     r["split"]["leftCategoriesOrThreshold"][0] if inner else None))
        if inner:
            open_nodes += [(2 * number, r["leftChild"]), (2 * number + 1, r["rightChild"])]
    return spark.createDataFrame(sorted(rows), TREE_NODE_SCHEMA)
