"""The model job: trips and the estimate matrix to fitted duration models and their errors.

The pipeline materialises trips, the matrix and the design table once in
the shared checkpoint folder, since each feeds several fitted steps.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import cut_lineage
from transit_analytics.operators import audit, features, models
from transit_analytics.plans.pipelines import EventPipeline, MatrixPipeline
from transit_analytics.session import new_work_dir
from transit_analytics.sources.tables import Tables

log = logging.getLogger(__name__)

KEY = ["order_id", "from_dept", "to_dept"]


@dataclass
class ModelPipeline:
    tables: Tables
    seed: int = config.SPLIT_SEED
    fraction: float = config.TRAIN_FRACTION
    train_only_matrix: bool = False

    @cached_property
    def events(self) -> EventPipeline:
        return EventPipeline(self.tables)

    @cached_property
    def trips(self) -> DataFrame:
        return cut_lineage(self.events.trips())

    def matrix_pipeline(self, trips: DataFrame) -> MatrixPipeline:
        return MatrixPipeline(trips, self.tables.dept_units, self.events.rules)

    @cached_property
    def matrix(self) -> DataFrame:
        trips = self.train_trips if self.train_only_matrix else self.trips
        return cut_lineage(self.matrix_pipeline(trips).matrix)

    @cached_property
    def train_trips(self) -> DataFrame:
        return self.trips.where(features.split_expr(self.seed, self.fraction) == F.lit("train"))

    @cached_property
    def model_table(self) -> DataFrame:
        return cut_lineage(features.model_table(self.trips, self.matrix))

    @cached_property
    def split(self) -> DataFrame:
        return features.train_test_split(self.model_table, self.seed, self.fraction)

    @cached_property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == F.lit("train"))

    @cached_property
    def recipe(self) -> features.FeatureRecipe:
        return features.FeatureRecipe.fit(self.train)

    @cached_property
    def design(self) -> DataFrame:
        return cut_lineage(self.recipe.design(self.split))

    @cached_property
    def design_train(self) -> DataFrame:
        return self.design.where(F.col("split") == F.lit("train"))

    @cached_property
    def design_test(self) -> DataFrame:
        return self.design.where(F.col("split") == F.lit("test"))

    @cached_property
    def linear_model(self):
        return models.fit_linear_model(self.design_train)

    @cached_property
    def tree_model(self):
        return models.fit_regression_tree(self.design_train)

    @cached_property
    def scored(self) -> DataFrame:
        return models.score_models(self.design_test, self.linear_model, self.tree_model)

    @cached_property
    def errors(self) -> DataFrame:
        return models.model_errors(self.scored)

    def save(self, folder: str) -> str:
        """Keep the fitted preparation and both models for replay on new trips."""
        self.tables.events.sparkSession.createDataFrame(
            [(self.recipe.to_json(),)], "recipe string").coalesce(1).write.json(
            f"{folder}/recipe")
        self.linear_model.write().save(f"{folder}/linear_model")
        self.tree_model.write().save(f"{folder}/tree_model")
        return folder


def load_recipe(spark: SparkSession, folder: str) -> features.FeatureRecipe:
    """The fitted preparation saved by :meth:`ModelPipeline.save`."""
    return features.FeatureRecipe.from_json(spark.read.json(f"{folder}/recipe").first()["recipe"])


def _pipeline(spark: SparkSession, base_dir: str, **kw) -> ModelPipeline:
    return ModelPipeline(Tables.load(spark, base_dir), **kw)


def model_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per trip with duration, predictors and its pair estimate."""
    return _pipeline(spark, base_dir).model_table


def train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip key and seeded 'train'/'test' split of every model-table row."""
    return _pipeline(spark, base_dir).split.select(*KEY, "split")


def column_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null share of every model-table column over the training rows."""
    cols = [c for c in features.MODEL_COLUMNS if c not in KEY]
    return audit.column_completeness(_pipeline(spark, base_dir).train, cols)


def drop_near_zero_variance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-zero-variance decision per predictor, fitted on training rows."""
    return features.near_zero_variance(_pipeline(spark, base_dir).train)


def impute_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair estimate with missing values filled by the training mean."""
    mp = _pipeline(spark, base_dir)
    return mp.split.select(*KEY, "split", mp.recipe.imputed().alias("avg_ip_to_complete"))


def pool_rare_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training share and pooled level of every mode and source level."""
    mp = _pipeline(spark, base_dir)
    return features.pool_rare_levels_table(mp.model_table, mp.recipe, mp.train)


def dummy_encode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 indicators of the pooled, non-baseline mode and source levels."""
    mp = _pipeline(spark, base_dir)
    ind = mp.recipe.indicator_columns()
    return mp.split.select("order_id", "split", *[c.alias(n) for n, c in ind.items()])


def prepare_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and test design tables with the five chosen predictors."""
    return _pipeline(spark, base_dir).design.select(
        "order_id", "split", "avg_ip_to_complete", "duration", "transport_mode_Stretcher",
        "transport_mode_Wheelchair", "request_source_Discharge", "additional_requirements_flag")


def fit_linear_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients per term."""
    rows = models.coefficient_table(_pipeline(spark, base_dir).linear_model)
    return spark.createDataFrame(rows, "term string, estimate double")


def linear_model_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard errors, t and p values, fit statistics and residual quantiles."""
    mp = _pipeline(spark, base_dir)
    rows = models.linear_model_summary_rows(mp.linear_model, mp.design_train)
    return spark.createDataFrame(rows, "term string, statistic string, value double")


def tree_model_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variable importance and size of the fitted regression tree."""
    rows = models.tree_summary(_pipeline(spark, base_dir).tree_model)
    return spark.createDataFrame(rows, "term string, statistic string, value double")


def score_models_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models' predictions for every test trip."""
    return _pipeline(spark, base_dir).scored.select("order_id", "duration", "preds_rpart", "preds_lm")


def model_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and relative error of both models per test trip."""
    return _pipeline(spark, base_dir).errors


def tree_node_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean, error and split of every node of the duration tree."""
    folder = f"{new_work_dir(spark, 'duration-tree')}/tree_model"
    _pipeline(spark, base_dir).tree_model.write().save(folder)
    return models.tree_nodes(spark, folder)


def duration_model_comparison_job(spark: SparkSession, base_dir: str, models_dir: str | None = None) -> DataFrame:
    """Test mean absolute error of the linear model, the tree and the matrix lookup.

    The fitted preparation and both models are saved under ``models_dir``, or
    else under a fresh folder of the shared checkpoint root, which is logged.
    """
    mp = _pipeline(spark, base_dir)
    log.info("models saved under %s", mp.save(models_dir or new_work_dir(spark, "duration-models")))
    e = mp.errors.agg(
        F.count(F.lit(1)).alias("n"), F.avg("error_lm").alias("lm"), F.avg("error_tree").alias("tree"))
    lookup = mp.design_test.agg(
        F.avg(F.abs(F.col("avg_ip_to_complete") - F.col("duration"))).alias("lookup"))
    # Both sides are single-row global aggregates.
    wide = e.withColumn("__k", F.lit(1)).join(lookup.withColumn("__k", F.lit(1)), "__k")
    return wide.select(F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("n").alias("n_test"), F.col("lm").alias("mae")),
        F.struct(F.lit("tree").alias("model"), F.col("n").alias("n_test"), F.col("tree").alias("mae")),
        F.struct(F.lit("lookup").alias("model"), F.col("n").alias("n_test"), F.col("lookup").alias("mae")),
    )).alias("r")).select("r.*")


def lookup_estimate_error_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the flat matrix predicts actual trips, per department pair."""
    mt = _pipeline(spark, base_dir).model_table.where(F.col("avg_ip_to_complete").isNotNull())
    diff = F.col("avg_ip_to_complete") - F.col("duration")
    return mt.groupBy("from_dept", "to_dept").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"))


def transit_matrix_train_only_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The estimate matrix built from training trips only."""
    return _pipeline(spark, base_dir, train_only_matrix=True).matrix
