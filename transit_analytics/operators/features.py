"""Model table, seeded split and the fitted feature-preparation steps.

Every step is fitted on training rows only.  Fitting runs Spark
aggregates and keeps just their small results (a mean, level shares,
level lists) in a :class:`FeatureRecipe`; applying the recipe is a set of
column expressions, so it replays on any number of new trips without
touching the training data again.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import bounded_broadcast

TRIP_KEY = ("order_id", "from_dept", "to_dept")
MODEL_COLUMNS = (
    "order_id", "from_dept", "to_dept", "duration", "transport_type", "transport_mode",
    "request_source", "additional_requirements_flag", "avg_ip_to_complete",
)
PREDICTORS = ("transport_type", "transport_mode", "request_source", "additional_requirements_flag",
              "avg_ip_to_complete")
CATEGORICAL = ("transport_mode", "request_source")


def model_table(trips: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each trip with its pair estimate; every matching matrix row gives a row."""
    m = bounded_broadcast(matrix.select(
        F.col("from_dept").alias("__mf"), F.col("to_dept").alias("__mt"), "avg_ip_to_complete"))
    joined = trips.join(m, (trips["from_dept"] == m["__mf"]) & (trips["to_dept"] == m["__mt"]), "left")
    return joined.select(*MODEL_COLUMNS)


def split_expr(seed: int = config.SPLIT_SEED, fraction: float = config.TRAIN_FRACTION,
               key=TRIP_KEY) -> Column:
    """'train' or 'test' from a seeded 64-bit hash of the trip key.

    The split depends only on the key and the seed: it is stable under
    reordering, repartitioning and adding or removing other rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, seed: int = config.SPLIT_SEED,
                     fraction: float = config.TRAIN_FRACTION) -> DataFrame:
    return df.withColumn("split", split_expr(seed, fraction))


def near_zero_variance(train: DataFrame, predictors=PREDICTORS, freq_cut: float = 95 / 5,
                       unique_cut: float = 10.0) -> DataFrame:
    """Frequency ratio and percent of distinct values per predictor, and whether
    it is too close to constant to keep.  Without training rows every predictor
    has no values and is dropped."""
    long = train.select(*[F.col(p).cast("string").alias(p) for p in predictors]).unpivot(
        [], list(predictors), "predictor", "value")
    every = train.sparkSession.createDataFrame([(p,) for p in predictors], "predictor string")
    n_rows = every.join(long.groupBy("predictor").agg(F.count(F.lit(1)).alias("rows")), "predictor", "left")
    counts = long.where(F.col("value").isNotNull()).groupBy("predictor", "value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("predictor").orderBy(F.col("n").desc(), F.col("value"))
    ranked = counts.withColumn("__r", F.row_number().over(w))
    summary = ranked.groupBy("predictor").agg(
        F.max(F.when(F.col("__r") == 1, F.col("n"))).alias("top1"),
        F.max(F.when(F.col("__r") == 2, F.col("n"))).alias("top2"),
        F.count(F.lit(1)).alias("distinct"),
    )
    out = n_rows.join(summary, "predictor", "left").select(
        "predictor",
        F.try_divide(F.col("top1").cast("double"), F.col("top2")).alias("freq_ratio"),
        F.try_divide(F.lit(100.0) * F.coalesce(F.col("distinct"), F.lit(0)), F.col("rows"))
        .alias("percent_unique"),
        F.coalesce(F.col("distinct"), F.lit(0)).alias("__distinct"),
    )
    dropped = (F.col("__distinct") <= 1) | (
        (F.col("freq_ratio") > F.lit(freq_cut)) & (F.col("percent_unique") <= F.lit(unique_cut)))
    return out.withColumn("dropped", F.coalesce(dropped, F.lit(False))).drop("__distinct")


def level_shares(train: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Share of training rows per level of each categorical column."""
    long = train.select(*columns).unpivot([], list(columns), "column", "level")
    n = train.count()
    return long.groupBy("column", "level").agg(
        (F.count(F.lit(1)) / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("train_share"))


def sanitize(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9]", "_", name)


@dataclass
class FeatureRecipe:
    """Fitted preparation: dropped predictors, imputation fill, kept levels and indicators."""

    dropped: list = field(default_factory=list)
    fill: float | None = None
    kept_levels: dict = field(default_factory=dict)
    pooled_used: dict = field(default_factory=dict)
    baselines: dict = field(default_factory=dict)
    indicators: dict = field(default_factory=dict)
    threshold: float = config.RARE_LEVEL_THRESHOLD

    # -- fitting -------------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, threshold: float = config.RARE_LEVEL_THRESHOLD,
            baselines: dict | None = None) -> "FeatureRecipe":
        baselines = dict(baselines or config.BASELINE_LEVELS)
        nzv = near_zero_variance(train).where("dropped").select("predictor").collect()
        dropped = sorted(r["predictor"] for r in nzv)
        fill = train.agg(F.avg("avg_ip_to_complete").alias("m")).first()["m"]
        kept, used, base, ind = {}, {}, {}, {}
        shares = level_shares(train, CATEGORICAL).collect()
        for c in CATEGORICAL:
            levels = [(r["level"], r["train_share"]) for r in shares if r["column"] == c]
            keep = sorted(lv for lv, s in levels if lv is not None and s >= threshold)
            pooled = any(lv is None or s < threshold for lv, s in levels)
            kept[c], used[c] = keep, pooled
            if c in dropped:  # its levels are pooled all the same, but give no indicators
                continue
            b = baselines.get(c)
            if b not in keep:
                b = keep[0] if keep else "other"
            base[c] = b
            names = [lv for lv in keep if lv != b] + (["other"] if pooled and b != "other" else [])
            ind[c] = {f"{c}_{sanitize(lv)}": lv for lv in names}
        return cls(dropped, fill, kept, used, base, ind, threshold)

    # -- applying ------------------------------------------------------------
    def pooled(self, column: str) -> Column:
        keep = self.kept_levels.get(column, [])
        c = F.col(column)
        if not keep:
            return F.lit("other")
        return F.when(c.isin(*keep), c).otherwise(F.lit("other"))

    def imputed(self) -> Column:
        fill = F.lit(self.fill).cast("double")
        return F.coalesce(F.col("avg_ip_to_complete"), fill)

    def indicator_columns(self) -> dict[str, Column]:
        """0/1 indicator per fitted non-baseline level, by indicator name."""
        cols = {}
        for c, names in self.indicators.items():
            p = self.pooled(c)
            for name, level in names.items():
                cols[name] = (p == F.lit(level)).cast("double")
        return cols

    def design(self, df: DataFrame, predictors=config.MODEL_PREDICTORS,
               extra=("order_id", "split", "duration")) -> DataFrame:
        """The design table with the chosen predictors as doubles.

        A requested indicator that the fitted steps do not produce raises.
        """
        available = {}
        if "avg_ip_to_complete" not in self.dropped:
            available["avg_ip_to_complete"] = self.imputed()
        if "additional_requirements_flag" not in self.dropped:
            available["additional_requirements_flag"] = F.col("additional_requirements_flag").cast("double")
        available.update(self.indicator_columns())
        missing = [p for p in predictors if p not in available]
        if missing:
            raise ValueError(f"fitted preparation does not produce {missing}")
        return df.select(*[F.col(c) for c in extra if c in df.columns],
                         *[available[p].cast("double").alias(p) for p in predictors])

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureRecipe":
        return cls(**json.loads(text))


def pool_rare_levels_table(model: DataFrame, recipe: FeatureRecipe, train: DataFrame,
                           columns=CATEGORICAL) -> DataFrame:
    """Every level seen in either split, its training share and its pooled level."""
    shares = level_shares(train, columns)
    seen = model.select(*columns).unpivot([], list(columns), "column", "level").distinct()
    same = (F.col("s.column") == F.col("t.column")) & F.col("s.level").eqNullSafe(F.col("t.level"))
    table = seen.alias("s").join(shares.alias("t"), same, "left").select(
        "s.column", "s.level", F.coalesce("t.train_share", F.lit(0.0)).alias("train_share"))
    expr = None
    for c in columns:
        keep = recipe.kept_levels.get(c, [])
        cond = F.col("column") == F.lit(c)
        pooled = F.when(F.col("level").isin(*keep), F.col("level")).otherwise(F.lit("other")) \
            if keep else F.lit("other")
        expr = F.when(cond, pooled) if expr is None else expr.when(cond, pooled)
    return table.select("column", "level", "train_share", expr.alias("pooled_level"))
