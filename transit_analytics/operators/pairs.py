"""Department-pair statistics: means, coverage, ranking, histograms, quantiles, captions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import dense_number
from transit_analytics.functions.names import title_case
from transit_analytics.functions.timing import seconds_from_minutes

PAIR = ("from_dept", "to_dept")


def pair_duration_sums(trips: DataFrame, whole_minutes: bool = False) -> DataFrame:
    """Trip count and exact duration total per ordered pair.

    Totals are integers (seconds, or minutes for whole-minute trips), so
    the partial aggregation is exact and order-free and a hot pair is
    combined map-side before the shuffle.
    """
    amount = F.col("duration").cast("long") if whole_minutes else seconds_from_minutes(F.col("duration"))
    return trips.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("count"), F.sum(amount).alias("total"))


def mean_from_sums(whole_minutes: bool = False):
    """Mean duration in minutes from a pair's exact total and count."""
    scale = 1.0 if whole_minutes else 60.0
    return F.col("total").cast("double") / (F.col("count").cast("double") * F.lit(scale))


def pair_duration_stats(trips: DataFrame, min_trips: int = config.MIN_TRIPS,
                        whole_minutes: bool = False) -> DataFrame:
    """Count and mean minutes per ordered pair with at least ``min_trips`` trips."""
    return (
        pair_duration_sums(trips, whole_minutes)
        .where(F.col("count") >= F.lit(min_trips))
        .select(*PAIR, "count", mean_from_sums(whole_minutes).alias("avg_time"))
    )


def hourly_pair_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per ordered pair and wall-clock hour of assignment."""
    return trips.groupBy(*PAIR, F.hour("assigned_at").alias("hour_assigned")).agg(
        F.count(F.lit(1)).alias("count"), F.sum(seconds_from_minutes(F.col("duration"))).alias("total"),
    ).select(*PAIR, "hour_assigned", F.col("count").alias("n_trips"), mean_from_sums().alias("avg_time"))


def pair_coverage(trips: DataFrame, min_trips: int = config.MIN_TRIPS) -> DataFrame:
    """Share of trips (and pairs) that belong to pairs with enough trips."""
    counts = trips.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    covered = F.col("n") >= F.lit(min_trips)
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.sum(F.when(covered, F.col("n")).otherwise(0)), F.lit(0)).cast("long")
        .alias("covered_trips"),
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(covered, F.lit(1))).alias("covered_pairs"),
    ).withColumn("coverage", F.try_divide(F.col("covered_trips").cast("double"), F.col("trips")))


def rank_busiest_pairs(trips: DataFrame) -> DataFrame:
    """Every pair with its trip count and a gapless rank, busiest first."""
    counts = trips.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count"))
    return dense_number(
        counts, [F.col("count").desc(), F.col("from_dept").asc(), F.col("to_dept").asc()],
        name="rank",
    ).select(*PAIR, "count", "rank")


def duration_histogram(trips: DataFrame, width: float = 1.0) -> DataFrame:
    """Trips per duration bin for every pair, empty inner bins included.

    Bin ``b`` holds durations ``b*w - w/2 < d <= b*w + w/2``.
    """
    binned = trips.select(
        *PAIR, F.ceil(F.col("duration") / F.lit(width) - F.lit(0.5)).cast("long").alias("bin"))
    counts = binned.groupBy(*PAIR, "bin").agg(F.count(F.lit(1)).alias("n_trips"))
    spans = counts.groupBy(*PAIR).agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"))
    grid = spans.select(*PAIR, F.explode(F.sequence("lo", "hi")).alias("bin"))
    return (
        grid.join(counts, [*PAIR, "bin"], "left")
        .select(*PAIR, "bin", F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"))
    )


def pair_captions(trips: DataFrame, prefix: str = "Historical Transit Times from") -> DataFrame:
    """Chart caption per pair, both names in title case."""
    pairs = trips.select(*PAIR).distinct()
    return pairs.select(
        *PAIR,
        F.concat(F.lit(prefix + " "), title_case("from_dept"), F.lit(" to "), title_case("to_dept"))
        .alias("caption"),
    )


def approx_pair_duration_quantiles(trips: DataFrame, min_trips: int = config.MIN_TRIPS,
                                   accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile per
    well-observed pair.  The quantile sketches merge map-side, so a hot
    pair never gathers its durations in one task."""
    agg = trips.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.where(F.col("n_trips") >= F.lit(min_trips)).select(
        *PAIR, "n_trips", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))
