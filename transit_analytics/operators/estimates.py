"""The estimate matrix: observed means with path fallbacks, labels and end locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.frames import bounded_broadcast
from transit_analytics.functions.numeric import round_half_even

PAIR = ["from_dept", "to_dept"]

MATRIX_COLUMNS = (
    "from_dept", "to_dept", "avg_ip_to_complete", "from_dept_name", "from_unit",
    "to_dept_name", "to_unit", "final_dest", "end_dept",
)


def estimate_with_fallback(paths: DataFrame, stats: DataFrame,
                           same_dept_value: float = config.SAME_DEPT_MINUTES) -> DataFrame:
    """Observed mean when the pair is well observed, else the path length.

    A value of exactly 0 (a department to itself without an observed mean)
    becomes ``same_dept_value``; the result is rounded half to even to one
    decimal; unreachable pairs stay null.
    """
    s = stats.select(*PAIR, "avg_time")
    pred = F.coalesce(F.col("avg_time"), F.col("shortest_path_dept"))
    pred = F.when(pred == F.lit(0.0), F.lit(float(same_dept_value))).otherwise(pred)
    return (
        paths.join(s, PAIR, "left")
        .select(*PAIR, "avg_time", "shortest_path_dept", round_half_even(pred, 1).alias("transit_time_pred"))
    )


def end_department(final_dest, from_dept, to_dept, fixed_dept: int = config.IMAGING_MRI_DEPT):
    """Department a trip ends at under its rule; null without a rule."""
    return (
        F.when(final_dest == F.lit("from_dept"), from_dept)
        .when(final_dest == F.lit("to_dept"), to_dept)
        .when(final_dest == F.lit(config.IMAGING_MRI_LABEL), F.lit(fixed_dept).cast("long"))
    )


def label_estimates(estimates: DataFrame, dept_units: DataFrame, rules: DataFrame,
                    fixed_dept: int = config.IMAGING_MRI_DEPT) -> DataFrame:
    """Attach names and units to both ends, the unit-pair rule and the end department.

    Every matching unit-sheet row gives a row, so a department listed twice
    doubles its pairs; no match gives nulls.
    """
    units = bounded_broadcast(dept_units.select("dept", "dept_name", "unit"))
    fu = units.select(F.col("dept").alias("__fd"), F.col("dept_name").alias("from_dept_name"),
                      F.col("unit").alias("from_unit"))
    tu = units.select(F.col("dept").alias("__td"), F.col("dept_name").alias("to_dept_name"),
                      F.col("unit").alias("to_unit"))
    r = bounded_broadcast(rules.select(F.col("from_unit").alias("__rf"), F.col("to_unit").alias("__rt"),
                                       "final_dest"))
    labelled = (
        estimates.join(fu, estimates["from_dept"] == fu["__fd"], "left")
        .join(tu, estimates["to_dept"] == tu["__td"], "left")
    )
    labelled = labelled.join(
        r, (labelled["from_unit"] == r["__rf"]) & (labelled["to_unit"] == r["__rt"]), "left")
    return labelled.select(
        "from_dept", "to_dept",
        F.col("transit_time_pred").alias("avg_ip_to_complete"),
        "from_dept_name", "from_unit", "to_dept_name", "to_unit", "final_dest",
        end_department(F.col("final_dest"), F.col("from_dept"), F.col("to_dept"), fixed_dept)
        .alias("end_dept"),
    )


def fallback_mape(paths: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean absolute percentage error of path lengths against observed means.

    Only pairs whose error lies strictly between 0 and 1 count: a direct
    edge gives 0 and a self pair gives 1.
    """
    joined = stats.select(*PAIR, "avg_time").join(paths, PAIR)
    # Compared on values snapped to nine decimals, so a path that equals the
    # mean up to binary rounding counts as equal.
    path = F.col("shortest_path_dept").cast("decimal(20,9)")
    mean = F.col("avg_time").cast("decimal(20,9)")
    ape = F.try_divide(F.abs(path - mean).cast("double"), mean.cast("double"))
    counted = joined.select(ape.alias("ape")).where((F.col("ape") > 0) & (F.col("ape") < 1))
    return counted.agg(F.avg("ape").alias("mape"), F.count(F.lit(1)).alias("n_pairs"))
