"""Lookups: location to department and unit, the unit rule table, the name hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_analytics import config
from transit_analytics.functions.names import canonical_name


def location_lookup(locations: DataFrame, dept_units: DataFrame) -> DataFrame:
    """One row per location and matching unit-sheet row, keyed by location id.

    A location whose department is null or missing from the sheet keeps one
    row with a null unit.  Repeated ids and repeated sheet rows fan out.
    """
    loc = locations.select(
        F.col("location_id").alias("loc"),
        F.col("location_description").alias("loc_desc"),
        F.col("department_id").alias("dept"),
        F.col("department_description").alias("dept_desc"),
    )
    units = dept_units.select(F.col("dept").alias("u_dept"), "unit")
    return (
        loc.join(units, loc["dept"] == units["u_dept"], "left")
        .select("loc", "loc_desc", "dept", "dept_desc", "unit")
    )


def duplicate_location_ids(locations: DataFrame) -> DataFrame:
    """Location ids listed more than once, with how many times."""
    return (
        locations.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def departments_missing_units(locations: DataFrame, dept_units: DataFrame) -> DataFrame:
    """Departments of the location dimension that the unit sheet does not list."""
    depts = locations.where(F.col("department_id").isNotNull()).select(
        F.col("department_id").alias("dept")).distinct()
    return depts.join(dept_units.select("dept"), "dept", "left_anti")


def rule_code_expr(code) -> F.Column:
    """Where a trip with this rule code ends; null for unknown or missing codes."""
    expr = None
    for letter, dest in config.RULE_CODES.items():
        cond = code == F.lit(letter)
        expr = F.when(cond, F.lit(dest)) if expr is None else expr.when(cond, F.lit(dest))
    return expr


def unit_rule_table(unit_rules: DataFrame) -> DataFrame:
    """The unit-to-unit rule matrix as one row per cell, empty cells included."""
    unit_cols = [c for c in unit_rules.columns if c != "origin"]
    long = unit_rules.unpivot("origin", unit_cols, "to_unit", "code")
    return long.select(
        F.col("origin").alias("from_unit"),
        "to_unit",
        "code",
        rule_code_expr(F.col("code")).alias("final_dest"),
    )


def location_name_lookup(hierarchy: DataFrame, placeholder: str = config.PLACEHOLDER_DEPT,
                         token: str = config.SITE_TOKEN) -> DataFrame:
    """Distinct (loc, dept) pairs of the name hierarchy.

    A placeholder department is replaced by the location name; a null
    department stays null.  The department is cleaned like event names,
    the location key is kept as written.
    """
    dept = (
        F.when(F.col("dept_descr") == F.lit(placeholder), F.col("loc_descr"))
        .when(F.col("dept_descr") != F.lit(placeholder), F.col("dept_descr"))
    )
    return hierarchy.select(
        F.col("loc_descr").alias("loc"), canonical_name(dept, token).alias("dept")
    ).distinct()
