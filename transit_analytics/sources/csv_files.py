"""Delimited-file lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIERARCHY_CSV_SCHEMA = T.StructType([
    T.StructField("LOC_DESCR", T.StringType()),
    T.StructField("DEPT_DESCR", T.StringType()),
])


def _missing_to_null(c: str):
    col = F.col(c)
    return F.when(col.isNull() | (col == F.lit("")) | (col == F.lit("NA")), F.lit(None)).otherwise(col)


def read_location_hierarchy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the location hierarchy from CSV files with a header.

    Columns are declared strings; an empty cell or the exact text ``NA``
    is missing, every other value is kept as written.
    """
    df = (
        spark.read.schema(HIERARCHY_CSV_SCHEMA)
        .option("header", "true").option("quote", '"').option("escape", '"')
        .option("multiLine", "true").option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(*[_missing_to_null(c).alias(c.lower()) for c in df.columns])
