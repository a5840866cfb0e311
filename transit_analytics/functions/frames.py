"""DataFrame helpers: size-checked broadcast, distributed dense numbering, lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_analytics.session import checkpoint_root

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000

# Rows in a part of a clustered table.  Up to 200 parts, Spark writes each row
# straight to its part's file; beyond, it sorts them first and may spill.
PART_ROWS, MOST_PARTS = 100_000, 200

# Rows of an ordered table that one window of a range holds.
RANGE_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the
    join strategy to the planner (a shuffle join, or an adaptive broadcast)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key together before they are grouped or ranked.

    Wide rows that hardly repeat gain nothing from being grouped or ranked in
    the tasks that read them as well, and would spill there.
    """
    return df.repartition(min(MOST_PARTS, df.count() // PART_ROWS + 1), *keys)


def dense_number(df: DataFrame, order: list[Column], name: str = "id") -> DataFrame:
    """Number rows 1, 2, ... in a total order without a single-task window.

    The rows are range-partitioned and sorted by ``order``; each partition
    numbers its own rows, and a running total of per-partition counts
    (one row per partition) gives the offset of every partition.
    """
    key = "__row_key"
    pid = "__pid"
    # Materialised once, so both uses below see the same row keys.
    sorted_df = cut_lineage(df.orderBy(*order).withColumn(key, F.monotonically_increasing_id()))
    local = (
        sorted_df.withColumn(pid, F.shiftright(F.col(key), 33))
        .withColumn("__local", F.col(key).bitwiseAND(F.lit((1 << 33) - 1)))
    )
    counts = local.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(pid, "__offset")
    return (
        local.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long"))
        .drop(pid, "__offset", "__local", key)
    )


def with_neighbours(df: DataFrame, order: list[Column], before: int, after: int, rows: int = RANGE_ROWS) -> DataFrame:
    """Cut the ordered rows into ranges of ``rows`` and lend each range its neighbours' nearest rows.

    Adds ``range`` and ``own``, which is false for the last ``before`` rows of
    the range ahead and the first ``after`` rows of the range behind.  Windows
    within a range then see what they would see in the whole order.
    """
    if rows <= max(before, after):
        raise ValueError("a range must be longer than what it borrows")
    numbered = dense_number(df, order, "__at")
    place, number = (F.col("__at") - 1) % rows, F.floor((F.col("__at") - 1) / rows).cast("long")
    home = F.struct(number.alias("range"), F.lit(True).alias("own"))
    lent = [F.when(place < after, F.struct((number - 1).alias("range"), F.lit(False).alias("own"))),
            F.when(place >= rows - before, F.struct((number + 1).alias("range"), F.lit(False).alias("own")))]
    copies = F.filter(F.array(home, *lent), lambda c: c.isNotNull())
    return numbered.withColumn("__copy", F.explode(copies)).select(*df.columns, "__copy.range", "__copy.own")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage,
    so an iterative plan stays short and survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
