"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 1) -> Column:
    """Round half to even on the intended decimal value.

    The value is first snapped to nine decimals, which removes binary
    representation error of sums and means of whole seconds, and then
    rounded half to even in decimal arithmetic, so 2.25 becomes 2.2 and
    2.35 becomes 2.4 whatever their nearest doubles are.
    """
    return F.bround(col.cast("decimal(38,9)"), digits).cast("double")
