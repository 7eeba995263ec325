"""Aggregate expressions with exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.text import _col


def mean_half_up(c: Column | str, scale: int, out_type: str) -> Column:
    """Mean of the non-NULL values, from the exact sum and count, rounded half up.

    Spark's decimal ``avg`` keeps only four extra places, so rounding it again
    can move the last digit; dividing the exact sum by the count avoids that.
    NULL when the group has no value.
    """
    c = _col(c)
    n = F.count(c)
    mean = F.sum(c) / n.cast("decimal(20,0)")
    return F.when(n > 0, F.round(mean, scale)).cast(out_type)


def int_mean_half_up(c: Column | str) -> Column:
    """Mean of non-NULL integers rounded half up to a whole number, as int."""
    c = _col(c)
    n = F.count(c)
    mean = F.sum(c).cast("decimal(38,0)") / n.cast("decimal(20,0)")
    return F.when(n > 0, F.round(mean, 0)).cast("int")


def rows() -> Column:
    """Number of rows in the group, NULLs included."""
    return F.count(F.lit(1))
