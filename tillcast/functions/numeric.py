"""Numeric column helpers that treat NaN as a missing value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.config import Bounds

# Tolerance for floating-point comparisons.
EPSILON = 1e-9


def measure(column: Column | str) -> Column:
    """Cast the column to double and replace NaN with null.

    Spark treats NaN as a number: it propagates through sums, is returned by ``max`` and exceeds every bound.
    """
    value = F.col(column) if isinstance(column, str) else column
    return F.nanvl(value.cast("double"), F.lit(None))


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Return an aggregate expression that sums the non-null values, defaulting to 0 if there are none."""
    return null_to_zero(F.sum(column))


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(condition, F.lit(False))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return null_to_false(condition).cast("int")


def get_violated_bound(value: Column, bounds: Bounds) -> Column:
    """Return ``'min'`` or ``'max'`` if the value violates that inclusive bound, otherwise null."""
    return F.when(value < F.lit(bounds.min), "min").when(
        value > F.lit(bounds.max), "max"
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2
