"""Count outliers by interquartile range (IQR) or z-score. Null and NaN are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import measure, total
from tillcast.operators.joins import attach_summary
from tillcast.operators.quantiles import Distribution
from tillcast.operators.reshape import aggregate_per_column, sketch_per_column

QUARTILES = {"q1": 0.25, "q3": 0.75}
# A value is an outlier if it is more than this many IQRs below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


def iqr_outliers(distribution: Distribution, tolerance: float = 0.0) -> DataFrame:
    """Return exact quartiles, IQR bounds, and the ``outliers`` and ``unique_values`` counts for each group.

    A value within ``tolerance`` of a bound is not counted as an outlier.
    """
    lower, upper = iqr_fences(F.col("q1"), F.col("q3"))
    fences = distribution.quantiles(QUARTILES).withColumns(
        {"lower_bound": lower, "upper_bound": upper}
    )
    is_outlier = ~F.col("value").between(
        F.col("lower_bound") - tolerance, F.col("upper_bound") + tolerance
    )
    # Grouping directly by the join keys would reuse the join's partitioning and stop AQE splitting skewed partitions.
    return (
        attach_summary(
            distribution.blocks, fences, distribution.group_cols, match_nulls=True
        )
        .groupBy(F.struct(*fences.columns).alias("_fences"))
        .agg(
            total(F.when(is_outlier, F.col("frequency"))).alias("outliers"),
            F.count("*").alias("unique_values"),
        )
        .select("_fences.*", "outliers", "unique_values")
    )


def approximate_iqr_outliers(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Return each column's approximate quartiles and the exact count of values outside the resulting IQR bounds.

    This takes two scans and shuffles only the quantile sketches.
    """
    sketch_aggs = {
        name: {
            "quartiles": F.percentile_approx(
                measure(name), [*QUARTILES.values()], round(1 / rank_error)
            )
        }
        for name in columns
    }
    outlier_aggs = {}
    for name, quartiles in sketch_per_column(df, sketch_aggs).collect():
        q1, q3 = (
            F.lit(quartile).cast("double") for quartile in quartiles or (None, None)
        )
        value = measure(name)
        outlier_count = F.count_if(~value.between(*iqr_fences(q1, q3)))
        outlier_aggs[name] = {
            "value_count": F.count(value),
            "q1": q1,
            "q3": q3,
            "outliers": outlier_count,
        }
    return aggregate_per_column(df, outlier_aggs)


def zscore_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return each column's mean, sample ``std`` and count of values with an absolute z-score above ``threshold``.

    A constant column has no outliers.
    """
    moment_aggs = {
        name: {"mean": F.avg(measure(name)), "std": F.stddev_samp(measure(name))}
        for name in columns
    }
    outlier_aggs = {}
    for name, *moments in aggregate_per_column(df, moment_aggs).collect():
        mean, std = (F.lit(moment).cast("double") for moment in moments)
        value = measure(name)
        outlier_count = F.count_if((std > 0) & (F.abs(value - mean) > threshold * std))
        outlier_aggs[name] = {
            "value_count": F.count(value),
            "mean": mean,
            "std": std,
            "outliers": outlier_count,
        }
    return aggregate_per_column(df, outlier_aggs)


def iqr_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds for non-outlier values."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin
