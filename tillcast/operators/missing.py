"""Missing value handling: NaN-to-null normalization and mean imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillcast.functions.numeric import measure
from tillcast.operators.joins import attach_summary
from tillcast.operators.reshape import numeric_columns


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in _floating_columns(df)}
    )


def fillable_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns that can contain null or NaN."""
    float_cols = _floating_columns(df)
    return [
        name
        for name in numeric_columns(df)
        if df.schema[name].nullable or name in float_cols
    ]


def partial_mean_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return sum and count aggregates for each column, in the form ``impute_means`` expects in ``parts``."""
    sums = [F.sum(measure(name)).alias(f"_sum_{name}") for name in columns]
    return sums + [F.count(measure(name)).alias(f"_count_{name}") for name in columns]


def impute_means(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    fitted_on: DataFrame | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Fill null and NaN with the column mean; imputed columns become doubles.

    All means are computed in one pass over ``fitted_on``, which defaults to ``df``. A caller that already groups
    that table can skip the pass by supplying its ``partial_mean_aggregates`` as ``parts``. A column with no values
    stays null.
    """
    columns = fillable_columns(df) if columns is None else columns
    if not columns:
        return df
    if parts is None:
        fitted_on = df if fitted_on is None else fitted_on
        means = fitted_on.agg(
            *[F.avg(measure(name)).alias(f"_mean_{name}") for name in columns]
        )
    else:
        means = parts.agg(
            *[_merge_partial_means(name).alias(f"_mean_{name}") for name in columns]
        )
    fill_exprs = {name: F.coalesce(measure(name), f"_mean_{name}") for name in columns}
    return attach_summary(df, means).withColumns(fill_exprs).drop(*means.columns)


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with a null or NaN target, which cannot be used for training or evaluation."""
    return df.filter(measure(target).isNotNull())


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``, using filters that support Parquet predicate pushdown."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def _merge_partial_means(name: str) -> Column:
    return F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}"))


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]
