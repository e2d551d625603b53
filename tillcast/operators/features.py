"""Feature sets for model training, composed from the individual operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillcast.config import DEFAULTS, FeatureSettings
from tillcast.functions.dates import (
    calendar_position,
    encode_cyclical_features,
    resolve_date_part_names,
    date_parts,
)
from tillcast.functions.text import parse_date
from tillcast.operators import windows
from tillcast.operators.encoding import add_interactions
from tillcast.operators.missing import fillable_columns, impute_means
from tillcast.operators.reshape import lead_with
from tillcast.operators.series import Series

DATE_FORMATS = DEFAULTS.features.date_formats

_TIME_SUFFIX_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}.*"
_SINGLE_VALUE_IDENTITY_STATS = ("mean", "median", "min", "max", "sum")


def parse_dates(
    df: DataFrame, date_col: str = "date", formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Parse a string date column so that it sorts chronologically. Other types are left unchanged.

    A time suffix is ignored, and strings that match none of the ``formats`` become null.
    """
    if not isinstance(df.schema[date_col].dataType, StringType):
        return df
    return df.withColumn(
        date_col,
        parse_date(F.regexp_replace(date_col, _TIME_SUFFIX_PATTERN, ""), formats),
    )


def add_date_parts(
    df: DataFrame,
    parts: Sequence[str],
    date_col: str = "date",
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Add the requested date parts, replacing columns of the same name."""
    return parse_dates(df, date_col, formats).withColumns(
        date_parts(F.col(date_col), parts)
    )


def add_cycles(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add cyclical (sine and cosine) encodings of the month, day and weekday."""
    return df.withColumns(encode_cyclical_features(F.col(date_col)))


def add_calendar_position(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the date's position within its month and quarter to capture payday and budget cycles."""
    return df.withColumns(calendar_position(F.col(date_col)))


def add_promotion_weekend(df: DataFrame) -> DataFrame:
    """Add the interaction of ``has_promotion`` and ``is_weekend`` if both columns exist."""
    if not {"has_promotion", "is_weekend"} <= set(df.columns):
        return df
    return df.withColumn(
        "promotion_weekend", F.col("has_promotion") * F.col("is_weekend")
    )


def history_feature_names(target: str, settings: FeatureSettings) -> list[str]:
    """Return the names of the columns that ``add_history_features`` adds."""
    lag_cols = [windows.lag_column_name(target, lag) for lag in settings.lags]
    return lag_cols + [
        windows.rolling_column_name(target, size, statistic)
        for size in settings.rolling_windows
        for statistic in settings.rolling_statistics
    ]


def add_history_features(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: FeatureSettings = DEFAULTS.features,
    leak_free: bool = False,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add the configured lags and rolling statistics without filling nulls; see ``windows.add_lags_and_rolling``."""
    sizes = settings.rolling_windows
    statistics = settings.rolling_statistics
    return windows.add_lags_and_rolling(
        df, series, target, settings.lags, sizes, statistics, leak_free, keep_sorted
    )


def add_filled_history(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: FeatureSettings = DEFAULTS.features,
    leak_free: bool = False,
) -> DataFrame:
    """Add lags and rolling statistics, filling nulls within each series.

    Nulls are forward-filled, then backward-filled. ``leak_free`` prevents look-ahead:
    it excludes the current row from every window and leaves leading nulls unfilled.
    """
    # The non-empty window nearest to an empty one holds a single value, so these columns all share the same
    # fill value. Only the first, which has the narrowest window, needs to be filled; the rest coalesce to it.
    shared_fill_cols = [
        windows.rolling_column_name(target, size, statistic)
        for size in sorted(settings.rolling_windows)
        for statistic in settings.rolling_statistics
        if statistic in _SINGLE_VALUE_IDENTITY_STATS
    ]
    fill_cols = [
        c for c in history_feature_names(target, settings) if c not in shared_fill_cols
    ] + shared_fill_cols[:1]

    def add_and_fill_history(series_df: DataFrame) -> DataFrame:
        series_df = add_history_features(
            series_df, series, target, settings, leak_free, keep_sorted=True
        )
        series_df = series.filled(series_df, fill_cols, backward=not leak_free)
        return series_df.withColumns(
            {c: F.coalesce(c, shared_fill_cols[0]) for c in shared_fill_cols[1:]}
        )

    return series.arranged(df, add_and_fill_history)


def add_default_features(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: FeatureSettings = DEFAULTS.features,
    categorical_cols: Sequence[str] = (),
    leak_free: bool = False,
) -> DataFrame:
    """Add date parts, filled lags and rolling statistics, cyclical encodings and categorical interactions."""
    return (
        df.transform(parse_dates, series.date_col, settings.date_formats)
        .transform(add_filled_history, series, target, settings, leak_free)
        .transform(add_date_parts, settings.date_parts, series.date_col)
        .transform(
            lead_with, [*df.columns, *resolve_date_part_names(settings.date_parts)]
        )
        .transform(add_cycles, series.date_col)
        .transform(add_interactions, categorical_cols)
    )


def build_feature_table(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: FeatureSettings = DEFAULTS.features,
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the default features, then mean-impute the input's measure columns, including the target.

    The features leak the current row's target, so this table is for historical analysis. For forecasting, use
    ``tillcast.operators.splits.prepare_training_sets`` with ``leak_free``.
    """
    features = add_default_features(df, series, target, settings, categorical_cols)
    excluded_cols = {*series.key_cols, *categorical_cols, *settings.date_parts}
    return impute_means(
        features,
        [name for name in fillable_columns(df) if name not in excluded_cols],
        fitted_on=df,
    )


def add_advanced_features(
    df: DataFrame,
    series: Series,
    target: str = "sales",
    settings: FeatureSettings = DEFAULTS.features,
    leak_free: bool = False,
) -> DataFrame:
    """Add trend, differences, ratios, exponentially weighted means (EWM), calendar position and weekend promotions.

    Nulls are not filled. Each ratio is exposed under two names, with and without the ``_avg`` suffix.
    """

    def add_window_features(series_df: DataFrame) -> DataFrame:
        # Compute EWM last: Spark loses partitioning information for rows that pass through Python.
        return (
            series_df.transform(windows.add_trend, series)
            .transform(windows.add_differences, series, target, leak_free)
            .transform(
                windows.add_ratios, series, target, settings.ratio_windows, leak_free
            )
            .transform(windows.add_ewm, series, target, settings.ewm_spans, leak_free)
        )

    features = series.arranged(
        parse_dates(df, series.date_col, settings.date_formats), add_window_features
    )
    ewm_cols = [f"{target}_ewm_{span}" for span in settings.ewm_spans]
    ratio_cols = [f"{target}_ratio_to_{size}d" for size in settings.ratio_windows]
    return (
        lead_with(features, [*df.columns, *ewm_cols])
        .withColumns({name: F.col(f"{name}_avg") for name in ratio_cols})
        .transform(add_calendar_position, series.date_col)
        .transform(add_promotion_weekend)
    )
