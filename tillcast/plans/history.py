"""Jobs that build time series features at the product, store and chain level."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillcast.config import DEFAULTS, Settings
from tillcast.operators import windows
from tillcast.operators.continuity import fill_calendar
from tillcast.operators.features import add_filled_history, add_history_features
from tillcast.operators.rollups import daily_revenue
from tillcast.operators.series import (
    CHAIN_SERIES,
    STORE_PRODUCT_SERIES,
    STORE_SERIES,
    LongSeries,
)
from tillcast.session import spread_by
from tillcast.sources.tables import read_table

_UNGROUPED_SERIES = LongSeries(tiebreak_cols=STORE_PRODUCT_SERIES.group_cols)
# Each task sorts its rows before and after zero-filling, which expands a product sold weekly to 7x the rows.
_ZERO_FILLED_COPIES = 1 + 7


def lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily sales with lag features for each store and product.

    Lags count only days on which the product sold. Use ``calendar_day_features`` for calendar-day lags.
    """
    return windows.add_lags(
        _load_product_days(spark, data_dir),
        STORE_PRODUCT_SERIES,
        "sales",
        settings.features.lags,
    )


def rolling_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store-product sales with the rolling mean, standard deviation, minimum and maximum.

    These capture the product's recent sales level and variability. Each window ends at the current row.
    """
    window_sizes = settings.features.rolling_windows
    statistics = ["mean", "std", "min", "max"]
    return windows.add_rolling(
        _load_product_days(spark, data_dir),
        STORE_PRODUCT_SERIES,
        "sales",
        window_sizes,
        statistics,
    )


def rolling_median(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store-product sales with exact rolling medians, which are robust to outliers like bulk orders."""
    window_sizes = settings.features.rolling_windows
    return windows.add_rolling(
        _load_product_days(spark, data_dir),
        STORE_PRODUCT_SERIES,
        "sales",
        window_sizes,
        ["median"],
    )


def ewm_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store-product sales with exponentially weighted moving averages over the full series history.

    These react to level shifts faster than a simple mean, and old values decay instead of dropping out abruptly.
    """
    return windows.add_ewm(
        _load_product_days(spark, data_dir),
        STORE_PRODUCT_SERIES,
        "sales",
        settings.features.ewm_spans,
    )


def trend_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store-product sales with a trend index and first and second differences.

    These capture how long a product has been selling and whether its sales are rising or levelling off.
    """
    with_trend = windows.add_trend(
        _load_product_days(spark, data_dir), STORE_PRODUCT_SERIES
    )
    return windows.add_differences(with_trend, STORE_PRODUCT_SERIES, "sales")


def ratio_to_rolling_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store-product sales with their ratio to the rolling mean.

    The ratio normalizes low-volume and high-volume products to a common scale.
    """
    window_sizes = settings.features.ratio_windows
    return windows.add_ratios(
        _load_product_days(spark, data_dir), STORE_PRODUCT_SERIES, "sales", window_sizes
    )


def fill_forward_backward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store-product sales with lags and a 3-row rolling standard deviation, with null features filled.

    Forward- and backward-filling within each series keeps its first rows, which have no history, usable for training.
    """
    feature_settings = replace(
        settings.features, rolling_windows=(3,), rolling_statistics=("std",)
    )
    return add_filled_history(
        _load_product_days(spark, data_dir),
        STORE_PRODUCT_SERIES,
        settings=feature_settings,
    )


def ungrouped_series_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a trend index, lags and rolling means over all daily store-product sales as one date-ordered series.

    This is the behavior when no grouping columns are given. Store and product break ties within a date.
    """
    feature_settings = replace(settings.features, rolling_statistics=("mean",))

    def add_features(df: DataFrame) -> DataFrame:
        return add_history_features(
            _UNGROUPED_SERIES.numbered(df, "trend"),
            _UNGROUPED_SERIES,
            settings=feature_settings,
        )

    return _UNGROUPED_SERIES.arranged(_load_product_days(spark, data_dir), add_features)


def ungrouped_smoothed_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute null-filled lags and EWM features over the ungrouped series. Both have an unbounded lookback."""
    feature_settings = replace(settings.features, rolling_windows=())

    def add_features(df: DataFrame) -> DataFrame:
        filled = add_filled_history(df, _UNGROUPED_SERIES, settings=feature_settings)
        return windows.add_ewm(
            filled, _UNGROUPED_SERIES, "sales", feature_settings.ewm_spans
        )

    return _UNGROUPED_SERIES.arranged(_load_product_days(spark, data_dir), add_features)


def calendar_day_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Zero-fill missing dates in intermittent product series, then add calendar-day lags and rolling means."""
    # Repartition for the zero-filled row count; Spark would otherwise size partitions from the sparse input.
    sparse_sales = spread_by(
        _load_product_days(spark, data_dir),
        *STORE_PRODUCT_SERIES.group_cols,
        copies=_ZERO_FILLED_COPIES
    )
    dense_sales = fill_calendar(sparse_sales, STORE_PRODUCT_SERIES, ["sales"])
    return add_history_features(
        dense_sales,
        STORE_PRODUCT_SERIES,
        settings=replace(settings.features, rolling_statistics=("mean",)),
    )


def leak_free_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily store sales with lags and rolling statistics from prior days only, to avoid target leakage."""
    daily_store_sales = daily_revenue(
        read_table(spark, data_dir, "store_sales"), STORE_SERIES
    )
    return add_filled_history(
        daily_store_sales, STORE_SERIES, settings=settings.features, leak_free=True
    )


def chain_daily_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chain-wide daily sales with lags and rolling statistics, for a top-level forecast."""
    daily_chain_sales = daily_revenue(
        read_table(spark, data_dir, "store_sales"), CHAIN_SERIES
    )
    return add_history_features(
        daily_chain_sales, CHAIN_SERIES, settings=settings.features
    )


def _load_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(
        read_table(spark, data_dir, "store_sales"), STORE_PRODUCT_SERIES
    )
