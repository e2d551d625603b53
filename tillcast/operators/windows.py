"""Lag, rolling window and trend features for time series.

Lags, windows and spans are measured in rows, not days, and rows with a missing target still count. With
``leak_free``, features are shifted by one row so that they are available before the target is observed.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillcast.functions.numeric import EPSILON, measure, median_of_sorted
from tillcast.operators import rolling, smoothing
from tillcast.operators.series import DailySeries, Series

_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "count": F.count,
}
ROLLING_STATISTICS = (*_AGGREGATES, "median")
_COSTLY_STATISTICS = {"std", "var", "median"}


def lag_column_name(target: str, lag: int) -> str:
    """Return the column name for the target lagged by ``lag`` rows."""
    return f"{target}_lag_{lag}"


def rolling_column_name(target: str, window_size: int, statistic: str) -> str:
    """Return the column name for a rolling statistic of the target over ``window_size`` rows."""
    return f"{target}_rolling_{window_size}_{statistic}"


def add_lags(
    df: DataFrame, series: Series, target: str, lags: Sequence[int]
) -> DataFrame:
    """Add a lagged target column for each row offset; null where there is not enough history."""
    return add_lags_and_rolling(df, series, target, lags, (), ())


def add_rolling(
    df: DataFrame,
    series: Series,
    target: str,
    windows: Sequence[int],
    statistics: Sequence[str],
    leak_free: bool = False,
) -> DataFrame:
    """Add statistics of the non-null target values in each trailing window.

    ``std`` and ``var`` are sample statistics and require at least two values; the others require one.
    """
    return add_lags_and_rolling(df, series, target, (), windows, statistics, leak_free)


def add_lags_and_rolling(
    df: DataFrame,
    series: Series,
    target: str,
    lags: Sequence[int],
    windows: Sequence[int],
    statistics: Sequence[str],
    leak_free: bool = False,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add the features of ``add_lags`` and ``add_rolling`` in a single pass over each series.

    ``std``, ``var`` and ``median`` are faster in Python, but Spark then loses track of the sort order. Set
    ``keep_sorted`` if more operators follow on the same series, to avoid reshuffling the wider rows.
    """
    unknown = [name for name in statistics if name not in ROLLING_STATISTICS]
    if unknown:
        raise ValueError(f"Unknown rolling statistics: {', '.join(unknown)}")
    if (
        windows
        and _COSTLY_STATISTICS & {*statistics}
        and isinstance(series, DailySeries)
        and not keep_sorted
    ):
        lagged = (
            add_lags(df, series, target, lags)
            if lags
            else series.trailing(df, 0, lambda segment_df, _: segment_df)
        )
        feature_specs = {
            rolling_column_name(target, *spec): spec
            for spec in product(windows, statistics)
        }
        return rolling.add_statistics(
            lagged, series, measure(target), feature_specs, int(leak_free)
        )
    value = F.col("_value")
    median_cols = [
        rolling_column_name(target, size, "median")
        for size in windows
        if "median" in statistics
    ]

    def add_features(segment_df: DataFrame, segment: DailySeries) -> DataFrame:
        window = segment.window
        frames = {size: _rolling_window(segment, size, leak_free) for size in windows}
        features = {
            lag_column_name(target, lag): F.lag(value, lag).over(window) for lag in lags
        }
        for (size, frame), name in product(frames.items(), statistics):
            # For a median, count the frame's non-null values, then slice that many from the largest frame's array.
            aggregate = F.count if name == "median" else _AGGREGATES[name]
            features[rolling_column_name(target, size, name)] = (
                aggregate(value).over(frame).cast("double")
            )
        if median_cols:
            features["_recent"] = F.collect_list(value).over(frames[max(windows)])
        return (
            segment_df.withColumn("_value", measure(target))
            .withColumns(features)
            .withColumns(
                {
                    name: _sorted_tail(F.col("_recent"), F.col(name).cast("int"))
                    for name in median_cols
                }
            )
            .withColumns({name: median_of_sorted(F.col(name)) for name in median_cols})
            .drop("_value", "_recent")
        )

    return (
        series.trailing(df, max([*lags, *windows]), add_features)
        if lags or windows
        else df
    )


def _sorted_tail(values: Column, count: Column) -> Column:
    return F.sort_array(F.slice(values, F.size(values) - count + 1, count))


def add_trend(df: DataFrame, series: Series) -> DataFrame:
    """Add ``trend``, the zero-based row index within each series, and ``trend_squared`` (null on 64-bit overflow)."""
    return series.numbered(df, "trend").withColumn(
        "trend_squared", F.try_multiply("trend", "trend")
    )


def add_differences(
    df: DataFrame, series: Series, target: str, leak_free: bool = False
) -> DataFrame:
    """Add the target's first difference (velocity) and second difference (acceleration)."""

    def add_features(segment_df: DataFrame, segment: DailySeries) -> DataFrame:
        latest, previous, oldest = (
            _lagged_value(target, segment, lag + leak_free) for lag in range(3)
        )
        velocity = latest - previous
        return segment_df.withColumns(
            {
                f"{target}_velocity": velocity,
                f"{target}_acceleration": velocity - (previous - oldest),
            }
        )

    return series.trailing(df, 2 + leak_free, add_features)


def add_ratios(
    df: DataFrame,
    series: Series,
    target: str,
    windows: Sequence[int],
    leak_free: bool = False,
) -> DataFrame:
    """Add ``target / (rolling mean + 1)`` for each window; null where the denominator is zero."""

    def add_features(segment_df: DataFrame, segment: DailySeries) -> DataFrame:
        latest = _lagged_value(target, segment, int(leak_free))
        ratios = {}
        for size in windows:
            denominator = (
                F.avg(measure(target)).over(_rolling_window(segment, size, leak_free))
                + 1
            )
            ratios[f"{target}_ratio_to_{size}d_avg"] = F.when(
                F.abs(denominator) >= EPSILON, latest / denominator
            )
        return segment_df.withColumns(ratios)

    return series.trailing(df, max(windows, default=0), add_features)


def add_ewm(
    df: DataFrame,
    series: Series,
    target: str,
    spans: Sequence[int],
    leak_free: bool = False,
) -> DataFrame:
    """Add exponentially weighted moving averages of the target over the full series history; see ``smoothing``."""
    if not spans:
        return df
    spans_by_name = {f"{target}_ewm_{span}": span for span in spans}
    df = df.drop(*spans_by_name)

    def add_value_column(segment_df: DataFrame, segment: DailySeries) -> DataFrame:
        return segment_df.withColumn(
            smoothing.VALUE_COL, _lagged_value(target, segment, int(leak_free))
        )

    def add_blockwise_ewm(blocks: DataFrame) -> DataFrame:
        blocks = (
            series.trailing(blocks, 1, add_value_column)
            if leak_free
            else blocks.withColumn(smoothing.VALUE_COL, measure(target))
        )
        return smoothing.add_ewm_across_blocks(blocks, series.group_cols, spans_by_name)

    if isinstance(series, DailySeries):
        return smoothing.smooth(
            series.trailing(df, 1, add_value_column), series, spans_by_name
        ).drop(smoothing.VALUE_COL)
    return series.arranged(df, add_blockwise_ewm).drop(smoothing.VALUE_COL)


def _rolling_window(segment: DailySeries, size: int, leak_free: bool) -> WindowSpec:
    frame_end = -1 if leak_free else 0
    return segment.window.rowsBetween(frame_end - size + 1, frame_end)


def _lagged_value(target: str, segment: DailySeries, lag: int) -> Column:
    return F.lag(measure(target), lag).over(segment.window) if lag else measure(target)
