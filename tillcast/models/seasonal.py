"""Per-series forecasting with a piecewise linear trend and multiplicative weekly and yearly seasonality.

The model follows the decomposition of Taylor and Letham, "Forecasting at Scale" (2018), fitted by iteratively
reweighted ridge regression. A series has one row per day, so each fit is small; Spark distributes
the series across executors.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import SeasonalSettings
from tillcast.functions.numeric import measure
from tillcast.models.horizon import steps_after
from tillcast.operators.series import DailySeries

# (period in days, harmonics)
_WEEKLY = (7.0, 3)
_YEARLY = (365.25, 10)
# Number of candidate trend changepoints, and the leading fraction of the history that they cover.
_CHANGEPOINTS, _CHANGEPOINT_RANGE = 25, 0.8
# Trend damping: the forecast trend levels off at the equivalent of this many days at the final slope.
_SLOPE_DECAY_DAYS = 14
# Residuals beyond this many standard deviations, such as bulk orders and closures, are downweighted.
_OUTLIER_THRESHOLD = 1.5
_MAX_AUTOCORRELATION = 0.8
_MIN_NOISE = 1e-4
_FIT_ITERATIONS = 8


def forecast_seasonally(
    history: DataFrame,
    series: DailySeries,
    target: str,
    origin: Column,
    horizon: int,
    settings: SeasonalSettings,
) -> DataFrame:
    """Fit each series on its history through ``origin`` and predict each ``step`` of the forecast horizon.

    The slope and each seasonality are included only if the series' first and last dates span enough days.
    """
    min_days = {_WEEKLY: settings.min_days_weekly, _YEARLY: settings.min_days_yearly}
    enabled_cycles = [
        cycle
        for cycle, is_enabled in (
            (_WEEKLY, settings.weekly),
            (_YEARLY, settings.yearly),
        )
        if is_enabled
    ]
    min_days_slope = max(settings.min_days_slope, 2)
    prior_scales = settings.changepoint_prior_scale, settings.seasonality_prior_scale

    @F.pandas_udf("array<double>")
    def forecast_series(days: pd.Series, values: pd.Series) -> list:
        order = np.argsort(days.to_numpy())
        span_days = days.max() - days.min() + 1
        components = [
            cycle for cycle in enabled_cycles if span_days >= min_days[cycle]
        ], span_days >= min_days_slope
        return _fit_and_forecast(
            days.to_numpy(float)[order],
            values.to_numpy()[order],
            horizon,
            *components,
            *prior_scales
        ).tolist()

    day_offset = F.datediff(series.date_col, origin)
    value = measure(target)
    observations = history.where((day_offset <= 0) & value.isNotNull())
    forecasts = observations.groupBy(*series.group_cols).agg(
        forecast_series(day_offset, value).alias("_ahead")
    )
    prediction = F.element_at("_ahead", F.col("step")).alias("prediction")
    return steps_after(forecasts, series, origin, horizon).select(
        *series.group_cols, "step", series.date_col, prediction
    )


def _fit_and_forecast(
    days: np.ndarray,
    values: np.ndarray,
    horizon: int,
    cycles: list[tuple[float, int]],
    has_slope: bool,
    changepoint_scale: float,
    seasonality_scale: float,
) -> np.ndarray:
    """Fit ``trend * (1 + season)`` by alternating least squares and forecast. Days are relative to the origin, day 0."""
    y_scale = np.abs(values).max() or 1.0
    observed = values / y_scale
    future_days = np.arange(1.0, horizon + 1)
    trend_basis = _trend_basis(days, days, has_slope)
    season_basis = _season_basis(days, cycles)
    trend_priors = np.array([np.inf, 1.0, *[changepoint_scale] * _CHANGEPOINTS])[
        : trend_basis.shape[1]
    ]
    season_priors = np.full(season_basis.shape[1], float(seasonality_scale))

    trend = np.full(len(days), observed.mean())
    noise_std = np.full(len(days), observed.std() + _MIN_NOISE)
    for _ in range(_FIT_ITERATIONS):
        season_coefs = _fit_ridge(
            season_basis * trend[:, None], observed - trend, noise_std, season_priors
        )
        season = 1 + season_basis @ season_coefs
        trend_coefs = _fit_ridge(
            trend_basis * season[:, None], observed, noise_std, trend_priors
        )
        trend = trend_basis @ trend_coefs
        noise_std = _estimate_daily_noise(observed - trend * season)
        # Refitting with these scales converges to a Laplace prior, which shrinks most slope changes to zero.
        trend_priors[2:] = (
            np.sqrt(changepoint_scale * np.abs(trend_coefs[2:])) + _MIN_NOISE
        )
    return (
        y_scale
        * (_trend_basis(future_days, days, has_slope) @ trend_coefs)
        * (1 + _season_basis(future_days, cycles) @ season_coefs)
    )


def _estimate_daily_noise(residuals: np.ndarray) -> np.ndarray:
    """Estimate each day's noise standard deviation, inflated for outliers and for residual autocorrelation."""
    std = residuals.std() + _MIN_NOISE
    autocorrelation = np.clip(
        residuals[1:] @ residuals[:-1] / (len(residuals) * std**2),
        0,
        _MAX_AUTOCORRELATION,
    )
    outlier_factor = np.maximum(1, np.abs(residuals) / (_OUTLIER_THRESHOLD * std))
    return std * np.sqrt(outlier_factor * (1 + autocorrelation) / (1 - autocorrelation))


def _trend_basis(
    days: np.ndarray, train_days: np.ndarray, has_slope: bool
) -> np.ndarray:
    """Build the intercept, slope and changepoint columns. The slope is damped after the last training day."""
    intercept = np.ones((len(days), 1))
    if not has_slope:
        return intercept
    days_ahead = np.maximum(days - train_days[-1], 0)
    damped_days = (
        days
        - days_ahead
        + _SLOPE_DECAY_DAYS * (1 - np.exp(-days_ahead / _SLOPE_DECAY_DAYS))
    )
    scaled_time = (damped_days - train_days[0]) / (train_days[-1] - train_days[0])
    changepoints = np.linspace(0, _CHANGEPOINT_RANGE, _CHANGEPOINTS + 1)
    return np.hstack([intercept, np.maximum(scaled_time[:, None] - changepoints, 0)])


def _season_basis(days: np.ndarray, cycles: list[tuple[float, int]]) -> np.ndarray:
    """Build the Fourier terms for the seasonal cycles."""
    frequencies = [
        harmonic / period
        for period, harmonics in cycles
        for harmonic in range(1, harmonics + 1)
    ]
    angles = 2 * np.pi * np.outer(days, frequencies)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _fit_ridge(
    design: np.ndarray,
    observed: np.ndarray,
    noise_std: np.ndarray,
    prior_scales: np.ndarray,
) -> np.ndarray:
    """Return the MAP coefficients, given each row's Gaussian noise and each column's zero-mean prior."""
    weighted_design = design.T / noise_std**2
    precision = weighted_design @ design + np.diag(prior_scales**-2 + _MIN_NOISE)
    return np.linalg.solve(precision, weighted_design @ observed)


# Serialize the helpers with the task so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
