"""Retail sales data preparation, forecasting and monitoring on Apache Spark."""

from tillcast.config import DEFAULTS, Settings, load_settings
from tillcast.operators.series import DailySeries, LongSeries
from tillcast.session import build_session

__all__ = [
    "DEFAULTS",
    "DailySeries",
    "LongSeries",
    "Settings",
    "build_session",
    "load_settings",
]
