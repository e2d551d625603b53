"""Tests that forecasters learn small synthetic signals, handle edge-case series and do not leak future data."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import values
from tests.made_up import day, write_tables
from tillcast.config import DEFAULTS, BoostingPreset
from tillcast.models.seasonal import forecast_seasonally
from tillcast.operators.reshape import create_small_df
from tillcast.operators.series import STORE_SERIES
from tillcast.operators.windows import ROLLING_STATISTICS

SCHEMA = "store_id string, date date, sales double"
DAYS = 210
WEEKLY_FACTORS = (0.8, 0.8, 0.9, 0.9, 1.1, 1.5, 1.0)
SMALL_PRESET = BoostingPreset(trees=6, learning_rate=0.3, seed=1, max_depth=4)
FEATURES = replace(
    DEFAULTS.features,
    lags=(1, 7),
    rolling_windows=(7,),
    rolling_statistics=ROLLING_STATISTICS,
)
SETTINGS = replace(
    DEFAULTS, features=FEATURES, forecast=replace(DEFAULTS.forecast, horizon_days=7)
)


def expected_sales(store_id: str, offset: int) -> float:
    return 100 * int(store_id) * WEEKLY_FACTORS[offset % 7]


@pytest.fixture(scope="module")
def history(spark):
    """Return sales for four stores with weekly seasonality and slight noise, one closed store and one new store."""
    rows = [
        (store_id, day(n), expected_sales(store_id, n) + 3 * math.sin(n * n))
        for store_id in "1234"
        for n in range(DAYS)
    ]
    edge_case_rows = [
        ("closed", day(0), 0.0),
        ("closed", day(5), -4.0),
        ("new", day(DAYS - 1), 50.0),
    ]
    return create_small_df(spark, rows + edge_case_rows, SCHEMA)


def assert_weekly_seasonality(forecast_df, tolerance):
    rows = forecast_df.collect()
    assert sorted((row.store_id, row.step, row.date) for row in rows) == [
        (store_id, step, day(DAYS - 1 + step))
        for store_id in [*"1234", "closed", "new"]
        for step in range(1, 8)
    ]
    for row in rows:
        assert math.isfinite(row.prediction)
        if row.store_id.isdigit():
            assert row.prediction == pytest.approx(
                expected_sales(row.store_id, DAYS - 1 + row.step), rel=tolerance
            )


def test_yearly_seasonality_depends_on_date_span_not_row_count(spark):
    rows = [
        ("A", day(n), 500 + 100 * math.sin(math.tau * n / 365.25))
        for n in range(0, 720, 2)
    ]

    def forecast(**overrides):
        settings = replace(DEFAULTS.seasonal, **overrides)
        forecast_df = forecast_seasonally(
            create_small_df(spark, rows, SCHEMA),
            STORE_SERIES,
            "sales",
            F.lit(day(718)),
            30,
            settings,
        )
        return values(forecast_df, "prediction", "step")

    assert forecast()[-1] == pytest.approx(
        500 + 100 * math.sin(math.tau * 748 / 365.25), rel=0.01
    )
    assert forecast() != forecast(min_days_yearly=800) == forecast(yearly=False)


def test_seasonal_model_fits_each_store_independently(history):
    def forecast(sales_df):
        return forecast_seasonally(
            sales_df, STORE_SERIES, "sales", F.lit(day(DAYS - 1)), 7, DEFAULTS.seasonal
        )

    assert_weekly_seasonality(forecast(history), tolerance=0.03)
    assert_same_rows(
        forecast(history).filter("store_id = '2'"),
        forecast(history.filter("store_id = '2'")),
    )


def test_seasonal_model_captures_trend_changepoint_and_yearly_seasonality(spark):
    def true_sales(n):
        return (500 + 0.5 * max(0, n - 600)) * (
            WEEKLY_FACTORS[n % 7] + 0.2 * math.sin(math.tau * n / 365.25)
        )

    sales_df = create_small_df(
        spark, [("A", day(n), true_sales(n)) for n in range(1100)], SCHEMA
    )
    forecast_df = forecast_seasonally(
        sales_df, STORE_SERIES, "sales", F.lit(day(1099)), 30, DEFAULTS.seasonal
    )
    assert values(forecast_df, "prediction", "step") == pytest.approx(
        [true_sales(n) for n in range(1100, 1130)], rel=0.02
    )
