"""Tests for column functions against hand-computed values and Python's datetime module."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.frames import values
from tillcast.functions import dates, demand
from tillcast.functions.holidays import is_federal_holiday
from tillcast.functions.text import parse_as_type
from tillcast.operators.reshape import create_small_df


def create_calendar_df(spark, start, end):
    return create_small_df(
        spark,
        [(start + timedelta(offset),) for offset in range((end - start).days + 1)],
        "date date",
    )


def test_date_parts_match_python_datetime(spark):
    calendar_df = create_calendar_df(spark, date(2019, 12, 20), date(2021, 1, 10))
    parts = dates.date_parts(
        F.col("date"), ["year", "dayofweek", "dayofyear", "week", "is_weekend"]
    )
    for day, *actual in calendar_df.withColumns(
        parts | {"week_year": dates.iso_week_year(F.col("date"))}
    ).collect():
        iso = day.isocalendar()
        assert actual == [
            day.year,
            day.weekday(),
            day.timetuple().tm_yday,
            iso.week,
            day.weekday() > 4,
            iso.year,
        ]


def test_unknown_date_parts_are_rejected(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_parts(F.col("date"), ["year", "fortnight"])


@pytest.mark.parametrize(
    ("year", "days_off"),
    [
        (1985, "01-01 02-18 05-27 07-04 09-02 10-14 11-11 11-28 12-25"),
        (2020, "01-01 01-20 02-17 05-25 07-03 07-04 09-07 10-12 11-11 11-26 12-25"),
        (
            2021,
            "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31",
        ),
        (
            2023,
            "01-01 01-02 01-16 02-20 05-29 06-19 07-04 09-04 10-09 11-10 11-11 11-23 12-25",
        ),
    ],
)
def test_federal_holidays_by_year(spark, year, days_off):
    holidays_df = create_calendar_df(
        spark, date(year, 1, 1), date(year, 12, 31)
    ).filter(is_federal_holiday(F.col("date")))
    assert [
        f"{day:%m-%d}" for day in values(holidays_df, "date", "date")
    ] == days_off.split()


@pytest.mark.parametrize(
    ("type_name", "valid", "invalid"),
    [
        ("date", {" 2024-02-29 ": date(2024, 2, 29)}, made_up.DATE_TEXTS),
        (
            "bigint",
            {"+007": 7, " -1": -1, str(made_up.MAX_INT64): made_up.MAX_INT64},
            made_up.ID_TEXTS,
        ),
        ("double", {"1e2": 100.0, " -.5 ": -0.5, "3.": 3.0}, made_up.AMOUNT_TEXTS[:-2]),
    ],
)
def test_strings_are_parsed_strictly(spark, type_name, valid, invalid):
    text_df = create_small_df(
        spark, [(text,) for text in [*valid, *invalid]], "text string"
    )
    parsed = dict(
        text_df.withColumn("value", parse_as_type(F.col("text"), type_name)).collect()
    )
    assert parsed == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("season", "day", "factor"),
    [
        ("summer", date(2023, 3, 21), 1.0),
        ("summer", date(2023, 6, 20), 1 + 0.4 * math.sin(math.tau * 91 / 365)),
        ("winter", date(2023, 1, 1), 1 + 0.3 * math.sin(math.tau * 91 / 365)),
        ("spring", date(2023, 1, 20), 1.0),
        ("back_to_school", date(2023, 9, 30), 1.4),
        ("back_to_school", date(2023, 10, 1), 0.9),
        ("fitness", date(2023, 6, 1), 1.3),
        ("holiday", date(2023, 11, 11), 1.8),
        ("holiday", date(2023, 7, 4), 1.3),
        ("holiday", date(2023, 7, 5), 1.0),
        ("Summer", date(2023, 6, 20), 1.0),
        (None, date(2023, 6, 20), 1.0),
        ("summer", None, None),
    ],
)
def test_seasonality_factors(spark, season, day, factor):
    df = create_small_df(spark, [(day, season)], "date date, season string")
    assert df.select(demand.seasonality_factor(F.col("date"), F.col("season"))).first()[
        0
    ] == pytest.approx(factor)
