"""Planning rules: traffic and demand multipliers for weekday, season, weather, events, price and promotions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.holidays import is_federal_holiday
from tillcast.functions.numeric import measure, null_to_zero

# Multipliers on a store's base traffic, Monday to Sunday.
WEEKDAY_FACTORS = (0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2)
# Holiday multiplier for store traffic and for demand for holiday products.
HOLIDAY_FACTOR = 1.3
# Lower and upper bounds on the weather multiplier for traffic.
WEATHER_LIMITS = (0.5, 1.2)
# Baseline units of a product sold per visitor, before other factors are applied.
UNITS_PER_VISITOR = 0.001
# Purchase rate multiplier by store size.
SIZE_FACTORS = {"large": 1.0, "medium": 0.7, "small": 0.5}
# Price at which demand falls to half of its zero-price level.
HALF_DEMAND_PRICE = 100
# Relative increase in demand per unit of discount.
DISCOUNT_ELASTICITY = 3

# Annual sinusoidal seasonality centered on 1: (amplitude, day of year on which the curve rises through 1).
SEASONAL_WAVES = {"summer": (0.4, 80), "winter": (0.3, -90), "spring": (0.3, 20)}
# Monthly step seasonality: (factor by peak month, default factor for other months).
SEASONAL_STEPS = {
    "back_to_school": ({8: 1.4, 9: 1.4}, 0.9),
    "fitness": ({1: 1.5, 5: 1.3, 6: 1.3}, 1.0),
}
# Demand for holiday products follows a short-period sine wave in November and December.
HOLIDAY_SEASON_MONTHS = (11, 12)
HOLIDAY_SEASON_WAVE = {"level": 1.5, "amplitude": 0.3, "rising_day": 300, "period": 60}


def weekday_factor(date: Column) -> Column:
    """Return the day-of-week traffic multiplier, or null if the date is null."""
    return F.get(F.lit(list(WEEKDAY_FACTORS)), F.weekday(date))


def seasonality_factor(date: Column, seasonality: Column) -> Column:
    """Return a product's seasonal index on a date: 1 for an unknown season, null if the date is null."""
    month = F.month(date)
    holiday_factor = (
        F.when(
            month.isin(*HOLIDAY_SEASON_MONTHS),
            _seasonal_sine(date, **HOLIDAY_SEASON_WAVE),
        )
        .when(is_federal_holiday(date), HOLIDAY_FACTOR)
        .otherwise(1.0)
    )
    factor = F.when(date.isNull(), None).when(seasonality == "holiday", holiday_factor)
    for season, (amplitude, rising_day) in SEASONAL_WAVES.items():
        factor = factor.when(
            seasonality == season, _seasonal_sine(date, amplitude, rising_day)
        )
    for season, (peak_factors, default_factor) in SEASONAL_STEPS.items():
        monthly_factors = F.lit(
            [
                peak_factors.get(month_number, default_factor)
                for month_number in range(1, 13)
            ]
        )
        factor = factor.when(
            seasonality == season, F.element_at(monthly_factors, month)
        )
    return factor.otherwise(1.0)


def promotion_factor(discount: Column) -> Column:
    """Return the demand multiplier for a fractional discount, relative to full price."""
    return 1 + DISCOUNT_ELASTICITY * null_to_zero(measure(discount))


def event_factor(impact: Column) -> Column:
    """Return the traffic multiplier for a store event, or 1 if the impact is null or NaN."""
    return 1 + null_to_zero(measure(impact))


def expected_visits(
    base_traffic: Column,
    date: Column,
    is_holiday: Column,
    weather: Column,
    event: Column,
) -> Column:
    """Scale base traffic by the weekday, holiday, weather and event factors, truncating to an integer."""
    holiday_factor = F.when(is_holiday, HOLIDAY_FACTOR).otherwise(1.0)
    lower_bound, upper_bound = map(F.lit, WEATHER_LIMITS)
    weather = F.greatest(
        lower_bound, F.least(upper_bound, F.coalesce(measure(weather), F.lit(1.0)))
    )
    return (
        base_traffic * weekday_factor(date) * holiday_factor * weather * event
    ).try_cast("bigint")


def base_demand(visitors: Column, store_size: Column, price: Column) -> Column:
    """Return expected units before seasonality and promotions, or null if the store size or price is unknown."""
    size_factor_map = F.create_map(
        *[F.lit(part) for entry in SIZE_FACTORS.items() for part in entry]
    )
    base_units = (
        visitors * UNITS_PER_VISITOR * F.try_element_at(size_factor_map, store_size)
    )
    return F.try_divide(base_units, 1 + price / HALF_DEMAND_PRICE)


def _seasonal_sine(
    date: Column,
    amplitude: float,
    rising_day: int,
    level: float = 1.0,
    period: int = 365,
) -> Column:
    return level + amplitude * F.sin(
        math.tau * (F.dayofyear(date) - rising_day) / period
    )
