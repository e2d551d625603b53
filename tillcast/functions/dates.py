"""Calendar features and date arithmetic."""

import math
from calendar import SATURDAY, SUNDAY
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.holidays import is_federal_holiday
from tillcast.functions.numeric import to_indicator, null_to_false

DATE_PARTS: dict[str, Callable[[Column], Column]] = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "dayofweek": F.weekday,
    "dayofyear": F.dayofyear,
    "quarter": F.quarter,
    "weekofyear": F.weekofyear,
    "is_weekend": lambda date: to_indicator(F.weekday(date) >= int(SATURDAY)),
    "is_holiday": lambda date: to_indicator(is_federal_holiday(date)),
}
_DATE_PART_ALIASES = {"week": "weekofyear"}

# Period of each cyclical date part. All months are treated as having 31 days.
_CYCLE_LENGTHS = {"month": 12, "day": 31, "dayofweek": 7}

# Inclusive day-of-month thresholds for the is_month_start and is_month_end flags.
_MONTH_START_DAY, _MONTH_END_DAY = 5, 25


def resolve_date_part_names(names: Iterable[str]) -> list[str]:
    """Resolve date part aliases to column names, raising ``ValueError`` for unknown names."""
    names = [_DATE_PART_ALIASES.get(name, name) for name in names]
    unknown = [name for name in names if name not in DATE_PARTS]
    if unknown:
        raise ValueError(f"Unknown date parts: {', '.join(unknown)}")
    return names


def date_parts(date: Column, names: Iterable[str]) -> dict[str, Column]:
    """Extract the requested date parts. Weekdays start at Monday = 0 and weeks follow ISO 8601."""
    return {name: DATE_PARTS[name](date) for name in resolve_date_part_names(names)}


def encode_cyclical_features(date: Column) -> dict[str, Column]:
    """Encode month, day and weekday as sine/cosine pairs, so that December is adjacent to January."""
    columns = {}
    for name, period in _CYCLE_LENGTHS.items():
        angle = math.tau * DATE_PARTS[name](date) / period
        columns[f"{name}_sin"] = F.sin(angle)
        columns[f"{name}_cos"] = F.cos(angle)
    return columns


def calendar_position(date: Column) -> dict[str, Column]:
    """Return features for the date's 1-based position within its month and quarter."""
    day = F.dayofmonth(date)
    month_of_quarter = F.month(date) - 3 * (F.quarter(date) - 1)
    return {
        "day_of_month": day,
        "days_since_month_start": day,
        "is_month_start": to_indicator(day <= _MONTH_START_DAY),
        "is_month_end": to_indicator(day >= _MONTH_END_DAY),
        "week_of_month": F.ceil(day / 7).cast("int"),
        "quarter_progress": month_of_quarter,
        "is_quarter_end": to_indicator(month_of_quarter == 3),
    }


def is_sunday(date: Column) -> Column:
    """Return whether the date is a Sunday, the last day of the ISO week."""
    return F.weekday(date) == int(SUNDAY)


def week_start(date: Column) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def iso_week_year(date: Column) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def epoch_day_range(start_day: Column, end_day: Column) -> Column:
    """Return the inclusive range of epoch days (see ``unix_date``), or null if the range is empty."""
    return F.when(
        start_day <= end_day, F.sequence(start_day.cast("int"), end_day.cast("int"))
    )


def is_late_arrival(date: Column, received_at: Column) -> Column:
    """Return whether a row arrived more than one day after its business date."""
    return null_to_false(F.datediff(received_at.cast("date"), date) > 1)
