"""US federal holidays as a column expression that works for any year without a calendar table join."""

import datetime
from calendar import FRIDAY, MONDAY, THURSDAY
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _Holiday(NamedTuple):
    """A holiday on a fixed ``day``, or on the first ``weekday`` on or after it (``day=15`` for a third Monday)."""

    month: int
    day: int
    weekday: int | None = None
    first_year: int = datetime.MINYEAR

    def days_off(self) -> list[tuple[int, int, int]]:
        """Return every (month, day, weekday) on which the holiday can fall or be observed."""
        if self.weekday is not None:
            return [
                (self.month, self.day + offset, self.weekday) for offset in range(7)
            ]
        # The year is arbitrary because no fixed-date holiday is adjacent to 29 February.
        date = datetime.date(2001, self.month, self.day)
        one_day = datetime.timedelta(days=1)
        observed = [(date - one_day, FRIDAY), (date + one_day, MONDAY)]
        actual = [(date, weekday) for weekday in range(7)]
        return [(day.month, day.day, weekday) for day, weekday in actual + observed]


_FEDERAL_HOLIDAYS = {
    "New Year's Day": _Holiday(1, 1),
    "Martin Luther King Jr. Day": _Holiday(1, 15, MONDAY, first_year=1986),
    "Washington's Birthday": _Holiday(2, 15, MONDAY),
    "Memorial Day": _Holiday(5, 25, MONDAY),
    "Juneteenth": _Holiday(6, 19, first_year=2021),
    "Independence Day": _Holiday(7, 4),
    "Labor Day": _Holiday(9, 1, MONDAY),
    "Columbus Day": _Holiday(10, 8, MONDAY),
    "Veterans Day": _Holiday(11, 11),
    "Thanksgiving": _Holiday(11, 22, THURSDAY),
    "Christmas Day": _Holiday(12, 25),
}


def is_federal_holiday(date: Column) -> Column:
    """Return whether the date is a federal holiday, including the observed Friday or Monday for weekend holidays."""
    codes_by_first_year = defaultdict(list)
    for holiday in _FEDERAL_HOLIDAYS.values():
        codes_by_first_year[holiday.first_year] += [
            _code(*day) for day in holiday.days_off()
        ]

    date_code = _code(F.month(date), F.dayofmonth(date), F.weekday(date))
    is_holiday = F.lit(False)
    for first_year, holiday_codes in codes_by_first_year.items():
        is_holiday |= date_code.isin(holiday_codes) & (F.year(date) >= first_year)
    return is_holiday


def _code(
    month: Column | int, day: Column | int, weekday: Column | int
) -> Column | int:
    """Encode month, day and weekday as an MMDDW integer, so one set lookup replaces dozens of comparisons."""
    return month * 1000 + day * 10 + weekday
