"""Strict parsing of manually entered strings, and formatting of category labels and check results."""

import datetime
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder label for a null category.
MISSING_LABEL = "nan"

# Spark's casts are lenient (they accept '2024-1', '1d' and 'NaN'), so validate against these patterns first.
_TYPE_PATTERNS = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}
_DATE_FIELD_PATTERNS = {
    "YYYY": "([0-9]{4})",
    "MM": "([0-9]{1,2})",
    "DD": "([0-9]{1,2})",
}


def parse_as_type(text: Column, type_name: str) -> Column:
    """Parse a string as ``type_name``, ignoring surrounding spaces. Return null for invalid input.

    A ``date`` must be a valid YYYY-MM-DD date, a ``bigint`` must fit in 64 bits and a ``double`` must be
    finite. Other types use Spark's ``try_cast``.
    """
    if type_name not in _TYPE_PATTERNS:
        return text.try_cast(type_name)
    value = F.when(
        text.rlike(rf"\A *{_TYPE_PATTERNS[type_name]} *\z"), text.try_cast(type_name)
    )
    if type_name == "double":
        return F.when(F.abs(value) < math.inf, value)
    if type_name == "date":
        return F.when(F.year(value) >= datetime.MINYEAR, value)
    return value


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a string with the first format that yields a valid date, or return null if none does.

    Each format must contain ``YYYY``, ``MM`` and ``DD`` exactly once; other characters match literally.
    Surrounding spaces in the input are ignored.
    """
    return F.coalesce(
        *[_parse_date_with_format(text, fmt) for fmt in formats],
        F.lit(None).cast("date"),
    )


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format ``parse_date`` would use, ``unparsed`` if none matches, or null for null input."""
    matches = [
        F.when(_parse_date_with_format(text, fmt).isNotNull(), fmt) for fmt in formats
    ]
    return F.coalesce(*matches, F.when(text.isNotNull(), "unparsed"))


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    parts = re.split(f"({'|'.join(_DATE_FIELD_PATTERNS)})", fmt)
    fields = parts[1::2]
    if sorted(fields) != sorted(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"The date format {fmt} must have each of {', '.join(_DATE_FIELD_PATTERNS)} once"
        )
    regex = rf"\A *{''.join(_DATE_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)} *\z"
    iso_text = F.regexp_replace(
        text,
        regex,
        "-".join(f"${fields.index(field) + 1}" for field in _DATE_FIELD_PATTERNS),
    )
    return F.when(
        text.rlike(regex) & ~iso_text.startswith("0000"), iso_text.try_cast("date")
    )


def label(column: str) -> Column:
    """Cast a categorical column to string, replacing null with ``MISSING_LABEL``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING_LABEL))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
