"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. ASCII-only text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
