"""Column expressions that turn raw tick and history text into typed values.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with at most one point (at least
# one digit), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Surrounding white space removed from price texts before they are read.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def decimal_value(text: Column) -> Column:
    """The finite double value of an already-trimmed decimal text, else null.

    Texts such as ``abc``, ``1,234.50``, ``£1.20``, ``NaN``, ``inf`` or a
    number that overflows a double give null.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def usable_price(text: Column) -> Column:
    """Price text as a finite double after trimming, or null when unusable."""
    return decimal_value(strip_space(text))


def message_fields(value: Column) -> Column:
    """Split a raw message at commas, with no quoting.

    At most five parts are produced: the fifth, when present, holds every
    extra field, which the signal job ignores, so long trailing fields are
    never split further.
    """
    return F.split(value, ",", 5)
