"""Parse and format numbers exchanged with web APIs."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Enough optional decimal places to represent the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def finite_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if it is invalid.

    A sign, an exponent and surrounding spaces are allowed. A plain cast is too permissive: it
    accepts `NaN` and parses the Fahrenheit value `54.5F` as 54.5.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def whole_number(text: Column) -> Column:
    """Parse an integer string as a bigint, or return null if it is invalid or overflows."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def plain_decimal(value: Column) -> Column:
    """Format a double as a string that round-trips exactly, without scientific notation."""
    # Casting is much faster than formatting and does not use scientific notation in this range.
    in_plain_range = (F.abs(value) >= 1e-3) & (F.abs(value) < 1e7)
    formatted = call_function("format_number", value, lit(_PLAIN_FORMAT))
    return when(in_plain_range, value.cast("string")).otherwise(formatted)


def millionths(value: Column) -> Column:
    """Scale by 1e6 and round to a bigint so that computed coordinates can be compared."""
    return F.round(value * 1e6).try_cast("bigint")
