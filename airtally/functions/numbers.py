"""Numeric parsing, rounding and formatting. Invalid input returns NULL, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nanvl, rint, when

# Spark's casts also accept padding, hexadecimal and suffixes such as "1.5d", so validate the
# input against these patterns first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with NULL so they do not propagate into averages."""
    # Infinity minus itself is NaN. Unlike CASE WHEN, this lets Spark evaluate the input only once.
    return nanvl(number - (number - number), lit(None))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double. Sign, decimal point and exponent are optional."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def round_half_up(number: Column) -> Column:
    """Round to the nearest 32-bit integer, with ties toward positive infinity: -2.5 becomes -2."""
    rounded = rint(number)
    return _try_cast_int(when(number - rounded == 0.5, rounded + 1).otherwise(rounded))


def round_half_even(number: Column) -> Column:
    """Round to the nearest 32-bit integer, with ties to even: 2.5 becomes 2."""
    return _try_cast_int(rint(number))


def _try_cast_int(rounded: Column) -> Column:
    return when(rounded.between(-(2**31), 2**31 - 1), rounded.try_cast("int"))


def two_decimals(number: Column) -> Column:
    """Format to two decimal places with C printf rounding: 0.125 is "0.12", -0.001 is "-0.00".

    Spark's `format_string` would instead round the shortest decimal representation half up.
    """
    return call_function("format_number", number, lit("0.00"))


def all_digits(number: Column) -> Column:
    """Format a double at full precision so it round-trips exactly through `parse_decimal`."""
    return number.cast("string")
