"""Column expressions for dates and HHMM times. Invalid values return NULL, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, dayofmonth, lit, make_date, when

# Departure times are HHMM integers from 0 to 2400 inclusive.
START_OF_DAY = 0
NOON = 1200
END_OF_DAY = 2400


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, returning NULL if it is invalid or outside years 1 to 9999."""
    month_start = make_date(
        _null_if_out_of_range(year, 1, 9999),
        _null_if_out_of_range(month, 1, 12),
        lit(1),
    )
    date = date_add(month_start, _null_if_out_of_range(day, 1, 31) - 1)
    return when(dayofmonth(date) == day, date)


def hour_of_day(hhmm: Column) -> Column:
    """Extract the hour (0 to 23) without validating the minutes. 2400 maps to hour 23."""
    hour = (_null_if_out_of_range(hhmm, START_OF_DAY, END_OF_DAY) / 100).cast("int")
    return when(hhmm == END_OF_DAY, 23).otherwise(hour)


def minute_of_day(hhmm: Column) -> Column:
    """Return minutes since midnight, or NULL for an invalid time. 2400 maps to 1440."""
    time = _null_if_out_of_range(hhmm, START_OF_DAY, END_OF_DAY)
    return (time / 100).cast("int") * 60 + _null_if_out_of_range(time % 100, 0, 59)


def _null_if_out_of_range(value: Column, lower_bound: int, upper_bound: int) -> Column:
    return when(value.between(lower_bound, upper_bound), value)
