"""Normalized flights, from cleaned lines or from a typed table.

All other plans take flights in this form: codes are uppercase, and missing, empty, unparsable or
non-finite values are NULL. No row is dropped here for an invalid field, since each analysis
requires different fields.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, substring_index, trunc

from airtally.functions.codes import normalize_code
from airtally.functions.dates import try_make_date
from airtally.functions.numbers import finite_or_null, parse_decimal, parse_int
from airtally.functions.text import FIELD_TERMINATOR, split_cleaned_line
from airtally.operators.rows import prevent_filter_pushdown
from airtally.schema import CODE_FIELDS, DATE_FIELDS, DELAY_FIELDS, FLIGHT_SCHEMA

FIELD_POSITIONS = {name: position for position, name in enumerate(FLIGHT_SCHEMA)}

_PARSERS = {"int": parse_int, "double": parse_decimal, "string": normalize_code}


def get_raw_field(fields: Column, name: str) -> Column:
    """Return one unparsed field of a split line, or NULL if the line ends before it."""
    return get(fields, FIELD_POSITIONS[name])


def parse_field(fields: Column, name: str) -> Column:
    """Parse one field of a split line into a typed, normalized value."""
    return _PARSERS[FLIGHT_SCHEMA[name]](get_raw_field(fields, name))


def parse_flights(
    lines: DataFrame,
    columns: Iterable[str] = tuple(FLIGHT_SCHEMA),
    keep: Sequence[str] = (),
    reaching: str | None = None,
) -> DataFrame:
    """Parse each `line` of a batch or streaming DataFrame into a flight record.

    Only the requested flight `columns` are parsed; the input columns in `keep` are passed through.
    If `reaching` is set, lines truncated before that field are skipped.
    """
    split = split_cleaned_line(col("line"), len(FLIGHT_SCHEMA)).alias("fields")
    split_df = prevent_filter_pushdown(lines.select(*keep, split))
    fields = col("fields")
    if reaching:
        split_df = split_df.filter(get_raw_field(fields, reaching).isNotNull())
    return prevent_filter_pushdown(
        split_df.select(*keep, *(parse_field(fields, c).alias(c) for c in columns))
    )


def normalize_flights(flights: DataFrame) -> DataFrame:
    """Normalize the codes in a typed flight table and replace non-finite delays with NULL."""
    codes = {name: normalize_code(col(name)) for name in CODE_FIELDS}
    delays = {name: finite_or_null(col(name)) for name in DELAY_FIELDS}
    return flights.withColumns(codes | delays)


def with_date(flights: DataFrame) -> DataFrame:
    """Add `flight_date`, which is NULL unless year, month and day form a valid date."""
    return flights.withColumn("flight_date", try_make_date(*map(col, DATE_FIELDS)))


def with_month(flights: DataFrame) -> DataFrame:
    """Add `flight_date` and the first day of its month, `month_start`."""
    return with_date(flights).withColumn("month_start", trunc("flight_date", "month"))


def filter_flights_by_year(flights: DataFrame, year: int) -> DataFrame:
    """Filter flights to one year. On the typed table, partition pruning skips the other years."""
    return flights.filter(col("flight_year") == year)


def filter_lines_by_year(lines: DataFrame, year: int) -> DataFrame:
    """Filter cleaned lines to one year by their first field, without splitting the whole line."""
    return lines.filter(parse_int(substring_index("line", FIELD_TERMINATOR, 1)) == year)
