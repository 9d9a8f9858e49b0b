"""Data quality checks on source files, cleaned lines and the topic, for diagnosing bad results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from airtally.functions.dates import minute_of_day, try_make_date
from airtally.functions.text import split_cleaned_line
from airtally.operators.aggregates import count_by
from airtally.operators.extraction import csv_layouts
from airtally.operators.rows import (
    all_not_null,
    prevent_filter_pushdown,
    drop_null_rows,
)
from airtally.plans.flights import get_raw_field, parse_field, parse_flights, with_date
from airtally.plans.trips import TRIP_KEY, TRIP_YEAR
from airtally.schema import (
    CODE_FIELDS,
    CSV_POSITIONS,
    DATE_FIELDS,
    DELAY_FIELDS,
    FLIGHT_SCHEMA,
    ROUTE_FIELDS,
)
from airtally.sources.scratch import materialize

# Fields that must be non-null for a line to be usable by each question type.
_REQUIRED_FIELDS = {
    "carrier_lines": ("carrier", "arr_delay"),
    "weekday_lines": ("weekday", "arr_delay"),
    "origin_carrier_lines": ("origin", "carrier", "dep_delay"),
    "origin_dest_lines": (*ROUTE_FIELDS, "dep_delay"),
    "route_carrier_lines": (*ROUTE_FIELDS, "carrier", "arr_delay"),
    "route_lines": (*ROUTE_FIELDS, "arr_delay"),
}


def with_validation_faults(lines: DataFrame) -> DataFrame:
    """Add `faults`: a comma-separated list of failed checks, or an empty string for a valid line.

    A line with too few fields is flagged only as "short". Empty times and delays are valid, since
    cancelled flights leave them blank.
    """
    fields = col("fields")
    split_lines = lines.withColumn(
        "fields", split_cleaned_line(col("line"), len(FLIGHT_SCHEMA))
    )
    parsed = split_lines.withColumns(
        {name: parse_field(fields, name) for name in FLIGHT_SCHEMA}
    )

    def is_malformed(name: str, value: Column) -> Column:
        return (get_raw_field(fields, name) != "") & value.isNull()

    invalid_dep_delay, invalid_arr_delay = (
        is_malformed(name, col(name)) for name in DELAY_FIELDS
    )
    checks = {
        "date": try_make_date(*map(col, DATE_FIELDS)).isNull(),
        "weekday": ~coalesce(col("weekday").between(1, 7), lit(False)),
        "code": ~all_not_null(CODE_FIELDS),
        "time": is_malformed("dep_time", minute_of_day(col("dep_time"))),
        "delay": invalid_dep_delay | invalid_arr_delay,
    }
    failed_checks = concat_ws(
        ",", *(when(failed, fault) for fault, failed in checks.items())
    )
    faults = when(array_size(fields) >= len(FLIGHT_SCHEMA), failed_checks).otherwise(
        "short"
    )
    return prevent_filter_pushdown(
        parsed.select(*lines.columns, faults.alias("faults"))
    )


def count_usable_lines(lines: DataFrame, year: int = TRIP_YEAR) -> DataFrame:
    """Count each file's total lines and the lines usable by each question type."""
    flights = with_date(parse_flights(lines, keep=["file_name"]))
    is_trip = all_not_null([*TRIP_KEY, "arr_delay"]) & (col("flight_year") == year)
    return flights.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(
            count_if(all_not_null(required)).alias(name)
            for name, required in _REQUIRED_FIELDS.items()
        ),
        count_if(is_trip).alias("trip_lines"),
    )


def audit_csv_layout(
    files: DataFrame, positions: Sequence[int] = CSV_POSITIONS
) -> DataFrame:
    """Report each CSV file's shape and any schema drift at the extracted column positions.

    Extraction is positional and would not detect a shifted column. The expected header name at a
    position is the most common one across files, with ties broken by ascending name.
    """
    layouts = materialize(csv_layouts(files), "csv-layouts")
    headers = layouts.select(posexplode("header").alias("position", "name"))
    name_counts = count_by(
        headers.filter(col("position").isin(*positions)), ["position", "name"], "files"
    )
    most_common = name_counts.groupBy("position").agg(
        min_by("name", struct(-col("files"), "name"))
    )
    expected_names = dict(most_common.collect())  # At most one row per position.

    drifted = (
        when(get("header", position) == expected_names.get(position), None).otherwise(
            str(position)
        )
        for position in sorted(set(positions))
    )
    return layouts.select(
        "file_path",
        array_size("header").alias("column_count"),
        "record_count",
        "ragged_records",
        concat_ws(",", *drifted).alias("drifted_positions"),
    )


def audit_message_delivery(published: DataFrame, messages: DataFrame) -> DataFrame:
    """Find lines whose occurrence counts differ between the published files and the topic."""
    lines = _union_batch_and_stream(
        published.select("line"), messages.select("line")
    ).dropna()
    counts = lines.groupBy("line").agg(
        count_if(~col("streamed")).alias("file_count"),
        count_if("streamed").alias("topic_count"),
    )
    finding = (
        when(col("topic_count") < col("file_count"), "lost")
        .when(col("file_count") == 0, "unexpected")
        .otherwise("repeated")
    )
    return counts.filter(col("file_count") != col("topic_count")).withColumn(
        "finding", finding
    )


def reconcile_route_delays(
    published: DataFrame, messages: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare per-route arrival delay counts and means between published files and the topic."""
    fields = (*ROUTE_FIELDS, "arr_delay")
    lines = _union_batch_and_stream(published.select("line"), messages.select("line"))
    flights = drop_null_rows(parse_flights(lines, fields, keep=["streamed"]), fields)
    batch_delay = when(~col("streamed"), col("arr_delay"))
    stream_delay = when(col("streamed"), col("arr_delay"))
    routes = flights.groupBy(*ROUTE_FIELDS).agg(
        count(batch_delay).alias("batch_count"),
        count(stream_delay).alias("stream_count"),
        avg(batch_delay).alias("batch_mean"),
        avg(stream_delay).alias("stream_mean"),
    )
    same_count = col("batch_count") == col("stream_count")
    same_mean = F.abs(col("batch_mean") - col("stream_mean")) <= tolerance
    finding = (
        when(col("stream_count") == 0, "batch_only")
        .when(col("batch_count") == 0, "stream_only")
        .when(same_count & same_mean, "same")
        .otherwise("different")
    )
    return routes.withColumn("finding", finding)


def _union_batch_and_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Union both inputs with a `streamed` flag, so one aggregation can replace an outer join."""
    return batch.withColumn("streamed", lit(False)).unionByName(
        stream.withColumn("streamed", lit(True))
    )
