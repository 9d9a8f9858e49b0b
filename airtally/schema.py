"""Schemas shared by all jobs, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# The ten fields of a flight record, in the order they appear in a cleaned line.
FLIGHT_SCHEMA = {
    "flight_year": "int",
    "flight_month": "int",
    "flight_day": "int",
    "weekday": "int",
    "carrier": "string",
    "origin": "string",
    "dest": "string",
    "dep_time": "int",
    "dep_delay": "double",
    "arr_delay": "double",
}

# Zero-based column indexes of those ten fields in a source CSV file.
CSV_POSITIONS = (0, 2, 3, 4, 6, 11, 17, 23, 26, 37)

DATE_FIELDS = ("flight_year", "flight_month", "flight_day")
CODE_FIELDS = ("carrier", "origin", "dest")
DELAY_FIELDS = ("dep_delay", "arr_delay")
ROUTE_FIELDS = ("origin", "dest")
ROUTE_KEY_SCHEMA = {"origin": "string", "dest": "string"}

# One line of a cleaned text file.
LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}

# One message from the flight topic.
MESSAGE_SCHEMA = {
    "partition_id": "bigint",
    "message_offset": "bigint",
    "sent_at": "timestamp",
    "message_key": "string",
    "line": "string",
}

# One source file, zipped or plain, stored as a row in a table of compacted files.
ARCHIVE_SCHEMA = {
    "file_path": "string",
    "modified_at": "timestamp",
    "file_bytes": "binary",
}
CSV_FILE_SCHEMA = {"file_path": "string", "file_text": "string"}

# A source file pending extraction. It has either inline bytes or a location and a size.
DELIVERY_SCHEMA = {**ARCHIVE_SCHEMA, "location": "string", "file_size": "bigint"}

# Lookup requests against the serving tables. A trip goes from origin x via y to destination z.
ORIGIN_REQUEST_SCHEMA = {"request_id": "bigint", "origin": "string"}
ROUTE_REQUEST_SCHEMA = {"request_id": "bigint", "origin": "string", "dest": "string"}
TRIP_REQUEST_SCHEMA = {
    "request_id": "bigint",
    "x": "string",
    "y": "string",
    "z": "string",
    "flight_date": "date",
}

# One run of the serving-table loader, and one line of its input.
LOAD_RUN_SCHEMA = {
    "load_id": "bigint",
    "target_table": "string",
    "truncate_first": "boolean",
    "started_at": "timestamp",
}
LOAD_LINE_SCHEMA = {"load_id": "bigint", "line_no": "bigint", "line": "string"}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
