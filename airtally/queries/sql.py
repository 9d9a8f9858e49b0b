"""Pieces of DuckDB SQL that the statements beside the queries share."""

from airtally.schema import CODE_FIELDS, DATE_FIELDS, DELAY_FIELDS, FLIGHT_SCHEMA

IS_PUBLISHED = "file_name LIKE '%2008%.txt'"

ASCII_SPACE = r"[ \t\n\x0B\f\r]"
_UNICODE_SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]"


def parse_decimal(text: str) -> str:
    """The text as a finite double, or NULL."""
    form = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{form}') AND isfinite({number}) THEN {number} END"


def _parse_field(position: int, sql_type: str) -> str:
    text = f"fields[{position}]"
    if sql_type == "int":
        is_integer = f"regexp_full_match({text}, '[+-]?[0-9]+')"
        return f"CASE WHEN {is_integer} THEN TRY_CAST({text} AS INT) END"
    return parse_decimal(text) if sql_type == "double" else f"nullif(upper({text}), '')"


def _with_date(flights: str) -> str:
    return f"""(
        SELECT *, CASE WHEN flight_year BETWEEN 1 AND 9999
                       THEN try(make_date(flight_year, flight_month, flight_day)) END AS flight_date
        FROM {flights})"""


def parse_lines(lines: str) -> str:
    """The rows of a table of lines, with their split `fields`, flight columns and date."""
    columns = ", ".join(
        f"{_parse_field(position, sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(FLIGHT_SCHEMA.items(), 1)
    )
    return _with_date(
        f"(SELECT *, {columns} FROM (SELECT *, string_split(line, ' ') AS fields FROM {lines}))"
    )


def _normalize_flights() -> str:
    codes = (f"nullif(upper({name}), '') AS {name}" for name in CODE_FIELDS)
    delays = (
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in DELAY_FIELDS
    )
    columns = ", ".join([*DATE_FIELDS, "weekday", "dep_time", *codes, *delays])
    return _with_date(f"(SELECT {columns} FROM flights)")


def requests(table: str, *codes: str) -> str:
    """A table of requests with the given codes normalized."""
    padding = f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"
    normalized = ", ".join(
        f"nullif(upper(regexp_replace({code}, '{padding}', '', 'g')), '') AS {code}"
        for code in codes
    )
    return f"(SELECT * REPLACE ({normalized}) FROM {table})"


FLIGHTS = _normalize_flights()
LINES = parse_lines("flight_lines")
MESSAGES = parse_lines("flight_messages")
ORIGIN_REQUESTS = requests("origin_requests", "origin")
ROUTE_REQUESTS = requests("route_requests", "origin", "dest")
TRIP_REQUESTS = requests("trip_requests", "x", "y", "z")


def drop_null_rows(flights: str, columns: str) -> str:
    """The rows that have all of the comma-separated columns."""
    present = " AND ".join(f"{name} IS NOT NULL" for name in columns.split(", "))
    return f"(SELECT * FROM {flights} WHERE {present})"


def mean_delay_by(flights: str, keys: str, delay: str) -> str:
    """The keys with their `delay_count` and `mean_delay`."""
    return f"""(
        SELECT {keys}, count(*) AS delay_count, sum({delay}) / count(*) AS mean_delay
        FROM {drop_null_rows(flights, f"{keys}, {delay}")} GROUP BY {keys})"""


def top_ten(flights: str, group: str, member: str, delay: str) -> str:
    """The ten members of each group with the lowest `mean_delay`, with their `rank`."""
    return f"""(
        SELECT {group},
               row_number() OVER (PARTITION BY {group} ORDER BY mean_delay, {member})::INT AS rank,
               {member}, mean_delay
        FROM {mean_delay_by(flights, f"{group}, {member}", delay)} QUALIFY rank <= 10)"""


def airport_popularity(flights: str) -> str:
    """Each `airport` with its departures plus arrivals."""
    return f"""(
        SELECT airport, count(*) AS popularity
        FROM (SELECT unnest([origin, dest]) AS airport FROM {flights})
        WHERE airport IS NOT NULL GROUP BY airport)"""


def filter_lines_with_dest_field(lines: str) -> str:
    """The parsed lines that are not cut off before their seventh field."""
    return f"(SELECT * FROM {lines} WHERE len(fields) >= 7)"


ARRIVAL_MINUTES = "floor(arr_delay) + (arr_delay - floor(arr_delay) >= 0.5)::INT"
DEPARTURE_MINUTES = """coalesce(floor(dep_delay) + (dep_delay - floor(dep_delay) > 0.5
    OR (dep_delay - floor(dep_delay) = 0.5 AND floor(dep_delay) % 2 <> 0))::INT, 0)"""


def trips(flights: str, minutes: str = ARRIVAL_MINUTES) -> str:
    """One trip per usable flight of 2008."""
    rows = f"""(
        SELECT origin, dest, flight_date, dep_time, TRY_CAST({minutes} AS INT) AS delay
        FROM {flights} WHERE flight_year = 2008)"""
    return drop_null_rows(rows, "origin, dest, flight_date, dep_time, delay")


def trips_table(flights: str, minutes: str = ARRIVAL_MINUTES) -> str:
    """The least delay per route, date and departure time."""
    return f"""(
        SELECT origin, dest, flight_date, dep_time, min(delay) AS delay
        FROM {trips(flights, minutes)} GROUP BY ALL)"""


def best_legs(all_trips: str, earliest: int, latest: int) -> str:
    """The least delayed trip per route and date between two times."""
    return f"""(
        SELECT * FROM {all_trips} WHERE dep_time BETWEEN {earliest} AND {latest}
        QUALIFY row_number() OVER (
            PARTITION BY origin, dest, flight_date ORDER BY delay, dep_time) = 1)"""


def trip_plans(all_trips: str) -> str:
    """Both legs for every trip request."""
    return f"""(
        SELECT request_id, a.dep_time AS first_time, a.delay AS first_delay,
               b.flight_date AS second_date, b.dep_time AS second_time, b.delay AS second_delay
        FROM {TRIP_REQUESTS} r
        LEFT JOIN {best_legs(all_trips, 0, 1200)} a
          ON a.origin = r.x AND a.dest = r.y AND a.flight_date = r.flight_date
        LEFT JOIN {best_legs(all_trips, 1200, 2400)} b
          ON b.origin = r.y AND b.dest = r.z AND b.flight_date = r.flight_date + 2)"""


def table_totals(lines: str, listed_mean: str, minutes: str) -> str:
    """The rows and the sum of all figures in each of the eight serving tables."""

    def mean(keys: str) -> str:
        return f"SELECT mean_delay FROM {mean_delay_by('f', keys, 'arr_delay')}"

    def ranking(group: str, member: str, delay: str) -> str:
        listed = top_ten("f", group, member, delay)
        return f"SELECT sum({listed_mean}) FROM {listed} GROUP BY {group}"

    figures = {
        "airport_popularity": f"SELECT popularity FROM {airport_popularity(filter_lines_with_dest_field('f'))}",
        "carrier_performance": mean("carrier"),
        "weekday_performance": mean("weekday"),
        "top_carriers_by_origin": ranking("origin", "carrier", "dep_delay"),
        "top_destinations_by_origin": ranking("origin", "dest", "dep_delay"),
        "top_carriers_by_route": ranking("origin, dest", "carrier", "arr_delay"),
        "arrival_delay_by_route": mean("origin, dest"),
        "trips": f"SELECT delay FROM {trips_table('f', minutes)}",
    }
    return f"WITH f AS MATERIALIZED {lines}\n" + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   coalesce(sum(figure), 0)::DOUBLE AS total
            FROM ({rows}) t(figure)""" for name, rows in figures.items()
    )
