"""Aggregations and rankings for the standard traffic and punctuality questions.

Each function takes normalized flights, or an aggregate that contains its grouping keys. All years
are included, early flights count as negative delays, and a null delay is never treated as zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, desc, explode

from airtally.operators.aggregates import count_by, mean_by
from airtally.operators.ranking import top_n_overall, top_n_per_group
from airtally.schema import ROUTE_FIELDS

TOP_N = 10

# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15


def explode_airports(flights: DataFrame) -> DataFrame:
    """Explode each flight into two rows, with its origin and its dest as `airport`."""
    return flights.withColumn("airport", explode(array(*ROUTE_FIELDS)))


def airport_popularity(flights: DataFrame) -> DataFrame:
    """Count departures plus arrivals per airport, including cancelled flights."""
    return count_by(explode_airports(flights), ["airport"], "popularity")


def carrier_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean arrival delay per carrier."""
    return mean_by(flights, ["carrier"], "arr_delay")


def weekday_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean arrival delay per reported weekday (not derived from the date)."""
    return mean_by(flights, ["weekday"], "arr_delay")


def route_delay(flights: DataFrame, min_count: int = 1) -> DataFrame:
    """Compute the mean arrival delay per directed route with at least `min_count` delay values."""
    return mean_by(flights, ROUTE_FIELDS, "arr_delay", min_count)


def compute_origin_carrier_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay per origin and carrier."""
    return mean_by(flights, ["origin", "carrier"], "dep_delay")


def compute_origin_dest_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay per origin and dest."""
    return mean_by(flights, ROUTE_FIELDS, "dep_delay")


def compute_route_carrier_delay(flights: DataFrame) -> DataFrame:
    """Compute the mean arrival delay per directed route and carrier."""
    return mean_by(flights, [*ROUTE_FIELDS, "carrier"], "arr_delay")


def top_carriers_by_origin(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each origin's `n` carriers with the lowest mean departure delay."""
    return top_n_per_group(
        compute_origin_carrier_delay(flights), ["origin"], "carrier", "mean_delay", n
    )


def top_destinations_by_origin(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each origin's `n` destinations with the lowest mean departure delay."""
    return top_n_per_group(
        compute_origin_dest_delay(flights), ["origin"], "dest", "mean_delay", n
    )


def top_carriers_by_route(flights: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each route's `n` carriers with the lowest mean arrival delay."""
    return top_n_per_group(
        compute_route_carrier_delay(flights), ROUTE_FIELDS, "carrier", "mean_delay", n
    )


def top_airports(popularity: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the `n` busiest airports in `airport_popularity`, breaking ties by descending code."""
    return top_n_overall(popularity, [desc("popularity"), desc("airport")], n)


def top_carriers(delays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the `n` most punctual carriers in `carrier_delay`, breaking ties by ascending code."""
    return top_n_overall(delays, [asc("mean_delay"), asc("carrier")], n)


def weekday_report(delays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the first `n` rows of `weekday_delay`, ordered by weekday rather than by delay."""
    return top_n_overall(delays, [asc("weekday")], n)
