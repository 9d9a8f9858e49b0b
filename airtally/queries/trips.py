"""Trip planning queries: two-leg trips with legs two days apart, and multi-leg journeys."""

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs import batch, serving
from airtally.plans import itineraries, journeys
from airtally.plans.itineraries import Legs
from airtally.plans.trips import TRIP_YEAR, to_trips
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace

_TRIPS = sql.trips(sql.FLIGHTS)
_MORNINGS = sql.best_legs(_TRIPS, 0, 1200)
_AFTERNOONS = sql.best_legs(_TRIPS, 1200, 2400)


def plan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the morning and afternoon legs with the lowest arrival delay for each request."""
    data = Dataset(spark, data_dir)
    store = Workspace(spark).store
    batch.load_trips(to_trips(data.flights()), store)
    return serving.plan_trips(store, data.read("trip_requests"))


TRIP_PLANS_SQL = f"SELECT * FROM {sql.trip_plans(_TRIPS)}"


def best_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the least delayed morning and afternoon flights per route and date in 2008."""
    return itineraries.select_best_legs_by_half_day(
        to_trips(Dataset(spark, data_dir).flights())
    )


BEST_LEGS_SQL = f"""
SELECT origin, dest, flight_date, 'morning' AS day_half, dep_time, delay FROM {_MORNINGS}
UNION ALL
SELECT origin, dest, flight_date, 'afternoon', dep_time, delay FROM {_AFTERNOONS}
"""


def all_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the best two-leg itinerary per airport triple and 2008 date where both legs exist."""
    return itineraries.build_itineraries(
        Legs.of(to_trips(Dataset(spark, data_dir).flights()))
    )


ITINERARIES_SQL = f"""
SELECT a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date,
       a.dep_time AS first_time, a.delay AS first_delay,
       b.dep_time AS second_time, b.delay AS second_delay, a.delay::BIGINT + b.delay AS total_delay
FROM {_MORNINGS} a JOIN {_AFTERNOONS} b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
"""


def best_stopovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stopover that minimizes total delay for each request."""
    data = Dataset(spark, data_dir)
    return itineraries.find_best_stopovers(
        Legs.of(to_trips(data.flights())), data.read("trip_requests")
    )


BEST_STOPOVERS_SQL = f"""
SELECT request_id, first(i.y ORDER BY total_delay, i.y) AS stopover,
       min(total_delay) AS total_delay, count(*) AS candidates
FROM {sql.TRIP_REQUESTS} r JOIN ({ITINERARIES_SQL}) i USING (x, z, flight_date)
GROUP BY request_id
"""


def flexible_date_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best start date within three days of each request's date."""
    data = Dataset(spark, data_dir)
    legs = Legs.of(to_trips(data.flights()))
    return itineraries.find_best_start_dates(legs, data.read("trip_requests"))


BEST_START_DATES_SQL = f"""
SELECT request_id, i.flight_date AS start_date, first_time, second_time, total_delay
FROM {sql.TRIP_REQUESTS} r JOIN ({ITINERARIES_SQL}) i USING (x, y, z)
WHERE abs(i.flight_date - r.flight_date) <= 3
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_delay, i.flight_date) = 1
"""


def next_available_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first day with a morning flight on or after each request's date."""
    data = Dataset(spark, data_dir)
    legs = Legs.of(to_trips(data.flights(), TRIP_YEAR))
    return itineraries.find_next_available_legs(
        legs, data.read("trip_requests"), TRIP_YEAR
    )


NEXT_LEGS_SQL = f"""
SELECT request_id, a.flight_date AS leg_date, (a.flight_date - r.flight_date)::INT AS days_later,
       dep_time, delay
FROM {sql.TRIP_REQUESTS} r
LEFT JOIN {_MORNINGS} a ON a.origin = r.x AND a.dest = r.y AND a.flight_date >= r.flight_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY a.flight_date) = 1
"""


def multi_leg_trip_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum total delay over journeys of up to four legs for each request."""
    data = Dataset(spark, data_dir)
    return journeys.find_least_delay_journeys(
        to_trips(data.flights()), data.read("trip_requests")
    )


LEAST_DELAY_JOURNEYS_SQL = f"""
WITH RECURSIVE daily AS MATERIALIZED {sql.best_legs(_TRIPS, 0, 2400)},
reached(x, flight_date, z, legs, total_delay) AS (
    SELECT DISTINCT x, flight_date, x, 0, 0::BIGINT FROM {sql.TRIP_REQUESTS}
    UNION ALL
    SELECT r.x, r.flight_date, d.dest, r.legs + 1, min(r.total_delay + d.delay)
    FROM reached r JOIN daily d ON d.origin = r.z AND d.flight_date = r.flight_date + 2 * r.legs
    WHERE r.legs < 4 GROUP BY ALL)
SELECT request_id, total_delay, legs
FROM {sql.TRIP_REQUESTS} JOIN reached USING (x, z, flight_date) WHERE legs > 0
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_delay, legs) = 1
"""


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's earliest arrival within a week, taking at most one flight per day."""
    data = Dataset(spark, data_dir)
    return journeys.find_earliest_arrivals(data.flights(), data.read("trip_requests"))


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT origin, flight_date, list(DISTINCT dest) AS dests
    FROM {sql.drop_null_rows(sql.FLIGHTS, "origin, dest, arr_delay, flight_date")} GROUP BY ALL),
reached(x, flight_date, z, elapsed, legs) AS (
    SELECT DISTINCT x, flight_date, x, 0, 0 FROM {sql.TRIP_REQUESTS}
    UNION ALL
    SELECT x, flight_date, onward, elapsed + 1, min(legs + (onward <> z)::INT)
    FROM (SELECT r.*, unnest(list_append(d.dests, r.z)) AS onward
          FROM reached r
          LEFT JOIN daily d ON d.origin = r.z AND d.flight_date = r.flight_date + r.elapsed
          WHERE r.elapsed < 7)
    GROUP BY ALL)
SELECT request_id, flight_date + (elapsed - 1) AS arrival_date, legs
FROM {sql.TRIP_REQUESTS} JOIN reached USING (x, z, flight_date) WHERE x <> z
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY elapsed) = 1
"""
