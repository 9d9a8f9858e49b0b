"""Route reports computed from the typed flights table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import punctuality, routes
from airtally.queries import sql
from airtally.queries.dataset import Dataset

_ROUTE_MEANS = sql.mean_delay_by(sql.FLIGHTS, "origin, dest", "arr_delay")


def route_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per route, without the top-ten limit."""
    return punctuality.compute_origin_dest_delay(Dataset(spark, data_dir).flights())


DEPARTURE_DELAY_SQL = (
    f"SELECT * FROM {sql.mean_delay_by(sql.FLIGHTS, 'origin, dest', 'dep_delay')}"
)


def route_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per route and carrier, without the top-ten limit."""
    return punctuality.compute_route_carrier_delay(Dataset(spark, data_dir).flights())


CARRIER_DELAY_SQL = f"SELECT * FROM {sql.mean_delay_by(sql.FLIGHTS, 'origin, dest, carrier', 'arr_delay')}"


def route_delay_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay for routes that meet the minimum sample size."""
    return punctuality.route_delay(
        Dataset(spark, data_dir).flights(), routes.MIN_FLIGHTS
    )


FREQUENT_ROUTE_DELAY_SQL = f"SELECT * FROM {_ROUTE_MEANS} WHERE delay_count >= 100"


def rolling_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's trailing 30-day mean arrival delay for every day it was flown."""
    return routes.compute_rolling_delay(Dataset(spark, data_dir).flights())


ROLLING_DELAY_SQL = f"""
SELECT DISTINCT origin, dest, flight_date,
       count(*) OVER month AS delay_count, avg(arr_delay) OVER month AS mean_delay
FROM {sql.drop_null_rows(sql.FLIGHTS, "origin, dest, arr_delay, flight_date")}
WINDOW month AS (PARTITION BY origin, dest ORDER BY flight_date - DATE '1970-01-01'
                 RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def route_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose arrival delay exceeds their route's upper fence (Q3 + 3 * IQR)."""
    return routes.find_delay_outliers(Dataset(spark, data_dir).flights())


DELAY_OUTLIERS_SQL = f"""
WITH arrivals AS {sql.drop_null_rows(sql.FLIGHTS, "origin, dest, arr_delay")},
quartiles AS (
    SELECT origin, dest,
           quantile_disc(arr_delay, 0.25) AS low, quantile_disc(arr_delay, 0.75) AS high
    FROM arrivals GROUP BY ALL HAVING count(*) >= 100)
SELECT origin, dest, carrier, flight_year, flight_month, flight_day, dep_time, arr_delay,
       high + 3 * (high - low) AS upper_fence
FROM arrivals JOIN quartiles USING (origin, dest) WHERE arr_delay > upper_fence
"""


def unserved_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and one-stop connections for requested routes with no direct flight."""
    dataset = Dataset(spark, data_dir)
    return routes.find_unserved_demand(
        dataset.flights(), dataset.read("route_requests")
    )


UNSERVED_DEMAND_SQL = f"""
WITH served AS {_ROUTE_MEANS},
detours AS (
    SELECT a.origin, b.dest, count(*) AS ways
    FROM served a JOIN served b ON b.origin = a.dest GROUP BY ALL)
SELECT origin, dest, count(*) AS requests, coalesce(min(ways), 0) AS stopovers
FROM {sql.drop_null_rows(sql.ROUTE_REQUESTS, "origin, dest")}
ANTI JOIN served USING (origin, dest) LEFT JOIN detours USING (origin, dest)
GROUP BY origin, dest
"""
