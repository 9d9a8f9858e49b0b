"""Airport reports built from the typed flights table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import airports, punctuality
from airtally.queries import sql
from airtally.queries.dataset import Dataset


def origin_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per origin and carrier, without a top-ten limit."""
    return punctuality.compute_origin_carrier_delay(Dataset(spark, data_dir).flights())


ORIGIN_CARRIER_DELAY_SQL = (
    f"SELECT * FROM {sql.mean_delay_by(sql.FLIGHTS, 'origin, carrier', 'dep_delay')}"
)


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's traffic, destination count, mean delays and main carrier."""
    return airports.build_scorecard(Dataset(spark, data_dir).flights())


SCORECARD_SQL = f"""
WITH outbound AS (
    SELECT origin AS airport, count(*) AS n, count(DISTINCT dest) AS reach, avg(dep_delay) AS delay
    FROM {sql.drop_null_rows(sql.FLIGHTS, "origin")} GROUP BY origin),
inbound AS (
    SELECT dest AS airport, count(*) AS n, avg(arr_delay) AS delay
    FROM {sql.drop_null_rows(sql.FLIGHTS, "dest")} GROUP BY dest),
leaders AS (
    SELECT origin AS airport, carrier, count(*) AS n
    FROM {sql.drop_null_rows(sql.FLIGHTS, "origin, carrier")} GROUP BY origin, carrier
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY n DESC, carrier) = 1)
SELECT airport, coalesce(o.n, 0) AS departures, coalesce(i.n, 0) AS arrivals,
       coalesce(o.reach, 0) AS destinations, o.delay AS mean_dep_delay, i.delay AS mean_arr_delay,
       l.carrier AS main_carrier, l.n / o.n AS main_share
FROM outbound o FULL JOIN inbound i USING (airport) LEFT JOIN leaders l USING (airport)
"""


def best_departure_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by mean departure delay for each airport and weekday."""
    return airports.rank_departure_hours(Dataset(spark, data_dir).flights())


_BY_HOUR = f"""(
    SELECT *, least(dep_time // 100, 23) AS dep_hour FROM {sql.FLIGHTS}
    WHERE weekday BETWEEN 1 AND 7 AND dep_time BETWEEN 0 AND 2400)"""

RANKED_HOURS_SQL = f"""
SELECT *,
       row_number() OVER (PARTITION BY origin, weekday ORDER BY mean_delay, dep_hour)::INT AS rank
FROM {sql.mean_delay_by(_BY_HOUR, "origin, weekday, dep_hour", "dep_delay")}
"""


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's exact p50, p90 and p99 departure delays."""
    return airports.compute_delay_percentiles(Dataset(spark, data_dir).flights())


DELAY_PERCENTILES_SQL = f"""
SELECT origin, len(delays) AS delay_count, delays[(len(delays) * 50 + 99) // 100] AS p50,
       delays[(len(delays) * 90 + 99) // 100] AS p90, delays[(len(delays) * 99 + 99) // 100] AS p99
FROM (SELECT origin, list_sort(list(dep_delay)) AS delays
      FROM {sql.drop_null_rows(sql.FLIGHTS, "origin, dep_delay")} GROUP BY origin)
"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with a high mean departure delay at each airport."""
    return airports.find_disruption_periods(Dataset(spark, data_dir).flights())


DISRUPTION_SPELLS_SQL = f"""
WITH bad_days AS (
    SELECT *, lag(flight_date) OVER (PARTITION BY origin ORDER BY flight_date) AS bad_before
    FROM {sql.mean_delay_by(sql.FLIGHTS, "origin, flight_date", "dep_delay")} WHERE mean_delay >= 15),
spell_days AS (
    SELECT *, max(flight_date) FILTER (bad_before + 1 IS DISTINCT FROM flight_date)
              OVER (PARTITION BY origin ORDER BY flight_date) AS start_date
    FROM bad_days)
SELECT origin, start_date, max(flight_date) AS end_date, count(*)::INT AS day_count,
       sum(delay_count)::BIGINT AS delay_count,
       sum(mean_delay * delay_count) / sum(delay_count) AS mean_delay
FROM spell_days GROUP BY origin, start_date
"""


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean departure delay by airport and number of other departures within 30 minutes."""
    return airports.compute_delay_by_congestion(Dataset(spark, data_dir).flights())


CONGESTION_SQL = f"""
WITH timed AS (
    SELECT origin, dep_delay,
           (flight_date - DATE '1970-01-01') * 1440
               + dep_time // 100 * 60 + dep_time % 100 AS moment
    FROM {sql.drop_null_rows(sql.FLIGHTS, "origin, flight_date")}
    WHERE dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60)
SELECT origin, nearby_departures, count(*) AS flight_count, avg(dep_delay) AS mean_delay
FROM (SELECT *, count(*) OVER (PARTITION BY origin ORDER BY moment
                               RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING) - 1 AS nearby_departures
      FROM timed)
GROUP BY ALL
"""
