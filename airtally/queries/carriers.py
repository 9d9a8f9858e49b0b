"""Carrier reports computed from the typed flights table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import carriers
from airtally.queries import sql
from airtally.queries.dataset import Dataset

_BY_MONTH = f"(SELECT *, date_trunc('month', flight_date)::DATE AS month_start FROM {sql.FLIGHTS})"


def yearly_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's top ten carriers between 2007 and 2008."""
    return carriers.compare_yearly_rankings(
        Dataset(spark, data_dir).flights(), 2007, 2008
    )


RANKING_CHANGES_SQL = f"""
WITH ranks AS (
    SELECT origin, carrier, flight_year,
           row_number() OVER (PARTITION BY origin, flight_year ORDER BY mean_delay, carrier) AS rank
    FROM {sql.mean_delay_by(sql.FLIGHTS, "origin, flight_year, carrier", "dep_delay")})
SELECT origin, carrier, a.rank::INT AS old_rank, b.rank::INT AS new_rank,
       CASE WHEN a.rank <= 10 AND b.rank <= 10 THEN 'stayed'
            WHEN b.rank <= 10 THEN 'entered' ELSE 'left' END AS movement
FROM (SELECT * FROM ranks WHERE flight_year = 2007) a
FULL JOIN (SELECT * FROM ranks WHERE flight_year = 2008) b USING (origin, carrier)
WHERE a.rank <= 10 OR b.rank <= 10
"""


def carrier_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flight counts and mean delays by carrier, year and month, with a grand total."""
    return carriers.compute_delay_rollup(Dataset(spark, data_dir).flights())


DELAY_ROLLUP_SQL = f"""
SELECT CASE grouping(carrier, flight_year, flight_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'carrier' ELSE 'all' END AS grain,
       carrier, flight_year, flight_month, count(*) AS flight_count,
       avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay
FROM {sql.drop_null_rows(sql.FLIGHTS, "carrier, flight_date")}
GROUP BY ROLLUP (carrier, flight_year, flight_month) HAVING count(*) > 0
"""


def carrier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by monthly mean arrival delay, with prior-month and year-to-date means."""
    return carriers.compute_monthly_trend(Dataset(spark, data_dir).flights())


MONTHLY_TREND_SQL = f"""
WITH months AS {sql.mean_delay_by(_BY_MONTH, "carrier, month_start", "arr_delay")}
SELECT carrier, month_start, mean_delay,
       row_number() OVER (PARTITION BY month_start ORDER BY mean_delay, carrier)::INT AS rank,
       (SELECT p.mean_delay FROM months p
        WHERE p.carrier = m.carrier AND p.month_start + INTERVAL 1 MONTH = m.month_start
       ) AS previous_mean,
       (SELECT sum(p.mean_delay * p.delay_count) / sum(p.delay_count) FROM months p
        WHERE p.carrier = m.carrier AND year(p.month_start) = year(m.month_start)
          AND p.month_start <= m.month_start) AS year_to_date_mean
FROM months m
"""


def carrier_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of carriers on the routes both operated in the same month."""
    return carriers.compare_carrier_pairs(Dataset(spark, data_dir).flights())


HEAD_TO_HEAD_SQL = f"""
WITH scores AS {sql.mean_delay_by(_BY_MONTH, "origin, dest, month_start, carrier", "arr_delay")}
SELECT a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS markets,
       count(*) FILTER (a.mean_delay < b.mean_delay) AS wins_a,
       count(*) FILTER (b.mean_delay < a.mean_delay) AS wins_b,
       avg(a.mean_delay) AS mean_a, avg(b.mean_delay) AS mean_b
FROM scores a JOIN scores b USING (origin, dest, month_start)
WHERE a.carrier < b.carrier GROUP BY ALL
"""


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay for each carrier."""
    return carriers.fit_delay_carryover(Dataset(spark, data_dir).flights())


DELAY_CARRYOVER_SQL = f"""
SELECT carrier, count(*) AS flight_count,
       CASE WHEN count(DISTINCT dep_delay) > 1
            THEN covar_pop(arr_delay, dep_delay) / var_pop(dep_delay) END AS slope,
       avg(arr_delay) - slope * avg(dep_delay) AS intercept,
       CASE WHEN count(DISTINCT arr_delay) > 1
            THEN slope * slope * var_pop(dep_delay) / var_pop(arr_delay) END AS r_squared
FROM {sql.drop_null_rows(sql.FLIGHTS, "carrier, dep_delay, arr_delay")} GROUP BY carrier
"""


def carrier_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's cancelled and diverted flights, which mean delay does not reflect."""
    return carriers.compute_completion_stats(Dataset(spark, data_dir).flights())


COMPLETION_SQL = f"""
SELECT carrier, count(*) AS flight_count,
       count(*) - count(coalesce(dep_delay, arr_delay)) AS cancelled,
       count(dep_delay) FILTER (arr_delay IS NULL) AS diverted,
       avg(coalesce(arr_delay < 15, false)::INT) AS on_time_share
FROM {sql.drop_null_rows(sql.FLIGHTS, "carrier")} GROUP BY carrier
"""
