"""Graph queries on the flight network."""

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import network
from airtally.queries import sql
from airtally.queries.dataset import Dataset


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, which measures centrality rather than raw traffic."""
    return network.compute_airport_pagerank(Dataset(spark, data_dir).flights())


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of connected airports."""
    return network.compute_fewest_legs(Dataset(spark, data_dir).flights())


FEWEST_LEGS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT origin, dest FROM {sql.FLIGHTS} WHERE origin <> dest),
reached(origin, dest, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.origin, l.dest, r.legs + 1
    FROM reached r JOIN links l ON l.origin = r.dest AND l.dest <> r.origin
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.dest = l.dest)
SELECT * FROM reached
"""


def least_delay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the path with the lowest expected delay between each pair of connected airports."""
    return network.find_least_delay_paths(Dataset(spark, data_dir).flights())


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network in each month."""
    return network.find_carrier_components(Dataset(spark, data_dir).flights())


CARRIER_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT carrier, date_trunc('month', flight_date)::DATE AS month_start,
           unnest([origin, dest]) AS airport, unnest([dest, origin]) AS neighbour
    FROM {sql.drop_null_rows(sql.FLIGHTS, "carrier, origin, dest, flight_date")}),
joined(carrier, month_start, airport, label) AS (
    SELECT carrier, month_start, airport, airport FROM links
    GROUP BY ALL HAVING airport <= min(neighbour)
    UNION
    SELECT carrier, month_start, neighbour, label
    FROM joined JOIN links USING (carrier, month_start, airport) WHERE label < neighbour)
SELECT *, count(*) OVER (PARTITION BY carrier, month_start, component) AS component_size
FROM (SELECT carrier, month_start, airport, min(label) AS component FROM joined GROUP BY ALL)
"""
