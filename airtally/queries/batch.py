"""Batch jobs that answer the standard questions from cleaned lines, and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from airtally import catalog
from airtally.jobs import batch, incremental, serving
from airtally.queries import sql
from airtally.queries.dataset import Dataset, Workspace
from airtally.sources.results import read_result


def _run_batch_job(spark: SparkSession, data_dir: str, name: str) -> Workspace:
    workspace = Workspace(spark)
    source = Dataset(spark, data_dir).path("flight_lines")
    batch.raise_failures(
        batch.run_questions([name], source, workspace.output, workspace.store)
    )
    return workspace


def _compute_answer(
    spark: SparkSession, data_dir: str, question: catalog.AggregateQuestion
) -> DataFrame:
    return serving.read_answer(
        _run_batch_job(spark, data_dir, question.name).store, question
    )


def batch_top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airports with the most departures plus arrivals."""
    return serving.build_report(
        _run_batch_job(spark, data_dir, "top_airports").store, "top_airports"
    )


TOP_AIRPORTS_SQL = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, airport DESC)::INT AS rank, airport, popularity
FROM {sql.airport_popularity(sql.filter_lines_with_dest_field(sql.LINES))} QUALIFY rank <= 10
"""


def batch_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten carriers with the lowest mean arrival delay."""
    return serving.build_report(
        _run_batch_job(spark, data_dir, "top_carriers").store, "top_carriers"
    )


TOP_CARRIERS_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_delay, carrier)::INT AS rank, carrier, mean_delay
FROM {sql.mean_delay_by(sql.LINES, "carrier", "arr_delay")} QUALIFY rank <= 10
"""


def batch_weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per reported weekday."""
    return _compute_answer(spark, data_dir, catalog.WEEKDAY_DELAY)


WEEKDAY_DELAY_SQL = f"""
SELECT weekday, mean_delay FROM {sql.mean_delay_by(sql.LINES, "weekday", "arr_delay")}
"""


def batch_top_carriers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten carriers with the lowest mean departure delay."""
    return _compute_answer(spark, data_dir, catalog.CARRIERS_BY_ORIGIN)


CARRIERS_BY_ORIGIN_SQL = f"""
SELECT * FROM {sql.top_ten(sql.LINES, "origin", "carrier", "dep_delay")}
"""


def batch_top_destinations_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's ten destinations with the lowest mean departure delay."""
    return _compute_answer(spark, data_dir, catalog.DESTINATIONS_BY_ORIGIN)


DESTINATIONS_BY_ORIGIN_SQL = f"""
SELECT * FROM {sql.top_ten(sql.LINES, "origin", "dest", "dep_delay")}
"""


def batch_top_carriers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's ten carriers with the lowest mean arrival delay."""
    return _compute_answer(spark, data_dir, catalog.CARRIERS_BY_ROUTE)


CARRIERS_BY_ROUTE_SQL = f"""
SELECT * FROM {sql.top_ten(sql.LINES, "origin, dest", "carrier", "arr_delay")}
"""


def batch_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per directed route."""
    return _compute_answer(spark, data_dir, catalog.ROUTE_DELAY)


ROUTE_DELAY_SQL = f"""
SELECT origin, dest, mean_delay FROM {sql.mean_delay_by(sql.LINES, "origin, dest", "arr_delay")}
"""


def route_delay_result_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route delays from the job's key-value text output, as read by downstream tools."""
    workspace = _run_batch_job(spark, data_dir, catalog.ROUTE_DELAY.name)
    entries = read_result(
        spark, f"{workspace.output}/{catalog.ROUTE_DELAY.name}/lines", numeric=True
    )
    return entries.toDF("route", "mean_delay")


ROUTE_DELAY_ENTRIES_SQL = f"""
SELECT origin || '_' || dest AS route, mean_delay FROM ({ROUTE_DELAY_SQL})
"""


def batch_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2008 flights with their arrival delays and return the resulting trips table."""
    store = Workspace(spark).store
    batch.load_trips(batch.parse_arrival_trips(Dataset(spark, data_dir).lines()), store)
    return store.read(catalog.TRIPS)


TRIPS_TABLE_SQL = f"SELECT * FROM {sql.trips_table(sql.LINES)}"


def batch_departure_slot_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the rounded arrival delays per route, date and departure time in 2008."""
    trips = batch.parse_arrival_trips(Dataset(spark, data_dir).lines())
    return batch.export_departure_slots(trips, Workspace(spark).output).drop("delay")


DEPARTURE_SLOT_DELAY_SQL = f"""
SELECT origin, dest, flight_date, dep_time, avg(delay) AS mean_delay
FROM {sql.trips(sql.LINES)} GROUP BY ALL
"""


def batch_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all questions once and return control totals for the eight serving tables."""
    return serving.compute_control_totals(_run_batch_job(spark, data_dir, "all").store)


TABLE_TOTALS_SQL = sql.table_totals(sql.LINES, "mean_delay", sql.ARRIVAL_MINUTES)


def merge_delay_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the 2008 files into the history and return delay totals per route and carrier."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    incremental.merge_delay_files(dataset.history_lines(), store)
    return incremental.merge_delay_files(dataset.published_lines(), store)


MERGED_PARTIALS_SQL = f"""
SELECT origin, dest, carrier,
       count(*) FILTER (NOT {sql.IS_PUBLISHED}) AS old_count,
       count(*) FILTER ({sql.IS_PUBLISHED}) AS new_count,
       sum(arr_delay) AS delay_sum, avg(arr_delay) AS mean_delay
FROM {sql.drop_null_rows(sql.LINES, "origin, dest, carrier, arr_delay")} GROUP BY ALL
"""


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's flights into trips loaded from files and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    store = Workspace(spark).store
    batch.load_trips(batch.parse_arrival_trips(dataset.lines()), store)
    return incremental.upsert_trips(
        batch.parse_arrival_trips(dataset.read("flight_messages")), store
    )


TRIP_CHANGES_SQL = f"""
SELECT origin, dest, flight_date, dep_time, stored.delay AS old_delay,
       least(stored.delay, incoming.delay) AS delay,
       CASE WHEN stored.delay IS NULL THEN 'inserted'
            WHEN incoming.delay < stored.delay THEN 'lowered' ELSE 'kept' END AS outcome
FROM {sql.trips_table(sql.LINES)} stored
FULL JOIN {sql.trips_table(sql.MESSAGES)} incoming USING (origin, dest, flight_date, dep_time)
"""
