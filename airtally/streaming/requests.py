"""Answer a stream of trip requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.catalog import TRIPS
from airtally.plans.itineraries import Legs, summarize_trip_plans, plan_trips
from airtally.session import run_concurrently
from airtally.sources.tables import TableStore, TableSpec
from airtally.streaming.runner import StreamOptions, start_appends

ANSWERS_TABLE = "trip_answers"
ANSWER_SCHEMA = {
    "request_id": "bigint",
    "legs_found": "string",
    "total_delay": "bigint",
}

FIRST_LEGS = TableSpec(
    "first_legs",
    {"x": "string", "y": "string", "flight_date": "date"},
    {"first_time": "int", "first_delay": "int"},
)
SECOND_LEGS = TableSpec(
    "second_legs",
    {"y": "string", "z": "string", "flight_date": "date"},
    {"second_date": "date", "second_time": "int", "second_delay": "int"},
)


def start_trip_answers(
    requests: DataFrame, store: TableStore, output: str, options: StreamOptions
) -> StreamingQuery:
    """Append one answer per request, exactly once, to `<output>/trip_answers`.

    The best legs are materialized from the trips table on every start, so each micro-batch joins
    two lookup tables keyed by route and date instead of re-aggregating all trips.
    """
    legs = Legs.of(store.read(TRIPS))
    table_loads = [(FIRST_LEGS, legs.first), (SECOND_LEGS, legs.second)]
    run_concurrently(
        store.spark, lambda load: store.table(load[0]).reload(load[1]), table_loads
    )
    plans = plan_trips(Legs(store.read(FIRST_LEGS), store.read(SECOND_LEGS)), requests)
    return start_appends(ANSWERS_TABLE, summarize_trip_plans(plans), output, options)
