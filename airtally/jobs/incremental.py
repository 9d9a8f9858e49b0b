"""Incrementally update stored tables without reprocessing earlier input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airtally.catalog import TRIPS
from airtally.operators.aggregates import with_mean
from airtally.operators.joins import broadcast_if_small
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import parse_flights
from airtally.plans.trips import dedupe_trips, compute_trip_changes
from airtally.schema import ROUTE_FIELDS
from airtally.sources.scratch import materialize
from airtally.sources.tables import TableStore, TableSpec, add_up

_ROUTE_CARRIER_KEYS = (*ROUTE_FIELDS, "carrier")

# Stores arrival delay totals at two grains: per route and carrier, and per merged file. Both go in
# a single write, so a file is marked as processed if and only if its flights were added.
DELAY_PARTIALS = TableSpec(
    "delay_partials",
    {"file_name": "string", "origin": "string", "dest": "string", "carrier": "string"},
    {"delay_sum": "double", "delay_count": "bigint"},
    merge=add_up,
)


def merge_delay_files(lines: DataFrame, store: TableStore) -> DataFrame:
    """Merge arrival delays from unprocessed files into the stored sums and counts.

    Files are tracked by name, so retries are idempotent. Returns every route and carrier with its
    previous count, added count, and updated sum and mean.
    """
    table = store.table(DELAY_PARTIALS)
    existing_df = table.read()
    processed_files = broadcast_if_small(existing_df.select("file_name").dropna())
    new_lines = lines.join(processed_files, "file_name", "left_anti")

    required_fields = (*_ROUTE_CARRIER_KEYS, "arr_delay")
    flights = drop_null_rows(
        parse_flights(new_lines, required_fields, keep=["file_name"]), required_fields
    )
    grouped = flights.groupingSets(
        [_ROUTE_CARRIER_KEYS, ["file_name"]], *DELAY_PARTIALS.keys
    )
    increments_df = grouped.agg(
        F.sum("arr_delay").alias("delay_sum"), count("*").alias("delay_count")
    )
    table.upsert(increments_df)

    old_counts_df = _select_totals(existing_df).select(
        *_ROUTE_CARRIER_KEYS, col("delay_count").alias("old_count")
    )
    joined_df = (
        _select_totals(table.read())
        .join(old_counts_df, list(_ROUTE_CARRIER_KEYS), "left")
        .fillna({"old_count": 0})
    )
    new_count = (col("delay_count") - col("old_count")).alias("new_count")
    return with_mean(joined_df).select(
        *_ROUTE_CARRIER_KEYS, "old_count", new_count, "delay_sum", "mean_delay"
    )


def _select_totals(partials_df: DataFrame) -> DataFrame:
    return partials_df.filter(col("file_name").isNull()).drop("file_name")


def upsert_trips(trips: DataFrame, store: TableStore) -> DataFrame:
    """Upsert trips into the trips table and return every table row with its change type."""
    existing_df = store.read(TRIPS)
    incoming_df = materialize(dedupe_trips(trips), "incoming-trips")
    store.table(TRIPS).upsert(incoming_df)
    return compute_trip_changes(existing_df, incoming_df)
