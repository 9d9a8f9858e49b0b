"""Streaming delay metrics beyond the catalog questions. Late messages are always included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.aggregates import merge_partials, partial_sums, with_mean
from airtally.operators.joins import broadcast_if_small
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import parse_flights, with_date
from airtally.plans.routes import compute_alert_thresholds
from airtally.plans.sketches import estimate_arrival_quantiles
from airtally.schema import DATE_FIELDS, ROUTE_FIELDS, ROUTE_KEY_SCHEMA
from airtally.sources.tables import TableStore, TableSpec
from airtally.streaming.runner import (
    StreamOptions,
    cached,
    start_appends,
    start_foreach_batch,
    start_upserts,
)

_CARRIER_KEY_SCHEMA = {"carrier": "string"}
_PARTIALS_SCHEMA = {"delay_sum": "double", "delay_count": "bigint"}

ROUTE_HISTORY = TableSpec("route_delay_history", ROUTE_KEY_SCHEMA, _PARTIALS_SCHEMA)
BACKFILLED_ROUTES = TableSpec(
    "backfilled_route_delay",
    ROUTE_KEY_SCHEMA,
    {"delay_count": "bigint", "arrival_delay": "double"},
)
DEDUPLICATED_CARRIERS = TableSpec(
    "deduplicated_carrier_delay",
    _CARRIER_KEY_SCHEMA,
    {**_PARTIALS_SCHEMA, "arrival_delay": "double", "batch_id": "bigint"},
)
DAILY_AIRPORTS = TableSpec(
    "daily_airport_delay",
    {"origin": "string", "flight_date": "date"},
    {"departures": "bigint", "mean_delay": "double", "max_delay": "double"},
)
CARRIER_QUANTILES = TableSpec(
    "carrier_quantiles",
    _CARRIER_KEY_SCHEMA,
    {"delay_count": "bigint", "p50": "double", "p90": "double"},
)
ALERT_THRESHOLDS = TableSpec(
    "alert_thresholds", ROUTE_KEY_SCHEMA, {"threshold": "double"}
)

ALERTS_TABLE = "delay_alerts"
ALERT_SCHEMA = {
    "partition_id": "bigint",
    "message_offset": "bigint",
    **ROUTE_KEY_SCHEMA,
    "arr_delay": "double",
    "threshold": "double",
}

# For unbounded state: store it on disk in RocksDB and checkpoint only each batch's changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_backfilled_routes(
    history_lines: DataFrame,
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain each route's mean arrival delay across historical files and the stream.

    History is aggregated once, on a fresh start. Its partial sums are stored outside the streaming
    state and merged in on each write, so restarts and replayed batches do not double-count them.
    """
    history = store.table(ROUTE_HISTORY)
    routes = store.table(BACKFILLED_ROUTES)

    def aggregate_delays(lines: DataFrame) -> DataFrame:
        return partial_sums(
            parse_flights(lines, [*ROUTE_FIELDS, "arr_delay"]),
            ROUTE_FIELDS,
            "arr_delay",
        )

    if options.is_fresh_start(store.spark, routes.spec.name):
        history.reload(aggregate_delays(history_lines))
        routes.reload(
            with_mean(history.read()).withColumnRenamed("mean_delay", "arrival_delay")
        )

    @cached
    def upsert_with_history(updates: DataFrame, _batch_id: int) -> None:
        history_partials = history.read().join(updates, list(ROUTE_FIELDS), "left_semi")
        merged = merge_partials(updates, history_partials, ROUTE_FIELDS)
        routes.upsert(merged.withColumnRenamed("mean_delay", "arrival_delay"))

    return start_foreach_batch(
        routes.spec.name,
        aggregate_delays(messages),
        "update",
        upsert_with_history,
        options,
    )


def start_deduplicated_carriers(
    messages: DataFrame, store: TableStore, options: StreamOptions
) -> StreamingQuery:
    """Maintain each carrier's mean arrival delay over the stream, deduplicated by line.

    Duplicates can arrive arbitrarily late, so every valid line is kept in state indefinitely.
    """
    table = store.table(DEDUPLICATED_CARRIERS)
    if options.is_fresh_start(store.spark, table.spec.name):
        table.truncate()

    # `dropDuplicates` would send all duplicates of a line to one task, whereas an aggregation
    # combines them before the shuffle. `current_timestamp` is constant within a micro-batch, even
    # on replay, so a line is new if and only if its first and last seen timestamps are equal.
    fields = ("carrier", "arr_delay")
    valid_flights = drop_null_rows(
        parse_flights(messages, fields, keep=["line"]), fields
    )
    grouped = valid_flights.withColumn("seen", current_timestamp()).groupBy(
        "line", *fields
    )
    lines = grouped.agg((F.min("seen") == F.max("seen")).alias("is_new"))

    def update_totals(new_lines: DataFrame, batch_id: int) -> None:
        new_partials = partial_sums(new_lines, ["carrier"], "arr_delay").alias("added")
        joined = new_partials.join(table.read().alias("stored"), "carrier", "left")
        pending_updates = joined.filter(~col("batch_id").eqNullSafe(batch_id))
        totals = pending_updates.select(
            "carrier",
            *(
                (col(f"added.{c}") + zeroifnull(f"stored.{c}")).alias(c)
                for c in _PARTIALS_SCHEMA
            ),
            lit(batch_id).alias("batch_id"),
        )
        table.upsert(with_mean(totals).withColumnRenamed("mean_delay", "arrival_delay"))

    return start_foreach_batch(
        table.spec.name,
        lines.filter("is_new"),
        "update",
        update_totals,
        options,
        _ROCKSDB_STATE_SETTINGS,
    )


def start_daily_airports(
    messages: DataFrame, store: TableStore, options: StreamOptions
) -> StreamingQuery:
    """Maintain departure counts and delays per origin and flight date, including late data."""
    group_keys = list(DAILY_AIRPORTS.keys)
    flights = with_date(parse_flights(messages, [*DATE_FIELDS, "origin", "dep_delay"]))
    grouped = drop_null_rows(flights, group_keys).groupBy(group_keys)
    daily_metrics = grouped.agg(
        count("*").alias("departures"),
        avg("dep_delay").alias("mean_delay"),
        F.max("dep_delay").alias("max_delay"),
    )
    return start_upserts(daily_metrics, store.table(DAILY_AIRPORTS), options)


def start_carrier_quantiles(
    messages: DataFrame, store: TableStore, options: StreamOptions
) -> StreamingQuery:
    """Maintain approximate p50 and p90 arrival delays, using one sketch per carrier."""
    flights = parse_flights(messages, ["carrier", "arr_delay"])
    quantiles = estimate_arrival_quantiles(flights, ["carrier"], (50, 90))
    return start_upserts(quantiles, store.table(CARRIER_QUANTILES), options)


def start_alerts(
    history: DataFrame,
    messages: DataFrame,
    store: TableStore,
    output: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append an alert for each flight whose arrival delay exceeds its route's threshold.

    Thresholds are computed from the `history` flights on a fresh start and then stay fixed.
    Each alert is written to `<output>/delay_alerts` exactly once.
    """
    thresholds = store.table(ALERT_THRESHOLDS)
    if options.is_fresh_start(store.spark, ALERTS_TABLE):
        thresholds.reload(compute_alert_thresholds(history))
    offset_columns = ["partition_id", "message_offset"]
    flights = parse_flights(messages, [*ROUTE_FIELDS, "arr_delay"], keep=offset_columns)
    with_thresholds = flights.join(
        broadcast_if_small(thresholds.read()), list(ROUTE_FIELDS)
    )
    alerts = with_thresholds.filter("arr_delay > threshold").select(*ALERT_SCHEMA)
    return start_appends(ALERTS_TABLE, alerts, output, options)
