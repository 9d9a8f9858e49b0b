"""Incrementally update the serving tables from a stream of cleaned lines.

Results are cumulative from the start of the stream. Late data is always included, so there is no
watermark; state is bounded by the size of the route network instead.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from airtally import catalog
from airtally.catalog import TRIPS, AggregateQuestion, RankingQuestion
from airtally.functions.numbers import two_decimals
from airtally.operators.rows import all_not_null, drop_null_rows
from airtally.plans.flights import filter_lines_by_year, parse_flights, with_date
from airtally.plans.punctuality import TOP_N
from airtally.plans.trips import (
    TRIP_FIELDS,
    TRIP_KEY,
    TRIP_YEAR,
    dedupe_trips,
    trip_delay,
)
from airtally.session import run_concurrently
from airtally.sources.tables import TableStore, TableSpec
from airtally.streaming.runner import (
    StreamOptions,
    cached,
    start_foreach_batch,
    await_queries,
)

log = logging.getLogger(__name__)

# Dead-letter table for invalid lines from the trip year. `fault` is either "date" or "time".
REJECTED_TRIPS = TableSpec("rejected_trips", {"line": "string"}, {"fault": "string"})

# Without this, a small cached batch would be written as one file per shuffle partition.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def run_questions(
    names: Iterable[str],
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    n: int = TOP_N,
    year: int = TRIP_YEAR,
) -> None:
    """Update the tables for the named questions (or "all") until the input is exhausted.

    The stream is read at most twice: once for the trips and once for all other questions together.
    """
    questions, include_trips = catalog.select_questions(names)
    queries = []
    try:
        if questions:
            queries.append(start_questions(questions, messages, store, options, n))
        if include_trips:
            queries.append(start_trips(messages, store, options, year))
        await_queries(queries, options)
    finally:
        for query in queries:
            query.stop()


def start_questions(
    questions: Sequence[AggregateQuestion],
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    n: int = TOP_N,
) -> StreamingQuery:
    """Start a single query that upserts the table rows affected by each micro-batch.

    A single question with one metric per key is a plain running aggregate. Otherwise, a table row
    depends on several running totals. Update mode emits only the changed totals, so all of them are
    also persisted in a table in the checkpoint. It holds full rankings rather than just the top
    `n`, so an entry that drops out can re-enter. Each set of questions has its own checkpoint.
    """
    spark = messages.sparkSession
    query_name = "+".join(question.name for question in questions)
    tables = {question.name: store.table(question.table) for question in questions}
    if options.truncate and options.is_fresh_start(spark, query_name):
        for table in tables.values():
            table.truncate()

    if len(questions) == 1 and not isinstance(questions[0], RankingQuestion):
        results = questions[0].table_rows(
            catalog.parse_required_fields(messages, questions), n
        )
        return start_foreach_batch(
            query_name,
            results,
            "update",
            lambda df, _: tables[query_name].upsert(df),
            options,
        )

    summary = catalog.summarize_lines(messages, questions)
    totals_table = options.own_store(spark, query_name).table(
        _build_totals_spec(summary, questions)
    )

    def upsert_affected_rows(all_totals: DataFrame, batch_id: int) -> None:
        def upsert(question: AggregateQuestion) -> None:
            tables[question.name].upsert(
                _get_affected_rows(question, all_totals, batch_id, n)
            )

        run_concurrently(spark, upsert, questions)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        totals_table.upsert(updates.withColumn("batch_id", lit(batch_id)))
        handler = (
            cached(upsert_affected_rows) if len(questions) > 1 else upsert_affected_rows
        )
        handler(totals_table.read(), batch_id)

    return start_foreach_batch(query_name, summary, "update", process_batch, options)


def _build_totals_spec(
    summary: DataFrame, questions: Sequence[AggregateQuestion]
) -> TableSpec:
    """Build the summary's table spec, adding the ID of the batch that last updated each row."""
    columns = dict(summary.dtypes)
    keys = {name: columns.pop(name) for name in catalog.summary_keys(questions)}
    return TableSpec("running_totals", keys, {**columns, "batch_id": "bigint"})


def _get_affected_rows(
    question: AggregateQuestion, totals: DataFrame, batch_id: int, n: int
) -> DataFrame:
    """Return the question's table rows that depend on totals updated by the given batch."""
    keys = question.key_columns
    if isinstance(question, RankingQuestion):
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(keys))
        changed_groups = totals.withColumn("batch_id", latest_batch_id).filter(
            col("batch_id") == batch_id
        )
        return question.table_rows(changed_groups, n, two_decimals)
    changed_rows = question.table_rows(totals.filter(col("batch_id") == batch_id), n)
    return question.table_rows(totals, n).join(changed_rows, keys, "left_semi")


def start_trips(
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    year: int = TRIP_YEAR,
) -> StreamingQuery:
    """Start loading the year's flights, with their departure delays, into the trips table.

    A fresh start always truncates the table, which may hold arrival delays from a batch load. The
    query is stateless: the table keeps the minimum delay per key, so writes are idempotent.
    """
    trips_table = store.table(TRIPS)
    rejected_table = store.table(REJECTED_TRIPS)
    if options.is_fresh_start(messages.sparkSession, TRIPS.name):
        trips_table.truncate()
        rejected_table.truncate()

    @cached
    def write_trips(deduplicated: DataFrame, batch_id: int) -> None:
        is_valid = all_not_null(TRIPS.layout)
        valid_count, rejected_count = deduplicated.agg(
            count_if(is_valid), count("fault")
        ).first()
        if valid_count:
            trips_table.upsert(deduplicated.filter(is_valid))
        if rejected_count:
            rejected_table.upsert(drop_null_rows(deduplicated, ["fault"]))
            log.warning(
                "Batch %d: %d lines went to %s",
                batch_id,
                rejected_count,
                rejected_table.spec.name,
            )

    def process_batch(candidates: DataFrame, batch_id: int) -> None:
        write_trips(dedupe_trips(candidates, apart_by=["line", "fault"]), batch_id)

    candidates = _parse_trip_candidates(messages, year)
    return start_foreach_batch(
        TRIPS.name,
        candidates,
        "append",
        process_batch,
        options,
        _CACHE_COALESCE_SETTINGS,
    )


def _parse_trip_candidates(messages: DataFrame, year: int) -> DataFrame:
    """Parse the year's lines into possibly incomplete trips, keeping `line` if `fault` is set."""
    lines = filter_lines_by_year(messages, year)
    flights = with_date(
        parse_flights(lines, [*TRIP_FIELDS, "dep_delay"], keep=["line"])
    )
    reject_reason = when(col("flight_date").isNull(), "date").when(
        col("dep_time").isNull(), "time"
    )
    return flights.select(
        *TRIP_KEY,
        trip_delay("departure").alias("delay"),
        when(reject_reason.isNotNull(), col("line")).alias("line"),
        reject_reason.alias("fault"),
    )
