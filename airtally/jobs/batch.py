"""Answer the built-in questions from cleaned lines and refresh the serving tables."""

import logging
import operator
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from airtally import catalog
from airtally.catalog import TRIPS, AggregateQuestion
from airtally.plans.flights import filter_lines_by_year, parse_flights
from airtally.plans.punctuality import TOP_N
from airtally.plans.trips import (
    TRIP_FIELDS,
    TRIP_KEY,
    TRIP_YEAR,
    dedupe_trips,
    aggregate_departure_slots,
    to_trips,
)
from airtally.session import run_concurrently
from airtally.sources.lines import read_lines
from airtally.sources.results import write_result
from airtally.sources.scratch import materialize
from airtally.sources.tables import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuestionOutcome:
    """Success or failure of one question, with the seconds elapsed since the run started."""

    question: str
    seconds: float
    error: Exception | None = None


def run_questions(
    names: Iterable[str],
    source: str,
    output: str,
    store: TableStore,
    n: int = TOP_N,
    year: int = TRIP_YEAR,
    pattern: str | None = None,
) -> list[QuestionOutcome]:
    """Answer the named questions, or "all", from the cleaned lines at `source`.

    Each question refreshes its serving table and overwrites `<output>/<name>/lines`. The input is
    scanned at most twice: once for trips and once for all aggregate questions. A failed question
    is reported and does not stop the others.
    """
    questions, include_trips = catalog.select_questions(names)
    spark = store.spark
    lines = read_lines(spark, source, pattern)
    start_time = time.monotonic()

    def run_step(name: str, step: Callable[..., None], *args) -> QuestionOutcome:
        try:
            step(*args)
        except Exception as error:
            return _record_outcome(name, start_time, error)
        return _record_outcome(name, start_time)

    def run_aggregates() -> list[QuestionOutcome]:
        try:
            summary = _materialize_if_shared(
                questions, catalog.summarize_lines(lines, questions)
            )
        except Exception as error:
            return [
                _record_outcome(question.name, start_time, error)
                for question in questions
            ]
        return run_concurrently(
            spark,
            lambda q: run_step(q.name, _refresh, q, summary, output, store, n),
            questions,
        )

    def run_trips() -> list[QuestionOutcome]:
        return [run_step(TRIPS.name, _refresh_trips, lines, output, store, year)]

    jobs = [run_aggregates] if questions else []
    jobs += [run_trips] if include_trips else []
    return list(chain.from_iterable(run_concurrently(spark, operator.call, jobs)))


def _record_outcome(
    name: str, start_time: float, error: Exception | None = None
) -> QuestionOutcome:
    outcome = QuestionOutcome(name, time.monotonic() - start_time, error)
    if error:
        log.error("%s failed after %.1f s", name, outcome.seconds, exc_info=error)
    else:
        log.info("%s finished after %.1f s", name, outcome.seconds)
    return outcome


def raise_failures(outcomes: Iterable[QuestionOutcome]) -> None:
    """Raise any failures as an ExceptionGroup, for callers that need every question to succeed."""
    failures = [outcome for outcome in outcomes if outcome.error]
    if failures:
        names = ", ".join(outcome.question for outcome in failures)
        raise ExceptionGroup(
            f"Questions failed: {names}", [outcome.error for outcome in failures]
        )


def reload_tables(
    questions: Sequence[AggregateQuestion],
    flights: DataFrame,
    store: TableStore,
    n: int = TOP_N,
) -> None:
    """Overwrite the questions' serving tables using a single scan of the normalized flights."""
    summary = _materialize_if_shared(
        questions, catalog.summarize_flights(flights, questions)
    )
    run_concurrently(
        store.spark,
        lambda q: store.table(q.table).reload(q.table_rows(summary, n)),
        questions,
    )


def _materialize_if_shared(
    questions: Sequence[AggregateQuestion], summary: DataFrame
) -> DataFrame:
    return materialize(summary, "summary") if len(questions) > 1 else summary


def _refresh(
    question: AggregateQuestion,
    summary: DataFrame,
    output: str,
    store: TableStore,
    n: int,
) -> None:
    table = store.table(question.table)
    table.reload(question.table_rows(summary, n))
    result_df = table.read()
    if question.headline:
        result_df = question.headline(question.answer(result_df), n)
    write_result(
        result_df,
        question.key_columns,
        result_df.columns[-1],
        f"{output}/{question.name}",
    )


def _refresh_trips(lines: DataFrame, output: str, store: TableStore, year: int) -> None:
    slots = export_departure_slots(
        parse_arrival_trips(lines, year), f"{output}/{TRIPS.name}"
    )
    store.table(TRIPS).reload(slots)


def parse_arrival_trips(lines: DataFrame, year: int = TRIP_YEAR) -> DataFrame:
    """Parse cleaned lines into trips with arrival delays for `year`, skipping invalid lines."""
    flights = parse_flights(
        filter_lines_by_year(lines, year), [*TRIP_FIELDS, "arr_delay"]
    )
    return to_trips(flights, year, "arrival")


def export_departure_slots(trips: DataFrame, output: str) -> DataFrame:
    """Write each departure slot's mean delay to `<output>/lines`, and return the slots."""
    slots = materialize(aggregate_departure_slots(trips), "departure-slots")
    write_result(slots, TRIP_KEY, "mean_delay", output)
    return slots


def load_trips(trips: DataFrame, store: TableStore) -> None:
    """Deduplicate trips and upsert them into the trips table. The load is idempotent."""
    store.table(TRIPS).upsert(dedupe_trips(trips))
