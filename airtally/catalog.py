"""Definitions of the eight built-in questions and their serving tables.

Batch jobs, streaming jobs and lookups share these definitions, so a table written by one can be
read or updated by another.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airtally.functions.numbers import all_digits
from airtally.operators.aggregates import summarize
from airtally.operators.ranking import (
    NumberFormat,
    pack_ranking,
    sum_packed_values,
    unpack_ranking,
)
from airtally.plans import punctuality
from airtally.plans.flights import parse_flights
from airtally.schema import DELAY_FIELDS, FLIGHT_SCHEMA, ROUTE_FIELDS, ROUTE_KEY_SCHEMA
from airtally.sources.tables import TableSpec, keep_least

_ORIGIN_KEY = {"origin": "string"}
_MEAN_DELAY_COLUMNS = {"arrival_delay": "double"}


@dataclass(frozen=True, kw_only=True)
class AggregateQuestion:
    """A question answered by one aggregate value per key.

    `fields` lists the flight fields that `plan` reads. The optional `headline` selects the top N
    rows to write to the result directory; the serving table always stores all rows.
    """

    name: str
    table: TableSpec
    fields: tuple[str, ...]
    plan: Callable[..., DataFrame]
    headline: Callable[[DataFrame, int], DataFrame] | None = None

    @property
    def key_columns(self) -> list[str]:
        """The lookup key columns of the serving table."""
        return list(self.table.keys)

    @property
    def value_column(self) -> str:
        """The single non-key column of the serving table."""
        (name,) = self.table.values
        return name

    def table_rows(
        self, flights: DataFrame, n: int, number_format: NumberFormat = all_digits
    ) -> DataFrame:
        """Build the serving table rows from flights or a pre-aggregated summary."""
        return self.plan(flights).withColumnRenamed("mean_delay", "arrival_delay")

    def answer(self, serving_df: DataFrame) -> DataFrame:
        """Convert serving table rows back to the output schema of `plan`."""
        return serving_df.withColumnRenamed("arrival_delay", "mean_delay")

    def row_total(self) -> Column:
        """Return an expression that sums the metric values in a serving table row."""
        return col(self.value_column)


@dataclass(frozen=True, kw_only=True)
class RankingQuestion(AggregateQuestion):
    """A question answered by the top N values of `member` per key, stored as a packed list."""

    member: str

    def table_rows(
        self, flights: DataFrame, n: int, number_format: NumberFormat = all_digits
    ) -> DataFrame:
        ranked_df = self.plan(flights, n)
        return pack_ranking(
            ranked_df, self.key_columns, self.member, self.value_column, number_format
        )

    def answer(self, serving_df: DataFrame) -> DataFrame:
        return unpack_ranking(
            serving_df, self.key_columns, self.member, self.value_column
        )

    def row_total(self) -> Column:
        return sum_packed_values(self.value_column)


TOP_AIRPORTS = AggregateQuestion(
    name="top_airports",
    table=TableSpec(
        "airport_popularity", {"airport": "string"}, {"popularity": "bigint"}
    ),
    fields=ROUTE_FIELDS,
    plan=punctuality.airport_popularity,
    headline=punctuality.top_airports,
)
TOP_CARRIERS = AggregateQuestion(
    name="top_carriers",
    table=TableSpec("carrier_performance", {"carrier": "string"}, _MEAN_DELAY_COLUMNS),
    fields=("carrier", "arr_delay"),
    plan=punctuality.carrier_delay,
    headline=punctuality.top_carriers,
)
WEEKDAY_DELAY = AggregateQuestion(
    name="weekday_delay",
    table=TableSpec("weekday_performance", {"weekday": "int"}, _MEAN_DELAY_COLUMNS),
    fields=("weekday", "arr_delay"),
    plan=punctuality.weekday_delay,
)
CARRIERS_BY_ORIGIN = RankingQuestion(
    name="top_carriers_by_origin",
    table=TableSpec("top_carriers_by_origin", _ORIGIN_KEY, {"carriers": "string"}),
    fields=("origin", "carrier", "dep_delay"),
    plan=punctuality.top_carriers_by_origin,
    member="carrier",
)
DESTINATIONS_BY_ORIGIN = RankingQuestion(
    name="top_destinations_by_origin",
    table=TableSpec(
        "top_destinations_by_origin", _ORIGIN_KEY, {"destinations": "string"}
    ),
    fields=(*ROUTE_FIELDS, "dep_delay"),
    plan=punctuality.top_destinations_by_origin,
    member="dest",
)
CARRIERS_BY_ROUTE = RankingQuestion(
    name="top_carriers_by_route",
    table=TableSpec("top_carriers_by_route", ROUTE_KEY_SCHEMA, {"carriers": "string"}),
    fields=(*ROUTE_FIELDS, "carrier", "arr_delay"),
    plan=punctuality.top_carriers_by_route,
    member="carrier",
)
ROUTE_DELAY = AggregateQuestion(
    name="route_delay",
    table=TableSpec("arrival_delay_by_route", ROUTE_KEY_SCHEMA, _MEAN_DELAY_COLUMNS),
    fields=(*ROUTE_FIELDS, "arr_delay"),
    plan=punctuality.route_delay,
)

# Questions that can be computed from sums and counts.
AGGREGATE_QUESTIONS = (
    TOP_AIRPORTS,
    TOP_CARRIERS,
    WEEKDAY_DELAY,
    CARRIERS_BY_ORIGIN,
    DESTINATIONS_BY_ORIGIN,
    CARRIERS_BY_ROUTE,
    ROUTE_DELAY,
)

# Serving table for the eighth question, trip planning. The question shares the table's name.
TRIPS = TableSpec(
    "trips",
    {**ROUTE_KEY_SCHEMA, "flight_date": "date", "dep_time": "int"},
    {"delay": "int"},
    merge=keep_least,
    date_key="flight_date",
)

QUESTION_NAMES = (*(question.name for question in AGGREGATE_QUESTIONS), TRIPS.name)
SERVING_TABLES = (*(question.table for question in AGGREGATE_QUESTIONS), TRIPS)


def select_questions(names: Iterable[str]) -> tuple[list[AggregateQuestion], bool]:
    """Return the named aggregate questions and whether trips is selected. "all" selects all eight."""
    selected = set(names)
    unknown = sorted(selected - {"all", *QUESTION_NAMES})
    if unknown or not selected:
        message = f"Unknown questions {unknown}" if unknown else "No question given"
        raise ValueError(f"{message}; choose from all, {', '.join(QUESTION_NAMES)}")
    if "all" in selected:
        selected = set(QUESTION_NAMES)
    return [
        q for q in AGGREGATE_QUESTIONS if q.name in selected
    ], TRIPS.name in selected


def summary_keys(questions: Sequence[AggregateQuestion]) -> list[str]:
    """Return the union of the questions' grouping keys."""
    return [name for name in _required_fields(questions) if name not in DELAY_FIELDS]


def summarize_flights(
    flights: DataFrame, questions: Sequence[AggregateQuestion]
) -> DataFrame:
    """Pre-aggregate normalized flights to the coarsest grain that answers all the questions.

    The output size depends on the route network rather than the number of flights.
    """
    delay_fields = [
        name for name in _required_fields(questions) if name in DELAY_FIELDS
    ]
    return summarize(flights, summary_keys(questions), delay_fields)


def summarize_lines(
    lines: DataFrame, questions: Sequence[AggregateQuestion]
) -> DataFrame:
    """Parse cleaned lines and pre-aggregate them with `summarize_flights`."""
    return summarize_flights(parse_required_fields(lines, questions), questions)


def parse_required_fields(
    lines: DataFrame, questions: Sequence[AggregateQuestion]
) -> DataFrame:
    """Parse the fields the questions require. All questions ignore lines truncated before dest."""
    return parse_flights(lines, _required_fields(questions), reaching="dest")


def _required_fields(questions: Sequence[AggregateQuestion]) -> list[str]:
    return [
        name
        for name in FLIGHT_SCHEMA
        if any(name in question.fields for question in questions)
    ]
