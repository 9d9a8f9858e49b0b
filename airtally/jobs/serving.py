"""Query the serving tables for reports and lookup requests.

Requests are passed as a DataFrame, so one call can serve a single request or a daily batch. Request
codes are case-insensitive and may be padded with whitespace. Unmatched requests return no rows.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year, zeroifnull

from airtally import catalog
from airtally.catalog import AggregateQuestion, RankingQuestion
from airtally.functions.codes import display_code
from airtally.operators.joins import lookup_join, push_down_key_filter
from airtally.operators.rows import union_by_name
from airtally.plans import itineraries, punctuality
from airtally.plans.punctuality import TOP_N
from airtally.plans.requests import normalize_requests
from airtally.sources.tables import TableStore

# Above this many distinct request dates, skip date pruning and scan the full trips table.
MAX_PRUNING_DATES = 3660

# Questions that have a global report, each paired with its sort-and-limit function.
REPORTS = {
    catalog.TOP_AIRPORTS.name: (catalog.TOP_AIRPORTS, punctuality.top_airports),
    catalog.TOP_CARRIERS.name: (catalog.TOP_CARRIERS, punctuality.top_carriers),
    catalog.WEEKDAY_DELAY.name: (catalog.WEEKDAY_DELAY, punctuality.weekday_report),
}

# Questions keyed by origin or route.
LOOKUPS = {q.name: q for q in catalog.AGGREGATE_QUESTIONS if "origin" in q.table.keys}


def build_report(store: TableStore, name: str, n: int = TOP_N) -> DataFrame:
    """Return the top `n` rows of a global report, with `rank`, key and metric columns."""
    if name not in REPORTS:
        raise ValueError(f"No report for {name!r}; choose from {', '.join(REPORTS)}")
    question, select_top_n = REPORTS[name]
    return select_top_n(read_answer(store, question), n)


def read_answer(store: TableStore, question: AggregateQuestion) -> DataFrame:
    """Read the full result for a question, with rankings exploded into rows."""
    return question.answer(store.read(question.table))


def lookup(
    store: TableStore, question: AggregateQuestion, requests: DataFrame
) -> DataFrame:
    """Return the result rows for each request, given its `request_id` and the table's key columns.

    Ranked codes are displayed without the suffix that distinguishes reused codes, so the same code
    may appear twice in a ranking.
    """
    keys = question.key_columns
    normalized = normalize_requests(requests, keys)
    answers = question.answer(
        push_down_key_filter(store.read(question.table), normalized.select(keys))
    )
    if isinstance(question, RankingQuestion):
        answers = answers.withColumn(
            question.member, display_code(col(question.member))
        )
    return lookup_join(normalized, answers, keys).select("request_id", *answers.columns)


def plan_trips(store: TableStore, requests: DataFrame) -> DataFrame:
    """Return both legs for each trip request. Unlike in `lookup`, no match yields a row of NULLs."""
    stops = normalize_requests(requests, ("x", "y", "z"))
    routes = stops.selectExpr("stack(2, x, y, y, z) AS (origin, dest)")
    trips = push_down_key_filter(
        store.read(catalog.TRIPS, _collect_travel_dates(requests)), routes
    )
    return itineraries.plan_trips(itineraries.Legs.of(trips), requests)


def _collect_travel_dates(requests: DataFrame) -> set[datetime.date] | None:
    """Collect the flight dates of all requested legs, or return None if there are too many."""
    valid_dates = requests.select("flight_date").filter(
        year("flight_date").between(1, 9999)
    )
    start_dates = {
        date for (date,) in valid_dates.distinct().head(MAX_PRUNING_DATES + 1)
    }
    if len(start_dates) > MAX_PRUNING_DATES:
        return None
    gap = datetime.timedelta(itineraries.GAP_DAYS)
    return start_dates | {
        start + gap for start in start_dates if start <= datetime.date.max - gap
    }


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute each serving table's row count and metric sum, for reconciling runs."""
    metrics = [
        (question.table, question.row_total())
        for question in catalog.AGGREGATE_QUESTIONS
    ]
    return union_by_name(
        store.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(metric)).cast("double").alias("total"),
        )
        for spec, metric in [*metrics, (catalog.TRIPS, col("delay"))]
    )
