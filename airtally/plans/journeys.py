"""Multi-leg journeys from x to z through any stopovers. The requested y is ignored.

Before the search, flights are reduced to one edge per route and day, and requests are deduplicated
into distinct queries. Requests with no journey are omitted from the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_position,
    date_add,
    get,
    lit,
)

from airtally.functions.dates import END_OF_DAY, START_OF_DAY
from airtally.operators.rows import drop_null_rows
from airtally.operators.timetables import WalkConfig, compute_walk_costs
from airtally.plans.flights import with_date
from airtally.plans.itineraries import ROUTE_DAY_KEY, select_best_legs
from airtally.plans.requests import solve_distinct_requests

_REQUEST_COLUMNS = ("x", "z", "flight_date")


def find_least_delay_journeys(
    trips: DataFrame, requests: DataFrame, max_legs: int = 4, gap_days: int = 2
) -> DataFrame:
    """Find each request's minimum `total_delay` over up to `max_legs` legs, `gap_days` apart.

    Early arrivals count as negative delay, so more legs can be better; `legs` is the fewest that
    achieve the minimum.
    """
    edges = select_best_legs(trips, START_OF_DAY, END_OF_DAY).select(
        *ROUTE_DAY_KEY, "delay"
    )
    min_delay = array_min("costs")
    return _search_journeys(edges, requests, WalkConfig(max_legs, gap_days)).select(
        "request_id",
        min_delay.alias("total_delay"),
        array_position("costs", min_delay).cast("int").alias("legs"),
    )


def find_earliest_arrivals(
    flights: DataFrame, requests: DataFrame, max_days: int = 7
) -> DataFrame:
    """Find each request's earliest `arrival_date` within `max_days`, and the fewest `legs` for it.

    Each day a traveller takes one flight or waits. Requests where x equals z are omitted.
    """
    arrivals = drop_null_rows(with_date(flights), [*ROUTE_DAY_KEY, "arr_delay"])
    edges = arrivals.select(*ROUTE_DAY_KEY).distinct().withColumn("legs", lit(1))
    journeys = _search_journeys(
        edges, requests, WalkConfig(max_days, may_wait=True)
    ).filter("x <> z")
    leg_count = get(array_compact("costs"), 0)
    days_later = array_position("costs", leg_count).cast("int") - 1
    return journeys.select(
        "request_id",
        date_add("flight_date", days_later).alias("arrival_date"),
        leg_count.cast("int").alias("legs"),
    )


def _search_journeys(
    edges: DataFrame, requests: DataFrame, config: WalkConfig
) -> DataFrame:
    """Return the requests that have a journey, with the minimum `costs` after each step."""
    key_cols = ("src", "dst", "day")

    def solve(queries: DataFrame) -> DataFrame:
        walks = compute_walk_costs(
            queries.toDF(*key_cols), edges.toDF(*key_cols, "cost"), config
        )
        return walks.filter(array_min("costs").isNotNull()).toDF(
            *_REQUEST_COLUMNS, "costs"
        )

    return solve_distinct_requests(requests, _REQUEST_COLUMNS, solve)
