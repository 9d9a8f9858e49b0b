"""Graph analysis of the airport network. Flights are aggregated to routes before any iteration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from airtally.operators.aggregates import count_by, mean_by
from airtally.operators.components import connected_components
from airtally.operators.pagerank import pagerank
from airtally.operators.paths import cheapest_paths, fewest_hops
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import with_month
from airtally.schema import ROUTE_FIELDS


def compute_airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count."""
    routes = count_by(flights, ROUTE_FIELDS, "flights").filter("origin <> dest")
    return pagerank(routes.toDF("src", "dst", "weight"), damping).toDF(
        "airport", "score"
    )


def compute_fewest_legs(flights: DataFrame) -> DataFrame:
    """Compute the minimum number of legs from each airport to every other reachable airport."""
    routes = drop_null_rows(flights, ROUTE_FIELDS).select(*ROUTE_FIELDS).distinct()
    return fewest_hops(routes.toDF("src", "dst")).toDF(*ROUTE_FIELDS, "legs")


def find_least_delay_paths(flights: DataFrame) -> DataFrame:
    """Find the path with the lowest expected delay between each pair of connected airports.

    A route's cost is its mean arrival delay with negative delays clipped to zero, since arriving
    early on one leg does not offset a delay on the next.
    """
    arrivals = drop_null_rows(flights, ["arr_delay"])
    clipped = arrivals.withColumn("lateness", greatest("arr_delay", lit(0.0)))
    routes = mean_by(clipped, ROUTE_FIELDS, "lateness").drop("delay_count")
    return cheapest_paths(routes.toDF("src", "dst", "cost")).toDF(
        *ROUTE_FIELDS, "total_delay", "stops"
    )


def find_carrier_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each carrier's route network per month."""
    group_keys = ("carrier", "month_start")
    edges = drop_null_rows(with_month(flights), [*group_keys, *ROUTE_FIELDS]).select(
        *group_keys, *ROUTE_FIELDS
    )
    components = connected_components(edges.toDF(*group_keys, "src", "dst"), group_keys)
    return components.withColumnRenamed("node", "airport")
