"""Reports on directed routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, unix_date

from airtally.operators.aggregates import count_by, partial_sums, with_mean
from airtally.operators.joins import broadcast_if_small
from airtally.operators.quantiles import exact_percentiles
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import with_date
from airtally.plans.requests import normalize_requests
from airtally.schema import DATE_FIELDS, ROUTE_FIELDS
from airtally.sources.scratch import materialize

# Minimum number of arrival delay values for a route's statistics to be considered reliable.
MIN_FLIGHTS = 100


def compute_rolling_delay(flights: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each route's trailing mean arrival delay for every date on which it was flown."""
    daily_totals = partial_sums(
        with_date(flights), [*ROUTE_FIELDS, "flight_date"], "arr_delay"
    )
    route_window = Window.partitionBy(*ROUTE_FIELDS).orderBy(unix_date("flight_date"))
    rolling_window = route_window.rangeBetween(1 - window_days, 0)
    rolling_sums = {
        name: F.sum(name).over(rolling_window) for name in ("delay_sum", "delay_count")
    }
    return with_mean(daily_totals.withColumns(rolling_sums)).drop("delay_sum")


def find_delay_outliers(
    flights: DataFrame, min_count: int = MIN_FLIGHTS, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find flights whose arrival delay exceeds Q3 + `iqr_multiplier` * IQR for their route."""
    upper_fence = col("p75") + iqr_multiplier * (col("p75") - col("p25"))
    quartiles = exact_percentiles(flights, ROUTE_FIELDS, "arr_delay", [25, 75])
    eligible_routes = quartiles.filter(col("delay_count") >= min_count)
    fences = materialize(
        eligible_routes.select(*ROUTE_FIELDS, upper_fence.alias("upper_fence")),
        "fences",
    )
    outliers = flights.join(broadcast_if_small(fences), list(ROUTE_FIELDS)).filter(
        "arr_delay > upper_fence"
    )
    return outliers.select(
        *ROUTE_FIELDS, "carrier", *DATE_FIELDS, "dep_time", "arr_delay", "upper_fence"
    )


def compute_alert_thresholds(
    flights: DataFrame, min_count: int = MIN_FLIGHTS, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute mean arrival delay + `num_stddevs` * stddev for each route with enough history."""
    threshold = avg("arr_delay") + num_stddevs * stddev_pop("arr_delay")
    routes = drop_null_rows(flights, [*ROUTE_FIELDS, "arr_delay"]).groupBy(
        *ROUTE_FIELDS
    )
    baselines = routes.agg(
        count("*").alias("delay_count"), threshold.alias("threshold")
    )
    return baselines.filter(col("delay_count") >= min_count).drop("delay_count")


def find_unserved_demand(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Find requested routes with no arrivals, and count their requests and one-stop connections."""
    arrivals = drop_null_rows(flights, [*ROUTE_FIELDS, "arr_delay"])
    served = materialize(arrivals.select(*ROUTE_FIELDS).distinct(), "served-routes")
    requested = normalize_requests(requests, ROUTE_FIELDS)
    unserved = count_by(requested, ROUTE_FIELDS, "requests").join(
        served, list(ROUTE_FIELDS), "left_anti"
    )

    first_legs = served.toDF("origin", "stopover")
    second_legs = served.toDF("stopover", "dest").withColumn("connects", lit(True))
    connections = unserved.join(first_legs, "origin", "left").join(
        second_legs, ["stopover", "dest"], "left"
    )
    return connections.groupBy(*ROUTE_FIELDS, "requests").agg(
        count("connects").alias("stopovers")
    )
