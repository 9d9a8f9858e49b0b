"""Two-leg trips: from x to y in the morning, and from y to z in the afternoon two days later.

Trips are reduced to the best one per route and day before any join. Join inputs therefore scale
with the number of routes and days, not with the number of flights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    make_date,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
)

from airtally.functions.dates import END_OF_DAY, NOON, START_OF_DAY
from airtally.operators.joins import lookup_join
from airtally.operators.rows import prevent_filter_pushdown, drop_null_rows
from airtally.plans.requests import solve_distinct_requests, normalize_requests
from airtally.schema import ROUTE_FIELDS
from airtally.session import get_shuffle_partitions

GAP_DAYS = 2
ROUTE_DAY_KEY = (*ROUTE_FIELDS, "flight_date")

# In the tables of first and second legs, `flight_date` is the day on which the whole trip starts.
FIRST_LEG_KEY = ("x", "y", "flight_date")
SECOND_LEG_KEY = ("y", "z", "flight_date")


def filter_by_departure_time(trips: DataFrame, earliest: int, latest: int) -> DataFrame:
    """Return the trips that depart between two HHMM times, inclusive."""
    return trips.filter(col("dep_time").between(earliest, latest))


def select_best_legs(trips: DataFrame, earliest: int, latest: int) -> DataFrame:
    """Select the least delayed trip per route and day in a time range; ties go to the earliest."""
    return _select_least_delayed(
        filter_by_departure_time(trips, earliest, latest), ROUTE_DAY_KEY
    )


def select_best_legs_by_half_day(trips: DataFrame, cutoff: int = NOON) -> DataFrame:
    """Like `select_best_legs`, for "morning" and "afternoon". Both include the cutoff time."""
    dep_time = col("dep_time")
    day_halves = array(
        when(dep_time.between(START_OF_DAY, cutoff), "morning"),
        when(dep_time.between(cutoff, END_OF_DAY), "afternoon"),
    )
    labeled = drop_null_rows(
        trips.withColumn("day_half", explode(day_halves)), ["day_half"]
    )
    return _select_least_delayed(labeled, (*ROUTE_DAY_KEY, "day_half"))


def _select_least_delayed(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    best = trips.groupBy(*keys).agg(F.min(_pack_delay_and_time()).alias("best"))
    return best.select(*keys, *_unpack_time_and_delay("best", "dep_time", "delay"))


def _pack_delay_and_time() -> Column:
    # Taking the minimum of a struct would force Spark to sort all trips. Packing both ints into one
    # bigint preserves their ordering and allows hash aggregation.
    unsigned_time = col("dep_time").cast("bigint") + 2**31
    return shiftleft(col("delay").cast("bigint"), 32) + unsigned_time


def _unpack_time_and_delay(
    packed_col: str, time_col: str, delay_col: str
) -> tuple[Column, Column]:
    return (
        (col(packed_col).bitwiseAND(2**32 - 1) - 2**31).cast("int").alias(time_col),
        shiftright(packed_col, 32).cast("int").alias(delay_col),
    )


@dataclass(frozen=True)
class Legs:
    """The best first and second legs, used to build two-leg trips."""

    first: DataFrame
    second: DataFrame

    @classmethod
    def of(
        cls, trips: DataFrame, gap_days: int = GAP_DAYS, cutoff: int = NOON
    ) -> "Legs":
        """Select first legs departing by `cutoff` and second legs at or after it, `gap_days` later.

        Both come from one aggregation, so a query that uses both scans the trips once.
        """
        dep_time = col("dep_time")
        best = trips.groupBy(*ROUTE_DAY_KEY).agg(
            F.min(
                when(dep_time.between(START_OF_DAY, cutoff), _pack_delay_and_time())
            ).alias("early"),
            F.min(
                when(dep_time.between(cutoff, END_OF_DAY), _pack_delay_and_time())
            ).alias("late"),
        )
        best = prevent_filter_pushdown(best)
        first = drop_null_rows(best, ["early"]).select(
            col("origin").alias("x"),
            col("dest").alias("y"),
            "flight_date",
            *_unpack_time_and_delay("early", "first_time", "first_delay"),
        )
        second = drop_null_rows(best, ["late"]).select(
            col("origin").alias("y"),
            col("dest").alias("z"),
            col("flight_date").alias("second_date"),
            *_unpack_time_and_delay("late", "second_time", "second_delay"),
        )
        return cls(
            first, second.withColumn("flight_date", date_sub("second_date", gap_days))
        )


def total_delay() -> Column:
    """Return the sum of both legs' delays, or NULL if a leg is missing."""
    return col("first_delay").cast("bigint") + col("second_delay")


def plan_trips(legs: Legs, requests: DataFrame) -> DataFrame:
    """Return one row per request with its two best legs. An unmatched leg has NULL columns.

    `requests` may be a streaming DataFrame.
    """
    normalized = normalize_requests(requests, ("x", "y", "z", "flight_date"))
    with_first = lookup_join(normalized, legs.first, FIRST_LEG_KEY, "left")
    return lookup_join(with_first, legs.second, SECOND_LEG_KEY, "left").select(
        "request_id",
        "first_time",
        "first_delay",
        "second_date",
        "second_time",
        "second_delay",
    )


def summarize_trip_plans(plans: DataFrame) -> DataFrame:
    """Report which legs were found and their total delay for each row of `plan_trips`."""
    has_first = col("first_time").isNotNull()
    has_second = col("second_time").isNotNull()
    legs_found = when(has_first & has_second, "both").when(has_first, "first")
    return plans.select(
        "request_id",
        legs_found.when(has_second, "second").otherwise("none").alias("legs_found"),
        total_delay().alias("total_delay"),
    )


def build_itineraries(legs: Legs, salt_buckets: int = 8) -> DataFrame:
    """Build the best trip for every x, y, z and start date that has both legs.

    The join yields inbound times outbound legs per hub and day, a fan-out that Spark ignores when
    sizing partitions. The inbound legs are therefore salted into `salt_buckets`, and an explicit
    partition count prevents coalescing.
    """
    join_keys = ["y", "flight_date", "part"]
    num_partitions = get_shuffle_partitions(legs.first.sparkSession)
    inbound = legs.first.withColumn("part", pmod(F.hash("x"), salt_buckets))
    outbound = legs.second.withColumn("part", explode(lit(list(range(salt_buckets)))))
    trips = inbound.repartition(num_partitions, *join_keys).join(
        outbound.repartition(num_partitions, *join_keys), join_keys
    )
    leg_cols = ("first_time", "first_delay", "second_time", "second_delay")
    return trips.select(
        "x", "y", "z", "flight_date", *leg_cols, total_delay().alias("total_delay")
    )


def find_best_stopovers(legs: Legs, requests: DataFrame) -> DataFrame:
    """Find the stopover y with the lowest total delay per request, ignoring the requested y.

    Each query joins to every first leg from its x, which yields far more rows than the inputs have.
    All inputs are co-partitioned by day, so the joined rows are neither shuffled nor sorted.
    """
    request_cols = ("x", "z", "flight_date")
    # A partition holds only the legs for its own days, so the route network bounds its size.
    first, second = (
        _repartition_by_day(leg).hint("shuffle_hash")
        for leg in (legs.first, legs.second)
    )

    def solve(queries: DataFrame) -> DataFrame:
        outbound = _repartition_by_day(queries).join(first, ["day", "x"])
        trips = outbound.join(second, ["day", "y", "z"])
        best = trips.groupBy("day", "x", "z").agg(
            min_by("y", struct(total_delay(), "y")).alias("stopover"),
            F.min(total_delay()).alias("total_delay"),
            count("*").alias("candidates"),
        )
        return best.withColumn("flight_date", date_from_unix_date("day")).drop("day")

    return solve_distinct_requests(requests, request_cols, solve).drop(*request_cols)


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Replace `flight_date` with an epoch `day` and assign the days to partitions round-robin.

    Unlike hash partitioning, Spark preserves this partitioning for joins with additional keys.
    """
    with_day = df.withColumn("day", unix_date("flight_date")).drop("flight_date")
    return with_day.repartitionById(get_shuffle_partitions(df.sparkSession), "day")


def find_best_start_dates(
    legs: Legs, requests: DataFrame, tolerance_days: int = 3
) -> DataFrame:
    """Find the start with the lowest total delay near each requested date; ties go to the earliest."""
    request_cols = ("x", "y", "z", "asked_date")

    def solve(queries: DataFrame) -> DataFrame:
        dates = (
            date_add("asked_date", offset)
            for offset in range(-tolerance_days, tolerance_days + 1)
        )
        candidates = queries.withColumn("flight_date", explode(array(*dates)))
        outbound = candidates.join(legs.first, list(FIRST_LEG_KEY))
        trips = outbound.join(legs.second, list(SECOND_LEG_KEY))
        sort_key = struct(
            total_delay().alias("total_delay"),
            col("flight_date").alias("start_date"),
            "first_time",
            "second_time",
        )
        best = (
            trips.groupBy(*request_cols)
            .agg(F.min(sort_key).alias("best"))
            .select(*request_cols, "best.*")
        )
        return best.select(
            *request_cols, "start_date", "first_time", "second_time", "total_delay"
        )

    renamed = requests.withColumnRenamed("flight_date", "asked_date")
    return solve_distinct_requests(renamed, request_cols, solve).drop(*request_cols)


def find_next_available_legs(legs: Legs, requests: DataFrame, year: int) -> DataFrame:
    """Return one row per request with the first morning leg from x to y on or after its date.

    This as-of join is implemented as an equi-join: each leg is exploded to every day of `year` for
    which it is the next available leg, giving at most 366 rows per route.
    """
    year_start = make_date(lit(year), lit(1), lit(1))
    prev_date = lag("flight_date").over(
        Window.partitionBy("x", "y").orderBy("flight_date")
    )
    intervals = legs.first.withColumn(
        "from_date", greatest(date_add(prev_date, 1), year_start)
    )
    next_leg_lookup = intervals.select(
        "x",
        "y",
        explode(sequence("from_date", "flight_date")).alias("waiting_from"),
        col("flight_date").alias("leg_date"),
        col("first_time").alias("dep_time"),
        col("first_delay").alias("delay"),
    )
    request_date = col("flight_date")
    normalized = normalize_requests(requests, FIRST_LEG_KEY).withColumn(
        "waiting_from",
        when(request_date < year_start, year_start).otherwise(request_date),
    )
    joined = lookup_join(
        normalized, next_leg_lookup, ("x", "y", "waiting_from"), "left"
    )
    days_later = datediff("leg_date", "flight_date").alias("days_later")
    return joined.select("request_id", "leg_date", days_later, "dep_time", "delay")
