"""The trips table: one year's departures by route, date and time, with a delay in whole minutes."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from airtally.functions.numbers import round_half_even, round_half_up
from airtally.operators.rows import union_by_name, drop_null_rows
from airtally.plans.flights import filter_flights_by_year, with_date
from airtally.schema import DATE_FIELDS, ROUTE_FIELDS

TRIP_YEAR = 2008
TRIP_KEY = (*ROUTE_FIELDS, "flight_date", "dep_time")

# The flight fields that make up a trip's key.
TRIP_FIELDS = (*DATE_FIELDS, *ROUTE_FIELDS, "dep_time")

DelayType = Literal["arrival", "departure"]


def trip_delay(delay: DelayType) -> Column:
    """Return a flight's delay in whole minutes, or NULL if it is missing or overflows 32 bits.

    The "arrival" delay is for completed flights and rounds half up. The "departure" delay is for
    the live feed: it rounds half to even and treats a missing delay as zero.
    """
    match delay:
        case "arrival":
            return round_half_up(col("arr_delay"))
        case "departure":
            return round_half_even(coalesce("dep_delay", lit(0.0)))
    raise ValueError(f"delay must be 'arrival' or 'departure', not {delay!r}")


def to_trips(
    flights: DataFrame, year: int = TRIP_YEAR, delay: DelayType = "arrival"
) -> DataFrame:
    """Return one trip per flight in `year` that has a route, valid date, time and `trip_delay`."""
    trips = with_date(filter_flights_by_year(flights, year)).select(
        *TRIP_KEY, trip_delay(delay).alias("delay")
    )
    return drop_null_rows(trips, trips.columns)


def dedupe_trips(trips: DataFrame, apart_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate trips by route, date and time, keeping the minimum delay.

    Columns in `apart_by` are added to the deduplication key.
    """
    return trips.groupBy(*TRIP_KEY, *apart_by).agg(F.min("delay").alias("delay"))


def aggregate_departure_slots(trips: DataFrame) -> DataFrame:
    """Deduplicate like `dedupe_trips`, adding each key's mean rounded delay as `mean_delay`."""
    return trips.groupBy(*TRIP_KEY).agg(
        F.min("delay").alias("delay"), avg("delay").alias("mean_delay")
    )


def compute_trip_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming and stored trips, returning every trip with its `old_delay` and `outcome`."""
    combined = union_by_name([stored.withColumn("old_delay", col("delay")), incoming])
    merged = combined.groupBy(*TRIP_KEY).agg(
        *(F.min(c).alias(c) for c in ("old_delay", "delay"))
    )
    outcome = (
        when(col("old_delay").isNull(), "inserted")
        .when(col("delay") < col("old_delay"), "lowered")
        .otherwise("kept")
    )
    return merged.select(*TRIP_KEY, "old_delay", "delay", outcome.alias("outcome"))
