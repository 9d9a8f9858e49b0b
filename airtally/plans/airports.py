"""Reports on airports and their departures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    grouping,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from airtally.functions.dates import hour_of_day, minute_of_day
from airtally.operators.aggregates import (
    ROW_COUNT_COLUMN,
    mean_by,
    partial_sums,
    summarize,
    summary_mean,
    with_mean,
)
from airtally.operators.quantiles import exact_percentiles
from airtally.operators.ranking import rank_within_group
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import with_date
from airtally.plans.punctuality import LATE_THRESHOLD_MINUTES
from airtally.schema import CODE_FIELDS, DELAY_FIELDS, ROUTE_FIELDS

MINUTES_PER_DAY = 24 * 60


def build_scorecard(flights: DataFrame) -> DataFrame:
    """Summarize each airport's traffic, destinations, mean delays and main carrier in one scan."""

    def sum_for_view(view: str, column: str) -> Column:
        return F.sum(when(col("view") == view, col(column)).otherwise(0))

    def mean_for_view(view: str, delay: str) -> Column:
        return try_divide(
            sum_for_view(view, f"{delay}_sum"), sum_for_view(view, f"{delay}_count")
        )

    departures = sum_for_view("by_dest", ROW_COUNT_COLUMN)
    sort_key = struct((-col(ROW_COUNT_COLUMN)).alias("minus_flights"), "carrier")
    top_carrier = F.min(when(col("carrier").isNotNull(), sort_key))
    airports = _summarize_airports(flights).groupBy("airport")
    return airports.agg(
        departures.alias("departures"),
        sum_for_view("arrivals", ROW_COUNT_COLUMN).alias("arrivals"),
        count(when(col("view") == "by_dest", col("dest"))).alias("destinations"),
        mean_for_view("by_dest", "dep_delay").alias("mean_dep_delay"),
        mean_for_view("arrivals", "arr_delay").alias("mean_arr_delay"),
        top_carrier["carrier"].alias("main_carrier"),
        try_divide(-top_carrier["minus_flights"], departures).alias("main_share"),
    )


def _summarize_airports(flights: DataFrame) -> DataFrame:
    """Aggregate each airport's "arrivals", and its departures "by_dest" and "by_carrier"."""
    summary = summarize(flights, CODE_FIELDS, DELAY_FIELDS)
    is_arrivals = grouping("origin") == 1
    view = when(is_arrivals, "arrivals").when(grouping("dest") == 1, "by_carrier")
    views = summary.groupingSets(
        [["dest"], ROUTE_FIELDS, ["origin", "carrier"]], *CODE_FIELDS
    ).agg(
        view.otherwise("by_dest").alias("view"),
        when(is_arrivals, col("dest")).otherwise(col("origin")).alias("airport"),
        *(
            F.sum(name).alias(name)
            for name in summary.columns
            if name not in CODE_FIELDS
        ),
    )
    return drop_null_rows(views, ["airport"])


def rank_departure_hours(flights: DataFrame) -> DataFrame:
    """Rank the hours of the day by mean departure delay for each origin and weekday."""
    hourly = flights.filter(col("weekday").between(1, 7)).withColumn(
        "dep_hour", hour_of_day(col("dep_time"))
    )
    means = mean_by(hourly, ["origin", "weekday", "dep_hour"], "dep_delay")
    return rank_within_group(means, ["origin", "weekday"], "dep_hour", "mean_delay")


def compute_delay_percentiles(
    flights: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact departure delay percentiles for each origin."""
    return exact_percentiles(flights, ["origin"], "dep_delay", percentiles)


def compute_daily_delay(flights: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of departure delays per origin and day."""
    return with_mean(
        partial_sums(with_date(flights), ["origin", "flight_date"], "dep_delay")
    )


def find_disruption_periods(
    flights: DataFrame, min_delay: float = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Find runs of consecutive days when an origin's mean departure delay reached `min_delay`."""
    disrupted_days = compute_daily_delay(flights).filter(col("mean_delay") >= min_delay)
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("origin").orderBy("flight_date")
    )
    runs = disrupted_days.withColumn("spell", unix_date("flight_date") - row_number)
    periods = runs.groupBy("origin", "spell").agg(
        F.min("flight_date").alias("start_date"),
        F.max("flight_date").alias("end_date"),
        count("*").cast("int").alias("day_count"),
        F.sum("delay_count").alias("delay_count"),
        F.sum("delay_sum").alias("delay_sum"),
    )
    return with_mean(periods).drop("spell", "delay_sum")


def compute_delay_by_congestion(
    flights: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Compute mean departure delay by origin and number of other departures `within_minutes`.

    Flights are counted per minute to avoid a self-join. The counts are then partitioned by week,
    with the minutes just outside each week replicated into it, to spread a hub across many tasks.
    """
    day = unix_date("flight_date").cast("bigint")
    departures = with_date(flights).withColumn(
        "minute", day * MINUTES_PER_DAY + minute_of_day(col("dep_time"))
    )
    keys = ["origin", "minute"]
    per_minute = summarize(drop_null_rows(departures, keys), keys, ["dep_delay"])

    def week_index(offset: int) -> Column:
        return floor((col("minute") + offset) / (7 * MINUTES_PER_DAY))

    overlapping_weeks = sequence(
        week_index(-within_minutes), week_index(within_minutes)
    )
    window = Window.partitionBy("origin", "week").orderBy("minute")
    nearby_count = (
        F.sum(ROW_COUNT_COLUMN).over(
            window.rangeBetween(-within_minutes, within_minutes)
        )
        - 1
    )
    congestion = (
        per_minute.withColumn("week", explode(overlapping_weeks))
        .withColumn("nearby_departures", nearby_count)
        .filter(col("week") == week_index(0))
    )
    return congestion.groupBy("origin", "nearby_departures").agg(
        F.sum(ROW_COUNT_COLUMN).alias("flight_count"),
        summary_mean("dep_delay").alias("mean_delay"),
    )
