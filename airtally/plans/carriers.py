"""Reports that compare carriers with each other and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    grouping,
    lag,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from airtally.operators.aggregates import (
    ROW_COUNT_COLUMN,
    mean_by,
    partial_sums,
    summarize,
    summary_mean,
    with_mean,
)
from airtally.operators.ranking import rank_within_group
from airtally.operators.rows import drop_null_rows
from airtally.plans.flights import with_date, with_month
from airtally.plans.punctuality import LATE_THRESHOLD_MINUTES, TOP_N
from airtally.schema import DELAY_FIELDS, ROUTE_FIELDS


def compare_yearly_rankings(
    flights: DataFrame, old_year: int, new_year: int, n: int = TOP_N
) -> DataFrame:
    """Return the carriers in an origin's top `n` in either year, with their rank in both."""
    year = col("flight_year")
    keys = ("origin", "flight_year")
    means = mean_by(
        flights.filter(year.isin(old_year, new_year)), [*keys, "carrier"], "dep_delay"
    )
    ranks = rank_within_group(means, keys, "carrier", "mean_delay").groupBy(
        "origin", "carrier"
    )
    ranks = ranks.agg(
        F.min(when(year == old_year, col("rank"))).alias("old_rank"),
        F.min(when(year == new_year, col("rank"))).alias("new_rank"),
    )
    was_top_n = col("old_rank") <= n
    is_top_n = col("new_rank") <= n
    movement = (
        when(was_top_n & is_top_n, "stayed").when(is_top_n, "entered").otherwise("left")
    )
    return ranks.filter(was_top_n | is_top_n).withColumn("movement", movement)


def compute_delay_rollup(flights: DataFrame) -> DataFrame:
    """Roll up flight counts and mean delays by carrier, year and month, including a grand total."""
    keys = ("carrier", "flight_year", "flight_month")
    valid_flights = drop_null_rows(with_date(flights), ["carrier", "flight_date"])
    grain = (
        when(grouping("carrier") == 1, "all")
        .when(grouping("flight_year") == 1, "carrier")
        .when(grouping("flight_month") == 1, "year")
        .otherwise("month")
    )
    # A rollup copies each input row once per grain, so pre-aggregate the flights by month.
    totals = summarize(valid_flights, keys, DELAY_FIELDS).rollup(*keys)
    totals = totals.agg(
        grain.alias("grain"),
        F.sum(ROW_COUNT_COLUMN).alias("flight_count"),
        *(summary_mean(delay).alias(f"mean_{delay}") for delay in DELAY_FIELDS),
    )
    return totals.select(
        "grain", *keys, "flight_count", "mean_dep_delay", "mean_arr_delay"
    )


def compute_monthly_trend(flights: DataFrame) -> DataFrame:
    """Rank carriers by monthly mean arrival delay, with previous-month and year-to-date means."""
    monthly = with_mean(
        partial_sums(with_month(flights), ["carrier", "month_start"], "arr_delay")
    )
    carrier_window = Window.partitionBy("carrier").orderBy("month_start")
    ytd_window = Window.partitionBy("carrier", F.year("month_start")).orderBy(
        "month_start"
    )
    is_consecutive = add_months(lag("month_start").over(carrier_window), 1) == col(
        "month_start"
    )
    ytd_mean = F.sum("delay_sum").over(ytd_window) / F.sum("delay_count").over(
        ytd_window
    )
    return rank_within_group(monthly, ["month_start"], "carrier", "mean_delay").select(
        "carrier",
        "month_start",
        "mean_delay",
        "rank",
        when(is_consecutive, lag("mean_delay").over(carrier_window)).alias(
            "previous_mean"
        ),
        ytd_mean.alias("year_to_date_mean"),
    )


def compare_carrier_pairs(flights: DataFrame) -> DataFrame:
    """Compare each pair of carriers on the markets (route and month) that both served.

    Flights are aggregated to one score per carrier and market, so the self-join's fan-out depends
    only on the number of competitors. The pairs are aggregated map-side rather than shuffled.
    """
    market_key = [*ROUTE_FIELDS, "month_start"]
    scores = mean_by(with_month(flights), [*market_key, "carrier"], "arr_delay").drop(
        "delay_count"
    )
    scores_a, scores_b = (
        scores.toDF(*market_key, f"carrier_{s}", f"score_{s}") for s in "ab"
    )
    pairs = scores_a.join(scores_b, market_key).filter("carrier_a < carrier_b")
    return pairs.groupBy("carrier_a", "carrier_b").agg(
        count("*").alias("markets"),
        count_if(col("score_a") < col("score_b")).alias("wins_a"),
        count_if(col("score_b") < col("score_a")).alias("wins_b"),
        avg("score_a").alias("mean_a"),
        avg("score_b").alias("mean_b"),
    )


def fit_delay_carryover(flights: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each carrier."""
    dep_delay_varies, arr_delay_varies = (
        F.min(delay) < F.max(delay) for delay in DELAY_FIELDS
    )
    regression_cols = ("arr_delay", "dep_delay")
    carriers = drop_null_rows(flights, ["carrier", *regression_cols]).groupBy("carrier")
    return carriers.agg(
        count("*").alias("flight_count"),
        when(dep_delay_varies, regr_slope(*regression_cols)).alias("slope"),
        when(dep_delay_varies, regr_intercept(*regression_cols)).alias("intercept"),
        when(dep_delay_varies & arr_delay_varies, regr_r2(*regression_cols)).alias(
            "r_squared"
        ),
    )


def compute_completion_stats(flights: DataFrame) -> DataFrame:
    """Compute each carrier's cancellations, diversions and on-time share of all flights.

    Mean delays exclude flights that never arrived, so a carrier can improve its rank by cancelling
    the worst ones. A cancelled flight has neither delay; a diverted one has only a departure delay.
    """
    never_arrived = col("arr_delay").isNull()
    on_time_count = count_if(col("arr_delay") < LATE_THRESHOLD_MINUTES)
    carriers = drop_null_rows(flights, ["carrier"]).groupBy("carrier")
    return carriers.agg(
        count("*").alias("flight_count"),
        count_if(never_arrived & col("dep_delay").isNull()).alias("cancelled"),
        count_if(never_arrived & col("dep_delay").isNotNull()).alias("diverted"),
        (on_time_count / count("*")).alias("on_time_share"),
    )
