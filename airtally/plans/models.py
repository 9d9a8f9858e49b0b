"""Delay models. Flights are pre-aggregated, so training cost does not scale with flight count."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    month,
    try_divide,
    when,
    year,
)

from airtally.functions.dates import hour_of_day
from airtally.operators.aggregates import count_by, mean_by
from airtally.operators.clustering import k_means
from airtally.operators.joins import lookup_join
from airtally.operators.regression import fit_additive, fit_linear, fit_logistic
from airtally.operators.rows import union_by_name, drop_null_rows
from airtally.plans.flights import with_date
from airtally.plans.punctuality import LATE_THRESHOLD_MINUTES
from airtally.schema import CODE_FIELDS, ROUTE_FIELDS
from airtally.sources.scratch import materialize

# Inclusive HHMM departure time range for each part of the day.
DAY_PARTS = {"morning": (0, 1099), "midday": (1100, 1699), "evening": (1700, 2400)}


@dataclass(frozen=True)
class BacktestResult:
    """Predictions for held-out years, with error metrics for the model and its baselines."""

    predictions: DataFrame
    errors: Mapping[str, float | None]


def estimate_carrier_airport_effects(
    flights: DataFrame, penalty: float = 100
) -> DataFrame:
    """Estimate each carrier's departure delay controlling for origin airport, and vice versa.

    An unadjusted mean is biased against carriers that operate from congested airports.
    """
    factors = ["carrier", "origin"]
    model = fit_additive(
        _aggregate_delay_by_factors(flights, factors, "dep_delay"), factors, penalty
    )
    return model.effects.select(
        col("factor").alias("kind"),
        col("level").alias("code"),
        col("weight").alias("flight_count"),
        (model.base + col("effect")).alias("adjusted_delay"),
    )


def _aggregate_delay_by_factors(
    flights: DataFrame, factors: Sequence[str], delay_col: str
) -> DataFrame:
    """Compute the mean delay (`label`) and flight count (`weight`) per factor combination."""
    return materialize(
        mean_by(flights, factors, delay_col).toDF(*factors, "weight", "label"), "cells"
    )


def estimate_unflown_route_delays(flights: DataFrame, penalty: float = 30) -> DataFrame:
    """Estimate each carrier's arrival delay on routes that only other carriers fly.

    Candidate routes start or end at an airport the carrier already serves. The estimate adds the
    carrier, origin and dest effects to the overall mean. `would_rank` is the rank the carrier
    would have among the route's existing carriers.
    """
    observed = _aggregate_delay_by_factors(flights, CODE_FIELDS, "arr_delay")
    endpoints = explode(array(*ROUTE_FIELDS)).alias("airport")
    carrier_airports = observed.select("carrier", endpoints).distinct()
    candidates = lookup_join(
        observed.select(*ROUTE_FIELDS, endpoints).distinct(),
        carrier_airports,
        ["airport"],
    )
    unflown = candidates.select(*CODE_FIELDS).subtract(observed.select(*CODE_FIELDS))
    estimates = fit_additive(observed, CODE_FIELDS, penalty).apply(
        unflown, "estimated_delay"
    )

    # Sort estimated and observed delays together, but count only observed rows toward the rank.
    combined = union_by_name(
        [observed.withColumnRenamed("label", "mean_delay"), estimates]
    )
    route_window = Window.partitionBy(*ROUTE_FIELDS)
    rank_window = route_window.orderBy(
        coalesce("mean_delay", "estimated_delay"), "carrier"
    )
    ranked = combined.select(
        *ROUTE_FIELDS,
        "carrier",
        "estimated_delay",
        (count("mean_delay").over(rank_window) + 1).cast("int").alias("would_rank"),
        count("mean_delay").over(route_window).alias("incumbents"),
    )
    return drop_null_rows(ranked, ["estimated_delay"])


def backtest_late_arrivals(
    flights: DataFrame, first_test_year: int, penalty: float = 15
) -> BacktestResult:
    """Predict each test flight's `probability` of arriving late, training on earlier years.

    The model is a logistic regression on features known at booking time. The error metric is log
    loss; the baseline always predicts the late rate of the training set.
    """
    booking_cols = [*CODE_FIELDS, "flight_date", "dep_time"]
    time_features = {
        "hour": hour_of_day(col("dep_time")),
        "month": month("flight_date"),
        "day_of_week": dayofweek("flight_date"),
    }
    factors = [*CODE_FIELDS, *time_features]
    examples = with_date(flights).withColumns(
        {**time_features, "late": col("arr_delay") >= LATE_THRESHOLD_MINUTES}
    )
    examples = drop_null_rows(examples, [*CODE_FIELDS, "flight_date", "hour", "late"])
    is_training = col("flight_year") < first_test_year

    train_set = examples.filter(is_training).withColumn(
        "label", col("late").cast("int")
    )
    train_counts = materialize(
        count_by(train_set, [*factors, "label"], "weight"), "late-cells"
    )
    late_count, total_count = train_counts.agg(
        F.sum(col("weight") * col("label")), F.sum("weight")
    ).first()
    test_set = examples.filter(~is_training)
    if total_count and 0 < late_count < total_count:
        late_rate = late_count / total_count
        scored = fit_logistic(train_counts, factors, penalty).apply(
            test_set, "log_odds"
        )
        # Clip the log-odds so the probability does not saturate in double precision.
        log_odds = greatest(least("log_odds", lit(30.0)), lit(-30.0))
        scored = scored.withColumn("probability", 1 / (1 + exp(-log_odds)))
    else:
        late_rate = ((late_count or 0) + 1) / ((total_count or 0) + 2)
        scored = test_set.withColumn("probability", lit(late_rate))

    def log_loss(probability: Column) -> Column:
        return avg(-log(when(col("late"), probability).otherwise(1 - probability)))

    predictions = materialize(
        scored.select(*booking_cols, "late", "probability"), "late-predictions"
    )
    errors = predictions.agg(
        log_loss(col("probability")).alias("model"),
        log_loss(lit(late_rate)).alias("training_share"),
    )
    return BacktestResult(predictions, errors.first().asDict())


def backtest_delay_forecast(flights: DataFrame, first_test_year: int) -> BacktestResult:
    """Forecast each origin's mean departure delay one day ahead, training on earlier years.

    The model is linear in the origin's baseline delay, the previous day's deviation from it, the
    month and the day of the week. The metric is mean squared error, weighted by daily flight count.
    """
    daily_keys = ["origin", "flight_date"]
    # Cap delays at one hour for the lag features, since a single outlier has little predictive value.
    capped_delay = least("dep_delay", lit(60.0))
    daily_delays = drop_null_rows(
        with_date(flights), [*daily_keys, "dep_delay"]
    ).groupBy(daily_keys)
    daily_delays = daily_delays.agg(
        count("*").alias("delay_count"),
        avg("dep_delay").alias("actual"),
        avg(capped_delay).alias("capped"),
    )
    daily_delays = materialize(daily_delays, "airport-days")
    is_training = year("flight_date") < first_test_year
    training_mean = (
        daily_delays.filter(is_training)
        .agg(_flight_weighted_mean(col("actual")))
        .first()[0]
        or 0.0
    )

    feature_cols, examples = _build_forecast_features(
        daily_delays, is_training, training_mean
    )
    examples = materialize(examples, "forecast-inputs")
    train_set = examples.filter(is_training)
    if train_set.isEmpty():
        forecast = col("yesterday")
    else:
        forecast = fit_linear(train_set, feature_cols, "actual", "delay_count")

    test_set = examples.filter(~is_training).withColumn("forecast", forecast)
    forecasts = {
        "model": col("forecast"),
        "previous_day": col("yesterday"),
        "training_mean": lit(training_mean),
    }
    errors = test_set.agg(
        *(
            _flight_weighted_mean((forecasts[name] - col("actual")) ** 2).alias(name)
            for name in forecasts
        )
    )
    predictions = test_set.select(*daily_keys, "delay_count", "actual", "forecast")
    return BacktestResult(predictions, errors.first().asDict())


def _flight_weighted_mean(daily_value: Column, prior_flights: int = 0) -> Column:
    """Return the mean weighted by flight count, shrunk toward 0 by a `prior_flights` pseudocount."""
    return try_divide(
        F.sum(daily_value * col("delay_count")), F.sum("delay_count") + prior_flights
    )


def _build_forecast_features(
    daily_delays: DataFrame, is_training: Column, training_mean: float
) -> tuple[list[str], DataFrame]:
    """Return the feature names and a feature row per origin and date with previous-day data."""
    baselines = daily_delays.filter(is_training).groupBy("origin")
    centered_delay = col("actual") - training_mean
    baselines = baselines.agg(
        _flight_weighted_mean(centered_delay, prior_flights=100).alias("usual")
    )
    previous_day = daily_delays.select(
        "origin",
        date_add("flight_date", 1).alias("flight_date"),
        col("delay_count").alias("flights_yesterday"),
        col("actual").alias("yesterday"),
        col("capped").alias("capped_yesterday"),
    )
    joined = daily_delays.join(previous_day, ["origin", "flight_date"])
    joined = lookup_join(joined, baselines, ["origin"], "left")

    # Residuals based on few flights are noisy, so let the model blend two shrinkage strengths.
    lag_residual = col("capped_yesterday") - training_mean - col("usual")
    lag_count = col("flights_yesterday")
    features = {
        f"surprise_{shrinkage}": lag_residual * lag_count / (lag_count + shrinkage)
        for shrinkage in (2, 30)
    }
    features |= {
        f"month_{m}": expr(f"int(month(flight_date) = {m})") for m in range(2, 13)
    }
    features |= {
        f"weekday_{d}": expr(f"int(dayofweek(flight_date) = {d})") for d in range(2, 8)
    }
    return ["usual", *features], joined.fillna({"usual": 0.0}).withColumns(features)


def cluster_delay_profiles(flights: DataFrame, k: int = 4) -> DataFrame:
    """Cluster origins by their mean morning, midday and evening departure delays.

    `cluster_label` is the smallest origin code in the cluster. Origins missing data for any part
    of the day are dropped.
    """
    day_part_means = (
        avg(when(col("dep_time").between(*time_range), col("dep_delay"))).alias(name)
        for name, time_range in DAY_PARTS.items()
    )
    profiles = materialize(
        flights.groupBy("origin").agg(*day_part_means).dropna(), "delay-profiles"
    )
    clustered = k_means(profiles, list(DAY_PARTS), k)
    labels = clustered.groupBy("cluster").agg(F.min("origin").alias("cluster_label"))
    return lookup_join(clustered, labels, ["cluster"]).drop("cluster")
