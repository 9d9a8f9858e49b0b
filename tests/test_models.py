"""Test models against exact solutions where available, otherwise by accuracy on held-out flights."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, pmod, xxhash64

from airtally.operators.clustering import k_means, refine_centroids
from airtally.plans import models, punctuality
from airtally.plans.flights import with_date
from airtally.queries import estimates, sql
from airtally.queries.dataset import Dataset
from airtally.schema import CODE_FIELDS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_flights_df,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_effects_match_exact_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = "carrier, origin, dep_delay"
    _, flights = run_duckdb_sql(
        data_dir, f"SELECT {columns} FROM {sql.drop_null_rows(sql.FLIGHTS, columns)}"
    )

    actual_df = estimates.carrier_airport_effects(spark, data_dir)

    assert_same_rows(actual_df, brute_force.fit_ridge_effects(flights, penalty=100))


def test_effects_with_single_flight(spark):
    actual_df = models.estimate_carrier_airport_effects(
        create_flights_df(spark, ["2008 1 1 2 AA AA ATL 0700 4 0 "])
    )

    assert collect_sorted_rows(actual_df) == [
        ("carrier", "AA", 1, 4.0),
        ("origin", "AA", 1, 4.0),
    ]


def test_late_arrival_model_beats_base_rate_baseline(spark, data_root):
    flights_df = Dataset(spark, str(data_root / "sf0.01")).flights()

    backtest = models.backtest_late_arrivals(flights_df, 2008)

    likelihoods = [
        p if is_late else 1 - p for *_, is_late, p in backtest.predictions.collect()
    ]
    assert backtest.errors["model"] == pytest.approx(-fmean(map(math.log, likelihoods)))
    assert backtest.errors["model"] <= 0.98 * backtest.errors["training_share"]


def test_late_arrival_predictions_cover_all_flights_without_target_leakage(
    spark, odd_dir
):
    valid_flights_sql = sql.drop_null_rows(
        sql.FLIGHTS, "carrier, origin, dest, arr_delay, flight_date"
    )
    _, expected = run_duckdb_sql(
        odd_dir,
        f"""SELECT carrier, origin, dest, flight_date, dep_time, arr_delay >= 15 FROM {valid_flights_sql}
            WHERE flight_year >= 2008 AND dep_time BETWEEN 0 AND 2400""",
    )
    perturbed_delay = expr("arr_delay + if(flight_year >= 2008, 500, 0)")
    perturbed_df = (
        Dataset(spark, odd_dir).flights().withColumn("arr_delay", perturbed_delay)
    )

    predictions_df = estimates.late_arrival_classifier(spark, odd_dir)

    assert_same_rows(predictions_df.drop("probability"), expected)
    assert all(0 < row.probability < 1 for row in predictions_df.collect())
    perturbed_predictions_df = models.backtest_late_arrivals(
        perturbed_df, 2008
    ).predictions
    assert_same_rows(
        perturbed_predictions_df.drop("late"),
        predictions_df.drop("late"),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(("training", "probability"), [(0, 0.5), (2, 0.25)])
def test_late_arrival_model_without_positive_training_examples(
    spark, training, probability
):
    lines = ["2007 1 1 1 AA BOS ATL 0700 0 0 "] * training + [
        "2008 1 1 2 DL SEA SFO 2400 0 15 "
    ]

    predictions_df = models.backtest_late_arrivals(
        create_flights_df(spark, lines), 2008
    ).predictions

    assert [row[-2:] for row in collect_sorted_rows(predictions_df)] == [
        (True, probability)
    ]


def test_forecast_beats_both_baselines(spark, data_root):
    flights_df = Dataset(spark, str(data_root / "sf0.1")).flights()

    backtest = models.backtest_delay_forecast(flights_df, 2008)

    counts, actual, forecast = np.array(
        [row[2:] for row in backtest.predictions.collect()]
    ).T
    errors = backtest.errors
    assert errors["model"] == pytest.approx(
        np.average((forecast - actual) ** 2, weights=counts)
    )
    assert errors["model"] <= 0.97 * min(
        errors["previous_day"], errors["training_mean"]
    )


def test_forecasts_cover_all_days_with_prior_day_data_without_lookahead(spark, odd_dir):
    _, expected = run_duckdb_sql(
        odd_dir,
        f"""WITH days AS {sql.mean_delay_by(sql.FLIGHTS, "origin, flight_date", "dep_delay")}
            SELECT d.* FROM days d JOIN days p
            ON p.origin = d.origin AND p.flight_date + 1 = d.flight_date
            WHERE year(d.flight_date) >= 2008""",
    )
    perturbed_delay = expr("dep_delay + if(flight_date >= '2008-02-28', 500, 0)")
    perturbed_df = with_date(Dataset(spark, odd_dir).flights()).withColumn(
        "dep_delay", perturbed_delay
    )

    def filter_through_cutoff(df):
        return df.filter("flight_date <= '2008-02-28'").drop("actual")

    predictions_df = estimates.airport_delay_forecast(spark, odd_dir)

    assert_same_rows(predictions_df.drop("forecast"), expected)
    assert all(math.isfinite(row.forecast) for row in predictions_df.collect())
    perturbed_predictions_df = models.backtest_delay_forecast(
        perturbed_df, 2008
    ).predictions
    assert_same_rows(
        filter_through_cutoff(perturbed_predictions_df),
        filter_through_cutoff(predictions_df),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("first_day", [30, 31])
def test_forecast_with_minimal_training_data(spark, first_day):
    lines = [f"2007 12 {day} 1 AA BOS ATL 0700 3 0 " for day in range(first_day, 32)]
    flights_df = create_flights_df(spark, [*lines, "2008 1 1 2 AA BOS ATL 0700 9 0 "])

    predictions_df = models.backtest_delay_forecast(flights_df, 2008).predictions

    assert [row[2:] for row in collect_sorted_rows(predictions_df)] == [(1, 9.0, 3.0)]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_every_airport_is_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, expected_profiles = run_duckdb_sql(
        data_dir,
        f"""SELECT origin, avg(dep_delay) FILTER (dep_time BETWEEN 0 AND 1099) AS a,
                   avg(dep_delay) FILTER (dep_time BETWEEN 1100 AND 1699) AS b,
                   avg(dep_delay) FILTER (dep_time BETWEEN 1700 AND 2400) AS c
            FROM {sql.drop_null_rows(sql.FLIGHTS, "origin")}
            GROUP BY origin HAVING a + b + c IS NOT NULL""",
    )

    actual = collect_sorted_rows(estimates.airport_delay_clusters(spark, data_dir))

    assert_same_rows([row[:4] for row in actual], expected_profiles)
    clusters = defaultdict(dict)
    for origin, *profile, label in actual:
        clusters[label][origin] = profile
    centroids = {
        label: np.mean(list(clusters[label].values()), axis=0) for label in clusters
    }
    assert len(clusters) == 4
    assert all(label == min(members) for label, members in clusters.items())
    for _, *profile, label in actual:
        min_distance = min(
            math.dist(profile, centroid) for centroid in centroids.values()
        )
        assert math.dist(profile, centroids[label]) <= min_distance + 1e-6


def test_duplicate_points_share_a_cluster_when_k_exceeds_distinct_points(spark):
    points_df = create_df(spark, [(0.1,), (0.1,), (0.1,), (7.0,), (7.0,)], "x double")

    assert (
        k_means(points_df, ["x"], k=4).distinct().select("cluster").distinct().count()
        == 2
    )


def test_refine_centroids_reseeds_empty_clusters(spark):
    points_df = create_df(
        spark, [(0.0,), (1.0,), (10.0,), (11.0,), (30.0,)], "x double"
    )

    assert sorted(refine_centroids(points_df, ["x"], 3, [[5.0], [-99.0], [99.0]])) == [
        [0.5],
        [10.5],
        [30.0],
    ]


def test_unflown_route_estimates_beat_route_mean_baseline(spark, data_root):
    flights_df = Dataset(spark, str(data_root / "sf0.1")).flights()
    is_holdout = pmod(xxhash64(*CODE_FIELDS), 10) == 0
    train_df = flights_df.filter(~is_holdout)
    holdout_delays_df = punctuality.compute_route_carrier_delay(
        flights_df.filter(is_holdout)
    )
    route_means_df = punctuality.route_delay(train_df).selectExpr(
        "origin", "dest", "mean_delay AS usual"
    )

    predictions_df = models.estimate_unflown_route_delays(train_df).join(
        holdout_delays_df, list(CODE_FIELDS)
    )

    row_count, model_error, baseline_error = (
        predictions_df.join(route_means_df, ["origin", "dest"])
        .selectExpr(
            "count(*)",
            "sum(delay_count * pow(estimated_delay - mean_delay, 2))",
            "sum(delay_count * pow(usual - mean_delay, 2))",
        )
        .first()
    )
    assert row_count > 500
    assert model_error < 0.9 * baseline_error


def test_unflown_routes_connect_to_carrier_network_and_are_ranked_against_incumbents(
    spark,
):
    services = [("GOOD", "A", "B", -10), ("BAD", "A", "B", 50), ("MID", "B", "C", 20)]
    lines = [
        f"2008 1 1 2 {carrier} {origin} {dest} 0700 0 {delay} "
        for carrier, origin, dest, delay in services
    ] * 50
    flights_df = create_flights_df(spark, [*lines, "2008 1 1 2 FAR X Y 0700 0 20 "])

    actual = collect_sorted_rows(
        models.estimate_unflown_route_delays(flights_df).drop("estimated_delay")
    )

    assert actual == [
        ("A", "B", "MID", 2, 2),
        ("B", "C", "BAD", 2, 1),
        ("B", "C", "GOOD", 1, 1),
    ]


def test_effects_converge_above_normal_equation_feature_limit(spark):
    flights_df = spark.range(30_000).selectExpr(
        "string(id % 7) AS carrier",
        "string(id % 4999) AS origin",
        "double(id % 7 * 3 + id % 4999 % 11 + pmod(hash(id), 20)) AS dep_delay",
    )
    global_mean = flights_df.agg(avg("dep_delay")).first()[0]

    effect_rows = models.estimate_carrier_airport_effects(flights_df).collect()

    # At the ridge optimum, each level's residuals sum to the penalty times its effect.
    effects = {
        (row.kind, row.code): row.adjusted_delay - global_mean for row in effect_rows
    }
    residual_sums = defaultdict(float)
    for carrier, origin, delay in flights_df.collect():
        levels = ("carrier", carrier), ("origin", origin)
        for level in levels:
            residual_sums[level] += delay - global_mean - sum(map(effects.get, levels))
    assert {level: residual_sums[level] / 100 for level in effects} == pytest.approx(
        effects, abs=1e-4
    )
