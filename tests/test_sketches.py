"""Tests comparing exact percentiles and sketch estimates with results computed from the raw data."""

import math
import random

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from airtally.operators.quantiles import exact_percentiles
from airtally.plans import sketches
from airtally.queries import estimates, sql
from tests import brute_force
from tests.support import create_df, collect_sorted_rows, run_duckdb_sql


def test_exact_percentiles_handle_arbitrary_doubles(spark):
    rng = random.Random(3)
    groups = {
        "smooth": [rng.gauss(0, 30) for _ in range(1999)],
        "one band": [1000 + rng.random() / 1000 for _ in range(100)],
        "extremes": [-1e308, -1e-300, 0.0, 0.0, 5e-324, 1e308],
        "single": [-3.25],
    }
    percentiles = (1, 25, 50, 99, 100)
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]

    result_df = exact_percentiles(
        create_df(spark, rows, "key string, v double"), ["key"], "v", percentiles
    )

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in percentiles),
        )
        for key, group in groups.items()
    )


def test_route_quantiles_are_within_error_bounds(spark, odd_dir):
    arrivals_sql = sql.drop_null_rows(sql.FLIGHTS, "origin, dest, arr_delay")
    route_delays_sql = (
        f"SELECT origin, dest, list(arr_delay) FROM {arrivals_sql} GROUP BY ALL"
    )
    _, route_rows = run_duckdb_sql(odd_dir, route_delays_sql)
    delays_by_route = {(origin, dest): values for origin, dest, values in route_rows}

    actual = collect_sorted_rows(estimates.approx_route_delay_quantiles(spark, odd_dir))

    assert {row[:2]: row[2] for row in actual} == {
        route: len(v) for route, v in delays_by_route.items()
    }
    for origin, dest, _, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert brute_force.is_approx_quantile(
                estimate, delays_by_route[origin, dest], probability, 0.005
            )


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_distinct_service_estimates_are_within_five_percent(spark, data_dir):
    _, exact_counts = run_duckdb_sql(
        data_dir,
        f"""SELECT origin, coalesce(flight_year::VARCHAR, 'all'),
                   count(DISTINCT (carrier, dest, dep_time))
            FROM {sql.drop_null_rows(sql.FLIGHTS, "flight_year, origin, carrier, dest, dep_time")}
            GROUP BY GROUPING SETS ((origin, flight_year), (origin))""",
    )

    actual = collect_sorted_rows(estimates.approx_distinct_services(spark, data_dir))

    assert actual == [
        (*key, pytest.approx(count, rel=0.05, abs=2))
        for *key, count in collect_sorted_rows(exact_counts)
    ]


def assert_heavy_hitters(
    result_df, exact_counts: dict[tuple[str, str], int], total_flights: int
) -> None:
    reported = {(row.origin, row.dest): row for row in result_df.collect()}
    assert {
        route for route, count in exact_counts.items() if count >= 0.001 * total_flights
    } <= set(reported)
    for route, row in reported.items():
        assert exact_counts[route] >= 0.0008 * total_flights
        assert abs(row.flight_estimate - exact_counts[route]) <= 0.0002 * total_flights
        assert row.total_flights == total_flights


def test_busiest_route_estimates_are_within_error_bounds(spark, data_dir):
    flights_sql = sql.drop_null_rows(sql.FLIGHTS, "origin, dest")
    _, route_rows = run_duckdb_sql(
        data_dir, f"SELECT origin, dest, count(*) FROM {flights_sql} GROUP BY ALL"
    )
    exact_counts = {(origin, dest): count for origin, dest, count in route_rows}

    assert_heavy_hitters(
        estimates.approx_busiest_routes(spark, data_dir),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_busiest_routes_when_cardinality_exceeds_sketch_capacity(spark):
    total_flights = 400_000
    # Half the flights have a unique route; the rest share routes of steadily increasing frequency.
    dest = when(col("id") % 2 == 0, floor(sqrt("id"))).otherwise(-col("id"))
    flights_df = spark.range(total_flights, numPartitions=5).select(
        lit("1:a").alias("origin"), dest.cast("string").alias("dest")
    )
    repeated_routes = (
        flights_df.groupBy("origin", "dest").count().filter("count > 1").collect()
    )
    exact_counts = {(origin, dest): count for origin, dest, count in repeated_routes}

    assert max(exact_counts.values()) > 0.0015 * total_flights
    assert_heavy_hitters(
        sketches.estimate_busiest_routes(flights_df), exact_counts, total_flights
    )
