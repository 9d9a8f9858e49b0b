"""Tests for report tie-breaking and boundaries, using synthetic flights and hand-computed results."""

from datetime import date

import pytest

from airtally.plans import airports, carriers, quality, routes
from airtally.schema import ROUTE_REQUEST_SCHEMA, to_ddl
from tests.support import (
    create_flights_df,
    create_df,
    create_lines_df,
    collect_sorted_rows,
)


def build_flight_line(
    flight_date="2008 1 1", carrier="AA", route="A B", time=800, dep="", arr=""
) -> str:
    return f"{flight_date} 1 {carrier} {route} {time} {dep} {arr} "


@pytest.fixture
def flights(spark):
    return lambda *lines: create_flights_df(spark, lines)


def test_thirty_minute_congestion_window_spans_midnight(flights):
    result_df = airports.compute_delay_by_congestion(
        flights(
            build_flight_line("2008 1 2", time=2330, dep=4),
            build_flight_line("2008 1 2", time=2400),
            build_flight_line("2008 1 3", time=30, dep=8),
            build_flight_line("2008 1 3", time=101, dep=1),
            build_flight_line("2008 1 3", time=75, dep=99),
            *[build_flight_line(route="C B", dep=2)] * 2,
        )
    )

    assert collect_sorted_rows(result_df) == [
        ("A", 0, 1, 1.0),
        ("A", 1, 2, 6.0),
        ("A", 2, 1, None),
        ("C", 1, 2, 2.0),
    ]


def test_disruption_ends_on_low_delay_or_missing_day(flights):
    delays_by_day = {
        "2 28": [15],
        "2 29": [0, 45],
        "3 1": [14.75],
        "3 2": [20],
        "3 4": [30],
    }
    lines = [
        build_flight_line(f"2008 {day}", dep=delay)
        for day, delays in delays_by_day.items()
        for delay in delays
    ]

    assert collect_sorted_rows(airports.find_disruption_periods(flights(*lines))) == [
        ("A", date(2008, 2, 28), date(2008, 2, 29), 2, 3, 20.0),
        ("A", date(2008, 3, 2), date(2008, 3, 2), 1, 1, 20.0),
        ("A", date(2008, 3, 4), date(2008, 3, 4), 1, 1, 30.0),
    ]


def test_scorecard_counts_incomplete_flights_and_breaks_ties_by_carrier_code(flights):
    result_df = airports.build_scorecard(
        flights(
            build_flight_line(carrier="UA", dep=2, arr=6),
            build_flight_line(carrier="DL", dep=4),
            build_flight_line(carrier="", route="A A", arr=1),
            build_flight_line(carrier="", route="A "),
        )
    )

    assert collect_sorted_rows(result_df) == [
        ("A", 4, 1, 2, 3.0, 1.0, "DL", 0.25),
        ("B", 0, 2, 0, None, 6.0, None, None),
    ]


def test_monthly_trend_spans_year_boundary_but_not_missing_months(flights):
    monthly_delays = [("2007 12", 8), ("2008 1", 1), ("2008 1", 3), ("2008 3", 11)]
    lines = [
        build_flight_line(f"{month} 5", arr=delay) for month, delay in monthly_delays
    ]

    assert collect_sorted_rows(
        carriers.compute_monthly_trend(
            flights(*lines, build_flight_line(carrier="A", arr=2))
        )
    ) == [
        ("A", date(2008, 1, 1), 2.0, 1, None, 2.0),
        ("AA", date(2007, 12, 1), 8.0, 1, None, 8.0),
        ("AA", date(2008, 1, 1), 2.0, 2, 8.0, 2.0),
        ("AA", date(2008, 3, 1), 11.0, 1, None, 5.0),
    ]


def test_carrier_comparison_weights_markets_equally_and_excludes_ties_from_wins(
    flights,
):
    aa_lines = [
        build_flight_line(arr=0),
        build_flight_line(arr=4),
        build_flight_line("2008 2 1", arr=10),
        build_flight_line("2007 1 1", arr=99),
    ]
    dl_lines = [
        build_flight_line(carrier="DL", arr=2),
        build_flight_line("2008 2 29", "DL", arr=4),
    ]

    result_df = carriers.compare_carrier_pairs(
        flights(
            *aa_lines, *dl_lines, build_flight_line(carrier="UA", route="B A", arr=0)
        )
    )

    assert collect_sorted_rows(result_df) == [("AA", "DL", 2, 0, 1, 6.0, 3.0)]


def test_rolling_window_covers_thirty_calendar_days(flights):
    delays = [(1, 9), (1, 3), (30, 0), (31, 2)]
    lines = [build_flight_line(f"2008 1 {day}", arr=delay) for day, delay in delays]

    assert collect_sorted_rows(routes.compute_rolling_delay(flights(*lines))) == [
        ("A", "B", date(2008, 1, 1), 2, 6.0),
        ("A", "B", date(2008, 1, 30), 3, 4.0),
        ("A", "B", date(2008, 1, 31), 2, 1.0),
    ]


def test_outliers_strictly_exceed_upper_fence_on_routes_with_at_least_100_flights(
    flights,
):
    delays = [0] * 25 + [10] * 50 + [20] * 22 + [40, 40.25, 40.25]
    lines = [build_flight_line(arr=delay) for delay in delays]
    low_volume_lines = [
        build_flight_line(route="B A", arr=delay) for delay in [*delays[2:], 999]
    ]

    result_df = routes.find_delay_outliers(flights(*lines, *low_volume_lines))

    assert (
        collect_sorted_rows(result_df)
        == [("A", "B", "AA", 2008, 1, 1, 800, 40.25, 40.0)] * 2
    )


def test_route_with_only_cancelled_flights_is_unserved(spark, flights):
    served_lines = [
        build_flight_line(route=route, arr=0)
        for route in ("A B", "A B", "B C", "A D", "D C", "B A")
    ]
    requested_routes = [
        ("a ", "c"),
        ("A", "C"),
        ("A", "B"),
        ("A", "A"),
        ("C", "A"),
        (" ", "C"),
        (None, "C"),
    ]
    requests_df = create_df(
        spark,
        [(n, *route) for n, route in enumerate(requested_routes)],
        to_ddl(ROUTE_REQUEST_SCHEMA),
    )

    result_df = routes.find_unserved_demand(
        flights(*served_lines, build_flight_line(route="A C")), requests_df
    )

    assert collect_sorted_rows(result_df) == [
        ("A", "A", 1, 1),
        ("A", "C", 2, 2),
        ("C", "A", 1, 0),
    ]


def test_delivery_audit_matches_on_exact_text(spark):
    published_df = create_lines_df(spark, ["same", "a ", "a ", "", "b"])
    messages_df = create_lines_df(spark, ["same", "a ", "A ", None, "b", "b"])

    assert collect_sorted_rows(
        quality.audit_message_delivery(published_df, messages_df)
    ) == [
        ("", 1, 0, "lost"),
        ("A ", 0, 1, "unexpected"),
        ("a ", 2, 1, "lost"),
        ("b", 1, 2, "repeated"),
    ]
