"""Tests for trip planning, using synthetic flights and hand-computed results."""

import datetime

import pytest

from airtally.operators.timetables import (
    WalkConfig,
    build_search_groups,
    compute_walk_costs,
)
from airtally.plans import itineraries, journeys
from airtally.plans.itineraries import Legs
from airtally.plans.trips import to_trips
from airtally.schema import TRIP_REQUEST_SCHEMA, to_ddl
from airtally.session import temporary_settings
from tests.support import create_flights_df, create_df, collect_sorted_rows


def may_date(day: int) -> datetime.date:
    return datetime.date(2008, 5, day)


@pytest.fixture
def flights(spark):
    """Return a factory for May 2008 flights from (day, "origin dest", time, arrival delay) tuples."""

    def build_flights(*flight_rows):
        lines = ("2008 5 {} 1 AA {} {} 0 {} ".format(*flight) for flight in flight_rows)
        return create_flights_df(spark, lines)

    return build_flights


@pytest.fixture
def legs(flights):
    return lambda *flight_rows: Legs.of(to_trips(flights(*flight_rows)))


@pytest.fixture
def requests(spark):
    """Return a factory for requests with IDs from 0, given (three one-letter codes, date) pairs."""
    return lambda *request_specs: create_df(
        spark,
        [(n, *codes, date) for n, (codes, date) in enumerate(request_specs)],
        to_ddl(TRIP_REQUEST_SCHEMA),
    )


def test_itineraries_apply_noon_cutoff_two_day_gap_and_tie_breaking(legs):
    first_legs = [
        (1, "A B", 900, 5),
        (1, "A B", 0, 5),
        (1, "C B", 1200, 1),
        (1, "D B", 1201, 0),
    ]
    second_legs = [
        (3, "B A", 2400, -7),
        (3, "B E", 1159, 0),
        (2, "B F", 1500, 0),
        (3, "B G", 2401, 0),
    ]

    assert collect_sorted_rows(
        itineraries.build_itineraries(legs(*first_legs, *second_legs))
    ) == [
        ("A", "B", "A", may_date(1), 0, 5, 2400, -7, -2),
        ("C", "B", "A", may_date(1), 1200, 1, 2400, -7, -6),
    ]


def test_stopover_ties_are_broken_by_lowest_airport_code(legs, requests):
    first_legs = [
        (1, "A B", 800, 9),
        (1, "A C", 800, 1),
        (1, "A D", 800, 20),
        (1, "A E", 800, -50),
    ]
    second_legs = [(3, "B Z", 1800, -4), (3, "C Z", 1800, 4), (3, "D Z", 1800, 0)]
    requests_df = requests(("aDz", may_date(1)), ("ADZ", may_date(2)))

    assert collect_sorted_rows(
        itineraries.find_best_stopovers(legs(*first_legs, *second_legs), requests_df)
    ) == [(0, "B", 5, 3)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_stopovers_match_by_date_and_skip_incomplete_requests(
    spark, legs, broadcast_limit
):
    # With eight shuffle partitions, May 1 and May 9 are processed by the same task.
    flight_rows = [(1, "A B", 800, 1), (3, "B Z", 1800, 2), (3, "B A", 1200, 5)] * 2
    flight_rows += [(9, "A C", 800, 10), (11, "C Z", 1800, 20), (11, "B Z", 1800, -99)]
    flight_rows += [(1, "A ", 800, -99), (3, " Z", 1800, -99)]
    request_rows = [(1, "A", None, "Z", may_date(1))] * 2 + [
        (None, " a", "", "z", may_date(9))
    ]
    request_rows += [
        (2, "A", "B", "A", may_date(1)),
        (3, None, "B", "Z", may_date(1)),
        (4, "A", "B", "", may_date(1)),
    ]
    request_rows += [
        (5, "A", "B", "Z", date)
        for date in (None, datetime.date.min, datetime.date.max)
    ]
    requests_df = create_df(spark, request_rows, to_ddl(TRIP_REQUEST_SCHEMA))

    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = collect_sorted_rows(
            itineraries.find_best_stopovers(legs(*flight_rows), requests_df)
        )
        assert (
            collect_sorted_rows(itineraries.find_best_stopovers(legs(), requests_df))
            == []
        )
        assert (
            collect_sorted_rows(
                itineraries.find_best_stopovers(
                    legs(*flight_rows), requests_df.limit(0)
                )
            )
            == []
        )

    assert actual == [
        (1, "B", 3, 1),
        (1, "B", 3, 1),
        (2, "B", 6, 1),
        (None, "C", 30, 1),
    ]


def test_best_start_date_is_within_three_days_and_prefers_earlier_on_ties(
    legs, requests
):
    delay_by_start_day = {6: -9, 7: 2, 13: 2, 14: -9}
    flight_rows = [
        (day, "A B", 800, delay) for day, delay in delay_by_start_day.items()
    ]
    flight_rows += [(day + 2, "B C", 1800, 1) for day in delay_by_start_day]
    requests_df = requests(
        ("ABC", may_date(10)), ("ABC", may_date(17)), ("ABC", may_date(18))
    )

    assert collect_sorted_rows(
        itineraries.find_best_start_dates(legs(*flight_rows), requests_df)
    ) == [
        (0, may_date(7), 800, 1800, 3),
        (1, may_date(14), 800, 1800, -8),
    ]


def test_next_available_leg_includes_same_day_and_excludes_afternoons(legs, requests):
    available_legs = legs(
        (5, "A B", 1200, 3), (7, "A B", 1201, 0), (9, "A B", 900, 2), (9, "A B", 600, 2)
    )
    dates = [may_date(5), may_date(6), may_date(10), datetime.date(2007, 12, 31), None]

    result_df = itineraries.find_next_available_legs(
        available_legs, requests(*(("ABC", d) for d in dates)), 2008
    )

    assert collect_sorted_rows(result_df) == [
        (0, may_date(5), 0, 1200, 3),
        (1, may_date(9), 3, 600, 2),
        (2, None, None, None, None),
        (3, may_date(5), 126, 1200, 3),
        (4, None, None, None, None),
    ]


def test_longer_journey_is_chosen_when_early_arrivals_reduce_total_delay(
    flights, requests
):
    connecting_flights = [
        (1, "A B", 800, 5),
        (3, "B C", 800, -9),
        (5, "C D", 800, 0),
        (7, "D A", 800, 1),
    ]
    other_flights = [
        (1, "A C", 800, 0),
        (1, "A D", 800, -4),
        (9, "A E", 800, 0),
        (2, "B F", 800, 0),
    ]
    requests_df = requests(*((f"A-{dest}", may_date(1)) for dest in "CDAEFQ"))

    result_df = journeys.find_least_delay_journeys(
        to_trips(flights(*connecting_flights, *other_flights)), requests_df
    )

    assert collect_sorted_rows(result_df) == [(0, -4, 2), (1, -4, 1), (2, -3, 4)]


def test_earliest_arrivals_allow_layovers_and_at_most_one_flight_per_day(
    flights, requests
):
    connecting_flights = [
        (1, "A B", 600, 0),
        (1, "B C", 2000, 0),
        (4, "B C", 800, 0),
        (7, "C D", 800, 0),
    ]
    other_flights = [
        (7, "A D", 800, 0),
        (8, "A E", 800, 0),
        (2, "B A", 800, 0),
        (2, "A F", 800, ""),
    ]
    requests_df = requests(*((f"A-{dest}", may_date(1)) for dest in "BCDEAF"))

    result_df = journeys.find_earliest_arrivals(
        flights(*connecting_flights, *other_flights), requests_df
    )

    assert collect_sorted_rows(result_df) == [
        (0, may_date(1), 1),
        (1, may_date(4), 2),
        (2, may_date(7), 1),
    ]


def test_search_groups_split_busy_week_and_filter_out_unknown_airports(spark):
    cycle_edges = [(f"N{n}", f"N{(n + 1) % 40}", may_date(1), n) for n in range(40)]
    valid_requests = [
        (src, dst, may_date(1)) for src, *_ in cycle_edges for dst, *_ in cycle_edges
    ]
    invalid_requests = [(f"typo {n}", "N1", may_date(1)) for n in range(500)]
    edges_df = create_df(
        spark, cycle_edges, "src string, dst string, day date, cost int"
    )
    requests_df = create_df(
        spark, valid_requests + invalid_requests, "src string, dst string, day date"
    )

    groups_df = build_search_groups(
        requests_df, edges_df, WalkConfig(1), source_groups=4
    ).filter("cost IS NULL")
    group_sizes = [
        row["count"]
        for row in groups_df.groupBy("week", "source_group").count().collect()
    ]

    assert len(group_sizes) == 4 and sum(group_sizes) == len(valid_requests)
    reachable_df = compute_walk_costs(requests_df, edges_df, WalkConfig(1)).filter(
        "costs[0] IS NOT NULL"
    )
    assert collect_sorted_rows(reachable_df) == collect_sorted_rows(
        (*edge[:3], [edge[3]]) for edge in cycle_edges
    )
