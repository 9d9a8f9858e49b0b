"""Test the catalog questions on a small flight dataset against hand-computed results."""

import datetime
from dataclasses import replace

import pytest

from airtally import catalog
from airtally.jobs import batch, incremental, serving
from airtally.operators.aggregates import merge_partials, partial_sums
from airtally.plans import itineraries, punctuality
from airtally.plans.itineraries import Legs
from airtally.plans.trips import to_trips
from airtally.schema import ORIGIN_REQUEST_SCHEMA, TRIP_REQUEST_SCHEMA, to_ddl
from airtally.sources.lines import read_lines, stream_lines
from airtally.sources.tables import TableStore
from airtally.streaming import questions as streamed
from airtally.streaming.runner import StreamOptions
from tests.support import (
    EDGE_CASE_LINES,
    create_flights_df,
    create_df,
    create_lines_df,
    collect_sorted_rows,
    read_text_lines,
    write_text,
)

JANUARY_30 = datetime.date(2008, 1, 30)
FEBRUARY_1 = datetime.date(2008, 2, 1)


@pytest.fixture
def source(tmp_path) -> str:
    write_text(tmp_path / "in/edge.txt", EDGE_CASE_LINES)
    return str(tmp_path / "in")


def test_all_questions_write_their_result_files(source, store, tmp_path):
    outcomes = batch.run_questions(["all"], source, str(tmp_path), store, n=2)

    def read_result(name):
        return read_text_lines(tmp_path / name / "lines")

    assert [(o.question, o.error) for o in outcomes] == [
        (n, None) for n in catalog.QUESTION_NAMES
    ]
    assert read_result("top_airports") == ["ATL\t8", "LAX\t4"]
    assert read_result("top_carriers") == ["DL\t0.75", "AA\t4.0"]
    assert sorted(read_result("weekday_delay")) == [
        "2\t-2.0",
        f"3\t{-12.5 / 3}",
        f"5\t{38 / 3}",
    ]
    expected_by_origin = ["ATL\tDL=0.0 AA=2.5", "BOS\tUA=-9.0 DL=-2.0"]
    assert sorted(read_result("top_carriers_by_origin")) == expected_by_origin
    assert sorted(read_result("top_destinations_by_origin")) == [
        f"ATL\tLAX={9.5 / 3}",
        "BOS\tATL=-1.25",
    ]
    assert "ATL_LAX\tAA=4.0 DL=4.0" in read_result("top_carriers_by_route")
    assert sorted(read_result("route_delay")) == [
        f"ATL_LAX\t{38 / 3}",
        "BOS_ATL\t-3.625",
    ]
    assert "ATL_LAX_2008-02-01_1800\t17.0" in read_result("trips")
    assert collect_sorted_rows(store.read(catalog.TOP_AIRPORTS.table)) == [
        ("ATL", 8),
        ("BOS", 4),
        ("LAX", 4),
    ]
    assert ("ATL", "LAX", FEBRUARY_1, 1800, 4) in collect_sorted_rows(
        store.read(catalog.TRIPS)
    )


def test_rerun_overwrites_result_and_table(source, store, tmp_path):
    write_text(tmp_path / "in/other.txt", ["2008 1 1 2 AA SEA SFO 0700 1 2 "])

    batch.run_questions(["route_delay"], source, str(tmp_path), store)
    batch.run_questions(["route_delay"], source, str(tmp_path), store, pattern="other*")

    assert read_text_lines(tmp_path / "route_delay/lines") == ["SEA_SFO\t2.0"]
    assert collect_sorted_rows(store.read(catalog.ROUTE_DELAY.table)) == [
        ("SEA", "SFO", 2.0)
    ]


def test_run_on_populated_tables_matches_fresh_run(spark, source, store, tmp_path):
    def read_serving_tables(table_store: TableStore) -> list[list[tuple]]:
        return [
            collect_sorted_rows(table_store.read(spec))
            for spec in catalog.SERVING_TABLES
        ]

    corrected_lines = [EDGE_CASE_LINES[0].replace("10.00", "99"), *EDGE_CASE_LINES[2:]]
    write_text(tmp_path / "corrected/a.txt", corrected_lines)
    fresh_store = TableStore(spark, str(tmp_path / "fresh"))
    batch.run_questions(["all"], source, str(tmp_path), store)
    options = StreamOptions(str(tmp_path / "checkpoint"), drain=True)
    streamed.run_questions(["trips"], stream_lines(spark, source), store, options)

    for table_store in (store, fresh_store):
        batch.run_questions(
            ["all"], str(tmp_path / "corrected"), str(tmp_path), table_store
        )

    assert read_serving_tables(store) == read_serving_tables(fresh_store)
    assert ("BOS", "ATL", JANUARY_30, 700, 99) in read_serving_tables(store)[-1]


@pytest.mark.parametrize("names", [[], ["all", "best_snacks"]])
def test_unknown_questions_are_rejected(source, store, tmp_path, names):
    with pytest.raises(ValueError, match="choose from"):
        batch.run_questions(names, source, str(tmp_path), store)


def test_question_failure_is_reported_and_isolated(
    source, store, tmp_path, monkeypatch
):
    failing_question = replace(
        catalog.WEEKDAY_DELAY,
        plan=lambda flights_df: flights_df.select("no_such_column"),
    )
    monkeypatch.setattr(
        catalog, "AGGREGATE_QUESTIONS", (failing_question, catalog.ROUTE_DELAY)
    )

    outcomes = batch.run_questions(
        ["weekday_delay", "route_delay"], source, str(tmp_path), store
    )

    assert [outcome.error is None for outcome in outcomes] == [False, True]
    assert store.read(catalog.ROUTE_DELAY.table).count() == 2
    with pytest.raises(ExceptionGroup, match="weekday_delay"):
        batch.raise_failures(outcomes)


def test_unreadable_input_fails_all_questions_and_preserves_tables(
    source, store, tmp_path
):
    batch.run_questions(["route_delay"], source, str(tmp_path), store)
    # Deliberately corrupt gzip file.
    (tmp_path / "in/more.txt.gz").write_bytes(b"not compressed")

    outcomes = batch.run_questions(["all"], source, str(tmp_path), store)

    assert [o.question for o in outcomes if o.error] == list(catalog.QUESTION_NAMES)
    assert store.read(catalog.ROUTE_DELAY.table).count() == 2


def test_lookups_normalize_keys_and_strip_reused_code_suffixes(spark, store):
    codes = ["N0~(2)", "A=B", "N0"]
    lines = [
        f"2008 1 1 2 {code} BOS ATL 0700 {delay} 0 " for delay, code in enumerate(codes)
    ]
    batch.reload_tables(
        [catalog.CARRIERS_BY_ORIGIN], create_flights_df(spark, lines), store
    )
    requests_df = create_df(
        spark,
        [(1, " bos\n"), (2, "ATL"), (3, None), (4, "")],
        to_ddl(ORIGIN_REQUEST_SCHEMA),
    )

    assert collect_sorted_rows(
        serving.lookup(store, catalog.CARRIERS_BY_ORIGIN, requests_df)
    ) == [
        (1, "BOS", 1, "N0", 0.0),
        (1, "BOS", 2, "A=B", 1.0),
        (1, "BOS", 3, "N0", 2.0),
    ]


@pytest.mark.parametrize(
    ("delay", "second_leg"), [("arrival", (1200, 4)), ("departure", (1800, 0))]
)
def test_noon_departures_qualify_for_both_legs_across_month_boundary(
    spark, delay, second_leg
):
    legs = Legs.of(to_trips(create_flights_df(spark, EDGE_CASE_LINES), delay=delay))
    request_rows = [
        (1, "bos", "atl", "lax", JANUARY_30),
        (2, "SEA", "ATL", "LAX", JANUARY_30),
    ]
    requests_df = create_df(
        spark,
        [*request_rows, (3, "BOS", "ATL", "LAX", None)],
        to_ddl(TRIP_REQUEST_SCHEMA),
    )

    assert collect_sorted_rows(itineraries.plan_trips(legs, requests_df)) == [
        (1, 1200, -2, FEBRUARY_1, *second_leg),
        (2, None, None, FEBRUARY_1, *second_leg),
        (3, None, None, None, None, None),
    ]


def test_min_count_ignores_null_delays(spark):
    route_delay_df = punctuality.route_delay(
        create_flights_df(spark, EDGE_CASE_LINES), min_count=4
    )

    assert collect_sorted_rows(route_delay_df) == [("BOS", "ATL", 4, -3.625)]


def test_merged_partial_aggregates_give_overall_mean(spark):
    split_dfs = (
        create_flights_df(spark, EDGE_CASE_LINES[start::2]) for start in (0, 1)
    )

    partial_dfs = (partial_sums(df, ["carrier"], "arr_delay") for df in split_dfs)
    merged_df = merge_partials(*partial_dfs, ["carrier"])

    assert collect_sorted_rows(merged_df) == [
        ("AA", 12.0, 3, 4.0),
        ("DL", 1.5, 2, 0.75),
        ("UA", 10.0, 2, 5.0),
    ]


def test_retried_merge_does_not_double_count_files(spark, store, tmp_path):
    def run_merge():
        return collect_sorted_rows(
            incremental.merge_delay_files(
                read_lines(spark, str(tmp_path / "in")), store
            )
        )

    write_text(tmp_path / "in/first.txt", EDGE_CASE_LINES[:1])
    assert run_merge() == [("BOS", "ATL", "AA", 0, 1, 10.0, 10.0)]
    write_text(tmp_path / "in/second.txt", EDGE_CASE_LINES[7:])
    assert run_merge() == [("BOS", "ATL", "AA", 1, 1, 8.0, 4.0)]
    assert run_merge() == [("BOS", "ATL", "AA", 2, 0, 8.0, 4.0)]


def test_trip_upsert_is_idempotent(spark, store):
    def create_trips_df(*departures):
        lines = [
            f"2008 1 30 3 AA BOS ATL {dep_time} 0 {delay} "
            for dep_time, delay in departures
        ]
        return batch.parse_arrival_trips(create_lines_df(spark, lines))

    def run_upsert():
        changes_df = incremental.upsert_trips(
            create_trips_df((100, 4), (100, 3), (200, 9), (400, 1)), store
        )
        return [row[3:] for row in collect_sorted_rows(changes_df)]

    batch.load_trips(create_trips_df((100, 5), (200, 5), (300, 5)), store)

    unchanged_rows = [(200, 5, 5, "kept"), (300, 5, 5, "kept")]
    assert run_upsert() == [
        (100, 5, 3, "lowered"),
        *unchanged_rows,
        (400, None, 1, "inserted"),
    ]
    assert run_upsert() == [(100, 3, 3, "kept"), *unchanged_rows, (400, 1, 1, "kept")]
