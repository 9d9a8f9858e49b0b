"""Test reading and writing result files and loading them into serving tables."""

import datetime

import pytest

from airtally import catalog
from airtally.jobs import loader, serving
from airtally.jobs.loader import LoadReport
from airtally.schema import (
    LOAD_LINE_SCHEMA,
    LOAD_RUN_SCHEMA,
    ROUTE_REQUEST_SCHEMA,
    to_ddl,
)
from airtally.sources.results import read_result, write_result
from tests.support import create_df, collect_sorted_rows, write_text

ROUTE_DELAY_TABLE = catalog.ROUTE_DELAY.table


def test_results_round_trip_through_text_files(spark, tmp_path):
    rows = [("A", "B", 1 / 3), ("X-9", "C", -1e-5)]
    means_df = create_df(spark, rows, "a string, b string, mean double")

    result_dir = write_result(means_df, ["a", "b"], "mean", str(tmp_path))

    assert collect_sorted_rows(read_result(spark, result_dir, numeric=True)) == [
        ("A_B", 1 / 3),
        ("X-9_C", -1e-5),
    ]
    assert collect_sorted_rows(read_result(spark, result_dir)) == [
        ("A_B", str(1 / 3)),
        ("X-9_C", "-1.0E-5"),
    ]


def test_load_upserts_unless_truncate_is_set(store, tmp_path):
    def load(dir_name, truncate=False):
        return loader.load_result(
            store, str(tmp_path / dir_name), ROUTE_DELAY_TABLE.name, truncate
        )

    write_text(tmp_path / "first/a", ["A_B\t1", "A_B\t2", "C_D 3", "E_F\t0"])
    write_text(tmp_path / "first/b", ["E_F\t4", "A_B\tn/a", "G_H", ""])
    write_text(tmp_path / "second/a", [" C_D  5e0 "])

    assert load("first") == LoadReport(inserted=5, rejected=3)
    assert load("second") == LoadReport(inserted=1)
    assert collect_sorted_rows(store.read(ROUTE_DELAY_TABLE)) == [
        ("A", "B", 2.0),
        ("C", "D", 5.0),
        ("E", "F", 4.0),
    ]
    load("second", truncate=True)
    assert collect_sorted_rows(store.read(ROUTE_DELAY_TABLE)) == [("C", "D", 5.0)]


def test_lookup_returns_rows_from_loaded_table(spark, store, tmp_path):
    question = catalog.CARRIERS_BY_ROUTE
    write_text(tmp_path / "in/a", ["BOS_ATL\tN0~(1)=-1.50  broken AA=2"])

    loader.load_result(store, str(tmp_path / "in"), question.table.name)

    actual_df = serving.lookup(
        store,
        question,
        create_df(spark, [(1, "bos", "atl")], to_ddl(ROUTE_REQUEST_SCHEMA)),
    )
    assert [row[3:] for row in collect_sorted_rows(actual_df)] == [
        (1, "N0", -1.5),
        (3, "AA", 2.0),
    ]


def test_load_rejects_unsupported_table(store, tmp_path):
    with pytest.raises(ValueError, match="Cannot load"):
        loader.load_result(store, str(tmp_path), catalog.TRIPS.name)


def test_runs_apply_in_timestamp_order_and_replaying_latest_is_idempotent(spark, store):
    def make_timestamp(hour):
        return datetime.datetime(2009, 3, 1, hour, tzinfo=datetime.UTC)

    schedule = [
        (1, False, make_timestamp(9)),
        (2, True, make_timestamp(8)),
        (3, False, make_timestamp(7)),
        (4, False, make_timestamp(8)),
    ]
    runs_df = create_df(
        spark,
        [(load_id, ROUTE_DELAY_TABLE.name, *run) for load_id, *run in schedule],
        to_ddl(LOAD_RUN_SCHEMA),
    )
    line_rows = [
        (1, 1, "A_B 1"),
        (3, 1, "GONE 3"),
        (4, 1, "A_B 4"),
        (4, 2, "C 4"),
        (9, 1, "NO_RUN 9"),
    ]
    lines_df = create_df(spark, line_rows, to_ddl(LOAD_LINE_SCHEMA))
    expected = [
        (ROUTE_DELAY_TABLE.name, "A_B", None, 1.0, 1),
        (ROUTE_DELAY_TABLE.name, "C", None, 4.0, 4),
    ]

    assert loader.load_runs(store, runs_df, lines_df) == {
        ROUTE_DELAY_TABLE.name: LoadReport(inserted=4)
    }
    assert collect_sorted_rows(loader.read_loaded_rows(store)) == expected
    loader.load_runs(store, runs_df.filter("load_id = 1"), lines_df)
    assert collect_sorted_rows(loader.read_loaded_rows(store)) == expected


def test_dropping_invalid_ranking_items_preserves_positions(spark):
    target_tables = [
        "top_carriers_by_route",
        "top_carriers_by_origin",
        "arrival_delay_by_route",
    ]
    runs_df = create_df(
        spark,
        [(*run, False, None) for run in enumerate(target_tables)],
        to_ddl(LOAD_RUN_SCHEMA),
    )
    # Synthetic lines, deliberately malformed.
    line_rows = [
        (0, 1, " a_B_c\t=1 x=1=2  N0~(1)=1e1 y=NaN z w=-.5 "),
        (0, 2, "AB k=2"),
        (0, 3, "A_B"),
    ]
    line_rows += [(1, 1, "A_B k=3"), (2, 1, "A_B k=4")]

    assert collect_sorted_rows(
        loader.parse_ranking_items(
            runs_df, create_df(spark, line_rows, to_ddl(LOAD_LINE_SCHEMA))
        )
    ) == [
        (0, 1, 3, "a", "B_c", "N0~(1)", "N0", 10.0),
        (0, 1, 6, "a", "B_c", "w", "w", -0.5),
        (0, 2, 1, "AB", None, "k", "k", 2.0),
        (1, 1, 1, "A_B", None, "k", "k", 3.0),
    ]
