"""Tests for streaming jobs across micro-batches, restarts and replays."""

import datetime
import threading
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import collect_list

from airtally import catalog
from airtally.jobs import batch, serving
from airtally.plans import punctuality
from airtally.plans.flights import parse_flights
from airtally.plans.trips import to_trips
from airtally.queries import streams
from airtally.queries.dataset import Dataset, Workspace
from airtally.schema import MESSAGE_SCHEMA, TRIP_REQUEST_SCHEMA, to_ddl
from airtally.sources.lines import stream_lines
from airtally.sources.topic import FolderTopic
from airtally.streaming import changes, delays, ingest, monitoring, questions, requests
from airtally.streaming.runner import StreamOptions, start_foreach_batch, await_queries
from tests import brute_force
from tests.replay import replay
from tests.support import (
    EDGE_CASE_LINES,
    assert_same_rows,
    build_csv_text,
    create_flights_df,
    create_df,
    collect_sorted_rows,
    run_duckdb_sql,
    set_mtime,
    write_text,
    build_zip_archive,
)


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoints"), drain=True, state_partitions=2)


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def odd(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


def delete_last_commits(options: StreamOptions) -> None:
    """Delete each checkpoint's last commit to simulate a crash after a batch's output was written."""
    for commits_dir in Path(options.checkpoint).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_crashes(odd, topic, options):
    """Run a job on half of the edge-case messages, simulate a crash, and resume on the full set."""

    def run(start_query) -> None:
        for messages in replay(odd.read("flight_messages"), topic, steps=2):
            if query := start_query(messages):
                await_queries([query], options)
            delete_last_commits(options)

    return run


def assert_matches_sql(result_df, dataset: Dataset, sql: str) -> None:
    columns, expected = run_duckdb_sql(dataset.folder, sql)
    assert_same_rows(result_df.select(*columns), expected)


def test_all_questions_recover_from_crash(run_with_crashes, odd, store, options):
    truncate_options = replace(options, truncate=True)
    run_with_crashes(
        lambda messages: questions.run_questions(
            ["all"], messages, store, truncate_options
        )
    )

    assert_matches_sql(
        serving.compute_control_totals(store), odd, streams.TABLE_TOTALS_SQL
    )
    assert_matches_sql(
        store.read(catalog.CARRIERS_BY_ROUTE.table), odd, streams.CARRIERS_BY_ROUTE_SQL
    )
    assert_matches_sql(store.read(catalog.TRIPS), odd, streams.TRIPS_TABLE_SQL)


def test_single_question_recovers_from_crash(run_with_crashes, odd, store, options):
    run_with_crashes(
        lambda messages: questions.start_questions(
            [catalog.ROUTE_DELAY], messages, store, options
        )
    )

    assert_matches_sql(
        store.read(catalog.ROUTE_DELAY.table), odd, streams.ROUTE_DELAY_SQL
    )


def test_backfill_is_applied_exactly_once(run_with_crashes, odd, store, options):
    history_df = odd.history_lines()
    run_with_crashes(
        lambda messages: delays.start_backfilled_routes(
            history_df, messages, store, options
        )
    )

    assert_matches_sql(
        store.read(delays.BACKFILLED_ROUTES), odd, streams.BACKFILLED_ROUTES_SQL
    )


def test_deduplication_state_persists_across_topic_replays(
    run_with_crashes, odd, store, options
):
    for _ in range(2):
        run_with_crashes(
            lambda messages: delays.start_deduplicated_carriers(
                messages, store, options
            )
        )

        result_df = store.read(delays.DEDUPLICATED_CARRIERS)
        assert_matches_sql(result_df, odd, streams.DEDUPLICATED_CARRIERS_SQL)


def test_daily_delays_recover_from_crash(run_with_crashes, odd, store, options):
    run_with_crashes(
        lambda messages: delays.start_daily_airports(messages, store, options)
    )

    assert_matches_sql(
        store.read(delays.DAILY_AIRPORTS), odd, streams.DAILY_AIRPORTS_SQL
    )


def test_feed_health_recovers_from_crash(run_with_crashes, odd, store, options):
    run_with_crashes(
        lambda messages: monitoring.start_feed_health(messages, store, options)
    )

    assert_matches_sql(store.read(monitoring.FEED_HEALTH), odd, streams.FEED_HEALTH_SQL)


def test_alerts_are_appended_exactly_once(
    spark, run_with_crashes, odd, store, options, tmp_path
):
    run_with_crashes(
        lambda messages: delays.start_alerts(
            odd.flights(), messages, store, str(tmp_path), options
        )
    )

    assert_matches_sql(
        spark.read.parquet(str(tmp_path / delays.ALERTS_TABLE)),
        odd,
        streams.DELAY_ALERTS_SQL,
    )


def test_running_quantiles_stay_within_error_bounds(
    run_with_crashes, odd, store, options
):
    run_with_crashes(
        lambda messages: delays.start_carrier_quantiles(messages, store, options)
    )

    flights_df = parse_flights(
        odd.read("flight_messages"), ["carrier", "arr_delay"]
    ).dropna()
    delays_by_carrier = dict(
        flights_df.groupBy("carrier").agg(collect_list("arr_delay")).collect()
    )
    actual = collect_sorted_rows(store.read(delays.CARRIER_QUANTILES))
    assert dict(row[:2] for row in actual) == {
        carrier: len(v) for carrier, v in delays_by_carrier.items()
    }
    for carrier, _, p50, p90 in actual:
        assert brute_force.is_approx_quantile(
            p50, delays_by_carrier[carrier], 0.5, 0.02
        )
        assert brute_force.is_approx_quantile(
            p90, delays_by_carrier[carrier], 0.9, 0.02
        )


def test_applying_change_feed_reconstructs_top_carriers(
    run_with_crashes, odd, store, options
):
    run_with_crashes(
        lambda messages: changes.start_ranking_changes(messages, store, options, n=3)
    )

    members = set()
    change_feed = collect_sorted_rows(store.read(changes.RANKING_CHANGES))
    for _, origin, carrier, change, *_ in change_feed:
        assert ((origin, carrier) in members) == (change == "left")
        members ^= {(origin, carrier)}
    top_carriers_df = punctuality.top_carriers_by_origin(
        parse_flights(odd.read("flight_messages")), 3
    )
    assert members == set(
        collect_sorted_rows(top_carriers_df.select("origin", "carrier"))
    )
    assert {(row[0], row[3]) for row in change_feed} == {
        (0, "entered"),
        (1, "entered"),
        (1, "left"),
    }


def write_topic_file(
    path: Path, minute: int, *flights: tuple[str, str, object]
) -> None:
    """Write a topic file of synthetic flights, given as (origin, carrier, delay) tuples."""
    lines = [
        f"2008 1 1 2 {carrier} {origin} ATL 0700 {delay} 0 "
        for origin, carrier, delay in flights
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), path)
    set_mtime(path, datetime.datetime(2009, 3, 2, 12, minute, tzinfo=datetime.UTC))


def test_single_micro_batch_emits_changes_per_file(
    spark, options, tmp_path, monkeypatch
):
    messages_dir = tmp_path / "flight_messages.parquet"
    workspace = Workspace(spark)
    workspace.options = options
    monkeypatch.setattr(streams, "Workspace", lambda _: workspace)
    write_topic_file(
        messages_dir / "z.parquet",
        0,
        *(("BOS", f"C{delay}", delay) for delay in range(11)),
    )
    write_topic_file(messages_dir / "a b+%41é.parquet", 1, ("BOS", "C0", 40))
    write_topic_file(messages_dir / "empty.parquet", 2)
    write_topic_file(messages_dir / "_hidden.parquet", 3, ("BOS", "XX", -99))
    write_topic_file(
        messages_dir / "other.parquet",
        4,
        ("SEA", "AA", 3),
        ("BOS", "C1", "NA"),
        ("", "C1", 1),
    )
    write_topic_file(messages_dir / "back.parquet", 5, ("BOS", "C0", -37))

    change_feed_df = streams.stream_ranking_change_feed(spark, str(tmp_path))

    initial_changes = [
        (0, "BOS", f"C{delay}", "entered", None, delay + 1, float(delay))
        for delay in range(10)
    ]
    later_changes = [
        (1, "BOS", "C0", "left", 1, 11, 20.0),
        (1, "BOS", "C10", "entered", 11, 10, 10.0),
        (3, "SEA", "AA", "entered", None, 1, 3.0),
        (4, "BOS", "C0", "entered", 11, 1, 1.0),
        (4, "BOS", "C10", "left", 10, 11, 10.0),
    ]
    assert collect_sorted_rows(change_feed_df) == collect_sorted_rows(
        initial_changes + later_changes
    )
    assert len(list(Path(options.checkpoint).glob("*/commits/[0-9]*"))) == 1


def test_numbered_stream_change_feed_matches_one_file_per_micro_batch(
    spark, topic, tmp_path
):
    def collect_change_feed(messages, batch_by=None) -> list[tuple]:
        workspace = Workspace(spark)
        workspace.drain(
            changes.start_ranking_changes(
                messages, workspace.store, workspace.options, 1, batch_by
            )
        )
        return collect_sorted_rows(workspace.store.read(changes.RANKING_CHANGES))

    messages_dir = tmp_path / "topic/messages"
    messages_dir.mkdir(parents=True)
    assert collect_change_feed(topic.numbered_stream(), "file_no") == []

    for i in range(4):
        write_topic_file(
            messages_dir / f"{i}.parquet",
            0,
            ("BOS", f"C{i % 2}", 0.1 * -i),
            (f"A{i}", "AA", i),
        )
    numbered_stream = topic.numbered_stream()
    write_topic_file(messages_dir / "late.parquet", 1, ("BOS", "DL", -9))

    actual = collect_change_feed(numbered_stream, "file_no")
    assert actual == collect_change_feed(topic.stream(batch_limit=1))
    assert {row[0] for row in actual} == set(range(5))


def test_trip_requests_are_answered_exactly_once(spark, odd, store, options, tmp_path):
    batch.load_trips(to_trips(odd.flights()), store)
    requests_dir = str(tmp_path / "inbox")

    for predicate in ("request_id < 200", "request_id >= 200"):
        odd.read("trip_requests").filter(predicate).write.parquet(
            requests_dir, mode="append"
        )
        request_stream = spark.readStream.schema(to_ddl(TRIP_REQUEST_SCHEMA)).parquet(
            requests_dir
        )
        await_queries(
            [
                requests.start_trip_answers(
                    request_stream, store, str(tmp_path), options
                )
            ],
            options,
        )
        delete_last_commits(options)

    answers_df = spark.read.parquet(str(tmp_path / requests.ANSWERS_TABLE))
    assert_matches_sql(answers_df, odd, streams.TRIP_ANSWERS_SQL)


@pytest.mark.parametrize("name", ["all", "top_airports", "top_carriers_by_route"])
def test_new_message_upserts_only_affected_keys(spark, store, options, tmp_path, name):
    initial_lines = [*EDGE_CASE_LINES[:-1], "2008 3 1 6 DL SEA SFO 0700 9 9 "]
    for file_index, lines in enumerate(
        [initial_lines, ["2008 3 2 7 AA SEA SFO 0700 1 1 "]]
    ):
        write_text(tmp_path / f"in/{file_index}.txt", lines)
        questions.run_questions(
            [name], stream_lines(spark, str(tmp_path / "in")), store, options
        )

    table_dirs = Path(store.location).iterdir()
    latest_writes = {
        t.name: collect_sorted_rows(spark.read.parquet(str(max(t.glob("writes-*")))))
        for t in table_dirs
    }
    expected = {
        "airport_popularity": [("SEA", 2), ("SFO", 2)],
        "carrier_performance": [("AA", 3.25)],
        "weekday_performance": [(7, 1.0)],
        "top_carriers_by_origin": [("SEA", "AA=1.00 DL=9.00")],
        "top_destinations_by_origin": [("SEA", "SFO=5.00")],
        "top_carriers_by_route": [("SEA", "SFO", "AA=1.00 DL=9.00")],
        "arrival_delay_by_route": [("SEA", "SFO", 5.0)],
        "trips": [
            ("SEA", "SFO", datetime.date(2008, 3, 2), 700, 1, datetime.date(2008, 3, 1))
        ],
    }
    assert len(latest_writes) == (8 if name == "all" else 1)
    assert latest_writes == {table: expected[table] for table in latest_writes}


def test_carrier_can_leave_and_reenter_ranking(spark, store, options, tmp_path):
    def ingest_and_get_ranking(
        filename: str, *delays_by_carrier: tuple[str, float]
    ) -> list[tuple]:
        lines = (
            f"2008 1 1 2 {carrier} BOS ATL 0700 {delay} 0 "
            for carrier, delay in delays_by_carrier
        )
        write_text(tmp_path / "in" / filename, lines)
        stream = stream_lines(spark, str(tmp_path / "in"))
        questions.run_questions(["top_carriers_by_origin"], stream, store, options, n=1)
        return collect_sorted_rows(store.read(catalog.CARRIERS_BY_ORIGIN.table))

    assert ingest_and_get_ranking("1", ("AA", 0.125), ("DL", 5)) == [("BOS", "AA=0.12")]
    assert ingest_and_get_ranking("2", ("AA", 19.875)) == [("BOS", "DL=5.00")]
    assert ingest_and_get_ranking("3", ("DL", 50)) == [("BOS", "AA=10.00")]


@pytest.mark.parametrize(("truncate", "airports"), [(True, 3), (False, 5)])
def test_first_run_respects_truncate_option(
    spark, store, options, tmp_path, truncate, airports
):
    existing_df = create_flights_df(spark, ["2008 1 1 2 AA SEA SFO 0700 1 2 "])
    batch.reload_tables([catalog.TOP_AIRPORTS], existing_df, store)
    batch.load_trips(to_trips(existing_df), store)
    for file_index in range(2):
        write_text(tmp_path / f"in/{file_index}.txt", EDGE_CASE_LINES[file_index::2])

    lines = stream_lines(spark, str(tmp_path / "in"), max_files=1)
    options = replace(options, truncate=truncate)
    questions.run_questions(["top_airports", "trips"], lines, store, options)

    popularity = dict(store.read(catalog.TOP_AIRPORTS.table).collect())
    assert (len(popularity), popularity["ATL"]) == (airports, 8)
    assert collect_sorted_rows(
        store.read(catalog.TRIPS).select("origin").distinct()
    ) == [("ATL",), ("BOS",)]


def test_invalid_trip_lines_are_reported_and_empty_batches_skipped(
    spark, store, options, tmp_path
):
    # Synthetic lines that are intentionally malformed.
    bad_date = "2008 2 30 6 AA BOS ATL 0700 1 1 "
    bad_time = "2008 2 3 7 AA BOS ATL 07:00 1 1 "
    other_year = "2007 2 30 5 AA BOS ATL x 1 1 "
    write_text(tmp_path / "in/a.txt", [bad_date, bad_time, bad_time, other_year])

    questions.run_questions(
        ["trips"], stream_lines(spark, str(tmp_path / "in")), store, options
    )

    rejected = dict(store.read(questions.REJECTED_TRIPS).collect())
    assert rejected == {bad_date: "date", bad_time: "time"}
    assert not Path(store.table(catalog.TRIPS).folder).exists()


def test_live_job_processes_late_input_and_stops_when_idle(
    spark, store, options, tmp_path
):
    write_text(tmp_path / "in/first.txt", EDGE_CASE_LINES[:3])
    write_text(tmp_path / "late.txt", EDGE_CASE_LINES[3:])
    live_options = replace(options, drain=False, interval_seconds=0.3, idle_seconds=3)
    query = questions.start_questions(
        [catalog.TOP_CARRIERS],
        stream_lines(spark, str(tmp_path / "in")),
        store,
        live_options,
    )
    query.processAllAvailable()
    threading.Timer(
        0.5, (tmp_path / "late.txt").rename, [tmp_path / "in/late.txt"]
    ).start()

    await_queries([query], live_options)

    assert not query.isActive
    assert collect_sorted_rows(store.read(catalog.TOP_CARRIERS.table)) == [
        ("AA", 4.0),
        ("DL", 0.75),
        ("UA", 5.0),
    ]


def test_query_failure_stops_other_queries(spark, options, tmp_path):
    def fail(_batch_df, _batch_id):
        raise OSError("disk full")

    write_text(tmp_path / "in/a.txt", EDGE_CASE_LINES)
    lines = stream_lines(spark, str(tmp_path / "in"))
    live_options = replace(options, drain=False, idle_seconds=None)
    healthy_query = start_foreach_batch(
        "sound", lines, "append", lambda *_: None, live_options
    )

    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries(
            [
                healthy_query,
                start_foreach_batch("failing", lines, "append", fail, live_options),
            ],
            live_options,
        )
    assert not healthy_query.isActive
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_message_merges_two_sessions(spark, topic, store, options):
    start_time = datetime.datetime(2009, 3, 2, 9, tzinfo=datetime.UTC)

    def ingest_and_get_session_sizes(*offsets_seconds: float) -> list[int]:
        messages = [
            (0, 0, start_time + datetime.timedelta(seconds=s), None, None)
            for s in offsets_seconds
        ]
        topic.append(create_df(spark, messages, to_ddl(MESSAGE_SCHEMA)))
        await_queries(
            [monitoring.start_feed_activity(topic.stream(), store, options)], options
        )
        return [
            session[-1]
            for session in sorted(monitoring.compute_feed_sessions(store).collect())
        ]

    assert ingest_and_get_session_sizes(10, 70, 190, 250.000001) == [2, 1, 1]
    assert ingest_and_get_session_sizes(130) == [4, 1]


def test_watermark_closes_old_windows(spark, topic, store, options):
    start_time = datetime.datetime(2009, 3, 2, 9, tzinfo=datetime.UTC)

    for offsets_minutes in ([0, 55, 60], [0, 55]):
        messages = [
            (0, 0, start_time + datetime.timedelta(minutes=m), None, None)
            for m in offsets_minutes
        ]
        topic.append(create_df(spark, messages, to_ddl(MESSAGE_SCHEMA)))
        query = monitoring.start_feed_health(
            topic.stream(), store, options, "10 minutes"
        )
        await_queries([query], options)

    windows = store.read(monitoring.FEED_HEALTH).orderBy("window_start").collect()
    assert [window.messages for window in windows] == [1, 2, 1]


def test_each_input_file_is_appended_exactly_once(spark, options, tmp_path):
    def start_ingest_query(stream_options: StreamOptions):
        lines = stream_lines(spark, str(tmp_path / "in"))
        return ingest.start_flight_ingest(lines, str(tmp_path), stream_options)

    for file_index in range(2):
        write_text(tmp_path / f"in/{file_index}.txt", EDGE_CASE_LINES[file_index::2])
        await_queries([start_ingest_query(options)], options)
        delete_last_commits(options)

    expected_df = create_flights_df(spark, EDGE_CASE_LINES)
    stored_df = spark.read.parquet(str(tmp_path / ingest.FLIGHT_TABLE))
    assert collect_sorted_rows(
        stored_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_ingest_query(replace(options, checkpoint=str(tmp_path / "other")))


def test_latest_valid_delivery_replaces_file(spark, store, options, tmp_path):
    first, second, third = EDGE_CASE_LINES[:3]
    (tmp_path / "in").mkdir()

    def deliver(archive_name: str, day: int, members: dict[str, str]) -> list[tuple]:
        (tmp_path / "in" / archive_name).write_bytes(build_zip_archive(members))
        set_mtime(tmp_path / "in" / archive_name, datetime.datetime(2008, 1, day))
        await_queries(
            [ingest.start_archive_ingest(str(tmp_path / "in"), store, options)], options
        )
        delete_last_commits(options)
        return collect_sorted_rows(ingest.read_delivered_lines(store))

    single_row_csv = build_csv_text(first)
    original = {
        "a.csv": build_csv_text(first, second),
        "b.csv": single_row_csv,
        "c.csv": single_row_csv,
    }
    assert len(deliver("1.zip", 20, original)) == 4
    revised = {
        "new/a.csv": build_csv_text(third),
        "b.csv": build_csv_text(),
        "c.csv": build_csv_text(third, width=9),
    }
    expected = [("a.csv.txt", 1, "2.zip", third), ("c.csv.txt", 1, "1.zip", first)]
    assert deliver("2.zip", 30, revised) == expected
    late_arriving = {
        "a.csv": build_csv_text(second),
        "b.csv": build_csv_text(second),
        "d.csv": build_csv_text(second),
    }
    assert deliver("3.zip", 1, late_arriving) == [
        *expected,
        ("d.csv.txt", 1, "3.zip", second),
    ]
    assert collect_sorted_rows(
        store.read(ingest.FAILED_DELIVERIES).drop("problem")
    ) == [("2.zip", "c.csv")]


def test_overwritten_archive_is_reingested_and_empty_files_are_reported(
    store, options, tmp_path
):
    first, second = EDGE_CASE_LINES[:2]
    (tmp_path / "in").mkdir()

    def deliver(day: int, **files: bytes) -> list[str]:
        for name, content in files.items():
            (tmp_path / f"in/{name}.zip").write_bytes(content)
            set_mtime(tmp_path / f"in/{name}.zip", datetime.datetime(2008, 1, day))
        query = ingest.start_archive_ingest(
            str(tmp_path / "in"), store, options, max_files=1
        )
        await_queries([query], options)
        return [
            row[-1] for row in collect_sorted_rows(ingest.read_delivered_lines(store))
        ]

    assert deliver(
        1, _a=build_zip_archive({"a.csv": build_csv_text(first, first)}), empty=b""
    ) == [first, first]
    assert deliver(2, _a=build_zip_archive({"a.csv": build_csv_text(second)})) == [
        second
    ]
    assert collect_sorted_rows(
        store.read(ingest.FAILED_DELIVERIES).drop("problem")
    ) == [("empty.zip", None)]

    writes_before = set(Path(store.location).glob("*/writes-*"))
    assert deliver(3) == [second]
    assert set(Path(store.location).glob("*/writes-*")) == writes_before


def test_archive_ingest_stops_when_idle(store, options, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.zip").write_bytes(
        build_zip_archive({"a.csv": build_csv_text(EDGE_CASE_LINES[0])})
    )
    live_options = replace(options, drain=False, interval_seconds=0.3, idle_seconds=1)

    await_queries(
        [ingest.start_archive_ingest(str(tmp_path / "in"), store, live_options)],
        live_options,
    )

    assert ingest.read_delivered_lines(store).count() == 1
