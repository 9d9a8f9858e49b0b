"""Test reading, numbering, parsing, validating and publishing cleaned lines from text files."""

import re

from airtally.jobs import ingest
from airtally.plans.flights import filter_flights_by_year, parse_flights
from airtally.session import temporary_settings
from airtally.sources.flight_table import read_flight_table
from airtally.sources.lines import read_lines, read_numbered_lines, write_flight_lines
from airtally.sources.topic import FolderTopic
from tests.support import (
    EDGE_CASE_LINES,
    get_executed_plan,
    create_flights_df,
    collect_sorted_rows,
    write_text,
)


def test_glob_matches_full_file_name(spark, tmp_path):
    for name in ["a 2008+1 100%.txt", "2008.txt___00001", "2008.TXT", "2007.txt"]:
        write_text(tmp_path / name, [f"from {name} "])
    # Deliberately corrupt, so the read fails if it opens files that do not match the glob.
    (tmp_path / "2007.txt.gz").write_bytes(b"not compressed")

    assert collect_sorted_rows(read_lines(spark, str(tmp_path), "*2008*.txt")) == [
        ("a 2008+1 100%.txt", "from a 2008+1 100%.txt ")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    line_counts = {"big.txt": 3000, "small.txt": 3, "medium.txt": 400}
    for name, count in line_counts.items():
        write_text(
            tmp_path / name, ("" if n % 7 == 0 else str(n) for n in range(1, count + 1))
        )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.files.openCostInBytes": "0",
    }

    with temporary_settings(spark, small_split_conf):
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        actual = collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))

    assert actual == collect_sorted_rows(
        (name, n, "" if n % 7 == 0 else str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    )


def test_flights_round_trip_through_text_lines(spark, tmp_path):
    flights_df = create_flights_df(spark, EDGE_CASE_LINES)

    output_dir = write_flight_lines(flights_df, str(tmp_path))

    assert collect_sorted_rows(
        parse_flights(read_lines(spark, output_dir))
    ) == collect_sorted_rows(flights_df)


def test_flight_table_prunes_year_partitions_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    write_text(tmp_path / "in/old.txt", ["1999 1 1 5 AA BOS ATL 0700 1 1 "])
    write_text(tmp_path / "in/new.txt", [*EDGE_CASE_LINES, ""])
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    ingest.build_flight_table(spark, input_dir, output_dir)
    flights_df = ingest.build_flight_table(spark, input_dir, output_dir, "new*")

    assert dict(flights_df.groupBy("flight_year").count().collect()) == {
        2007: 1,
        2008: 8,
        None: 1,
    }
    flights_2007_df = filter_flights_by_year(read_flight_table(spark, output_dir), 2007)
    assert collect_sorted_rows(flights_2007_df) == [
        ("new.txt", 8, 2007, 1, 30, 2, "AA", "BOS", "ATL", 800, 1.0, -2.0)
    ]
    plan = re.sub(r"#\d+", "", get_executed_plan(flights_2007_df))
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters == ["isnotnull(year), (year = 2007)", "isnull(year)"]


def test_out_of_range_years_are_kept_in_a_single_partition(spark, tmp_path):
    # Synthetic lines in which a leading row number shifts every field by one position.
    write_text(
        tmp_path / "in/shifted.txt", (f"{n} {EDGE_CASE_LINES[0]}" for n in range(500))
    )

    flights_df = ingest.build_flight_table(spark, str(tmp_path / "in"), str(tmp_path))

    assert sorted(row.flight_year for row in flights_df.collect()) == list(range(500))
    assert len(list(tmp_path.glob("flights/year=*"))) == 1
    assert (
        filter_flights_by_year(read_flight_table(spark, str(tmp_path)), 7).count() == 1
    )


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    # Synthetic lines, deliberately malformed.
    invalid_lines = {
        "2008 2 30 8  BOS ATL 0975 NA 1 ": "date,weekday,code,time,delay",
        "2008 2 29  AA BOS ATL 2401 1 1": "weekday,time",
        "2008 2 29 5 AA BOS ATL 0700 1": "short",
        "": "short",
    }
    valid_lines = [*EDGE_CASE_LINES[:-1], "2008 2 29 5 aa BOS ATL    extra"]
    write_text(tmp_path / "in/a.txt", [*invalid_lines, *valid_lines])

    quarantined_df = ingest.quarantine_lines(spark, str(tmp_path / "in"), str(tmp_path))

    assert collect_sorted_rows(quarantined_df) == [
        ("a.txt", n, *row) for n, row in enumerate(invalid_lines.items(), 1)
    ]
    accepted_df = read_lines(spark, str(tmp_path / "checked.parquet/status=accepted"))
    assert sorted(row.line for row in accepted_df.collect()) == sorted(valid_lines)


def test_publish_resets_topic_by_default(spark, tmp_path):
    write_text(tmp_path / "in/2008.txt", ["a ", "", "a "])
    write_text(tmp_path / "in/2007.txt", ["b "])
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    for _ in range(2):
        ingest.publish_lines(spark, str(tmp_path / "in"), topic)

    messages_df = topic.read().select("message_offset", "message_key", "line")
    assert collect_sorted_rows(messages_df) == [
        (0, None, "a "),
        (1, None, ""),
        (2, None, "a "),
    ]


def test_publish_can_append_and_logs_when_no_file_matches(spark, tmp_path, caplog):
    write_text(tmp_path / "in/2008.txt", ["a "])
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    for pattern in ("2008*", "1999*", "2008*"):
        ingest.publish_lines(spark, str(tmp_path / "in"), topic, pattern, append=True)

    assert collect_sorted_rows(topic.read().select("message_offset", "line")) == [
        (0, "a "),
        (1, "a "),
    ]
    assert caplog.text.count("nothing is sent") == 1
