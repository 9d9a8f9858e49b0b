"""Test the CLI end to end, from ingesting synthetic data to querying results."""

import pytest

from airtally import cli
from airtally.sources.topic import FolderTopic
from tests.support import (
    EDGE_CASE_LINES,
    build_csv_text,
    collect_sorted_rows,
    read_text_lines,
    write_text,
    build_zip_archive,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns stdout without spaces."""

    def run_command(command: str) -> str:
        assert (
            cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()]) == 0
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_pipeline_end_to_end(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.zip").write_bytes(
        build_zip_archive({"a_2008.csv": build_csv_text(*EDGE_CASE_LINES[:-1])})
    )
    (tmp_path / "in/broken.zip").write_bytes(b"not an archive")

    assert "|broken.zip|" in run("ingest @/in @/clean")
    assert "trips:ok" in run(
        "batch @/clean/lines @/out top_airports route_delay trips --store @/s"
    )

    assert "|airport_popularity|3|16.0|" in run("tables --store @/s")
    assert "|1|ATL|8|\n+" in run("ask top_airports --store @/s -n 1")
    assert "|1200|-2|2008-02-01|1200|4|" in run(
        "ask trips bos atl lax 2008-01-30 --store @/s"
    )
    load_output = run("load @/out/route_delay/lines arrival_delay_by_route --store @/t")
    assert "2linesinserted" in load_output
    assert "|BOS|ATL|-3.625|" in run("ask route_delay bos atl --store @/t")


def test_merge_skips_reingested_files(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.zip").write_bytes(
        build_zip_archive({"a_2008.csv": build_csv_text(EDGE_CASE_LINES[0])})
    )

    run("ingest @/in @/clean")
    assert "|BOS|ATL|AA|0|1|" in run("merge @/clean/lines --store @/s")
    run("ingest @/in @/clean")
    assert "BOS" not in run("merge @/clean/lines --store @/s")


def test_streaming_pipeline_end_to_end(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.zip").write_bytes(
        build_zip_archive({"a_2008.csv": build_csv_text(*EDGE_CASE_LINES[:-1])})
    )
    spark.sql("SELECT 7L AS request_id, 'bos' AS origin").write.parquet(
        str(tmp_path / "asked")
    )

    run("ingest @/in @/clean")
    run("publish @/clean/lines @/topic")
    run(
        "stream top_carriers_by_origin --topic @/topic --store @/s --checkpoint @/c --drain -n 1"
    )
    run("ask top_carriers_by_origin --requests @/asked --output @/out --store @/s")

    answers_df = spark.read.parquet(str(tmp_path / "out/top_carriers_by_origin"))
    assert collect_sorted_rows(answers_df) == [(7, "BOS", 1, "UA", -9.0)]


def test_extract_parse_quarantine_and_merge_commands(run, tmp_path):
    write_text(tmp_path / "csv/a.csv", ["h,h", "1,a b"])
    write_text(tmp_path / "in/2008.txt", EDGE_CASE_LINES)

    run("extract @/csv @/out 1 0")

    assert read_text_lines(tmp_path / "out/lines") == ["a~b 1 "]
    assert "9flights" in run("parse @/in @/out")
    assert "|short|1|" in run("quarantine @/in @/out")
    assert "|BOS|ATL|AA|0|2|8.0|4.0|" in run("merge @/in --store @/s")


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        ("flight_files", "flight_lines", "flights"),
        ("archive_deliveries", "flight_archives", "cleaned_files/*"),
        ("trip_requests", "trip_requests", "trip_answers"),
        ("backfilled_routes", "flight_messages", "backfilled_route_delay/*"),
        ("delay_alerts", "flight_messages", "alert_thresholds/*"),
        ("feed_health", "flight_messages", "feed_health/*"),
    ],
)
def test_watch_command_populates_output_table(
    spark, run, odd_dir, tmp_path, job, source, table
):
    path = f"{odd_dir}/{source}.parquet"
    if source == "flight_messages":
        FolderTopic(spark, str(tmp_path / "topic")).append(spark.read.parquet(path))
        path = "@/topic"
    needs_history = job in ("backfilled_routes", "delay_alerts")
    history_option = (
        f"--history {odd_dir}/flight_lines.parquet" if needs_history else ""
    )

    run(f"watch {job} {path} @/out --checkpoint @/c --drain {history_option}")

    assert not spark.read.parquet(str(tmp_path / "out" / table)).isEmpty()


def test_runs_named_query(run, odd_dir):
    assert "|HUB|A00|" in run(f"query route_delay_min_count {odd_dir}")


@pytest.mark.parametrize(
    "command",
    [
        "batch @/in @/out best_snacks --store @/s",
        "watch delay_alerts @/topic @/out --checkpoint @/c",
        "ask route_delay BOS --store @/s",
        "ask trips BOS ATL LAX 2008-02-30 --store @/s",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
