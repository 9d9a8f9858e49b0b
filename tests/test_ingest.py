"""Test ingestion of deliveries into cleaned lines, using synthetic files (some deliberately corrupt)."""

import csv
import io
import random
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.jobs import ingest
from airtally.operators import extraction
from airtally.plans import deliveries, quality
from airtally.queries import ingest as ingest_queries
from airtally.queries import quality as quality_queries
from airtally.queries import streams as stream_queries
from airtally.schema import CSV_POSITIONS, DELIVERY_SCHEMA, to_ddl
from airtally.sources.lines import read_lines
from tests import brute_force
from tests.support import (
    EDGE_CASE_LINES,
    assert_same_rows,
    build_csv_text,
    create_df,
    collect_sorted_rows,
    read_text_lines,
    write_text,
    build_zip_archive,
)

FIRST, SECOND, THIRD = EDGE_CASE_LINES[:3]
REUSED_CARRIER_CODE_LINE = "2008 1 30 3 N0~(1) BOS ATL 0700 5.00 10.00 "


def create_files_df(spark, files: dict[str, str | bytes]):
    contents = (
        data.encode() if isinstance(data, str) else data for data in files.values()
    )
    rows = [(path, None, data, None, None) for path, data in zip(files, contents)]
    return create_df(spark, rows, to_ddl(DELIVERY_SCHEMA))


def corrupt_archive(archive: bytes, marker: bytes) -> bytes:
    offset = archive.index(marker)
    return archive[:offset] + bytes([archive[offset] ^ 1]) + archive[offset + 1 :]


@pytest.fixture
def delivery_tree(tmp_path):
    mixed_members = {
        "short.csv": build_csv_text(FIRST) + "1,2,3\r\n",
        "damaged.csv": build_csv_text(FIRST.replace("BOS", "FLIP")),
        "empty.csv": "",
        "header_only.csv": build_csv_text(),
        "latin.csv": build_csv_text(FIRST.replace("BOS", "BÖS")).encode("latin-1"),
        "upper.CSV": build_csv_text(FIRST),
        "readme.html": "<p>not flights</p>",
    }
    files = {
        "2008/jan 100%.zip": build_zip_archive(
            {"inner/a_2008.csv": build_csv_text(FIRST, REUSED_CARRIER_CODE_LINE, FIRST)}
        ),
        "2008/deep/mixed.zip": corrupt_archive(
            build_zip_archive(mixed_members, zipfile.ZIP_STORED), b"FLIP"
        ),
        "cut.zip": build_zip_archive({"b.csv": build_csv_text(SECOND)})[:-30],
        "sent again/zero+1.zip": b"",
        "upper.ZIP": build_zip_archive({"c.csv": build_csv_text(THIRD)}),
    }
    for name, content in files.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "in box")


def test_ingest_skips_and_reports_invalid_archives_and_members(
    spark, delivery_tree, tmp_path
):
    extracted_df = ingest.ingest_archives(spark, delivery_tree, str(tmp_path / "out"))

    replacement_char_line = FIRST.replace("BOS", "B\ufffdS")
    assert collect_sorted_rows(deliveries.get_extracted_lines(extracted_df)) == [
        ("2008/deep/mixed.zip", "latin.csv", 1, replacement_char_line),
        ("2008/jan 100%.zip", "inner/a_2008.csv", 1, FIRST),
        ("2008/jan 100%.zip", "inner/a_2008.csv", 2, REUSED_CARRIER_CODE_LINE),
        ("2008/jan 100%.zip", "inner/a_2008.csv", 3, FIRST),
    ]
    assert collect_sorted_rows(
        deliveries.get_extraction_failures(extracted_df).drop("problem")
    ) == [
        ("2008/deep/mixed.zip", "damaged.csv"),
        ("2008/deep/mixed.zip", "empty.csv"),
        ("2008/deep/mixed.zip", "short.csv"),
        ("cut.zip", None),
        ("sent again/zero+1.zip", None),
    ]
    output_lines = read_text_lines(tmp_path / "out/lines")
    assert sorted(output_lines) == sorted(
        [replacement_char_line, FIRST, FIRST, REUSED_CARRIER_CODE_LINE]
    )
    stats = deliveries.ingest_statistics(extracted_df).first()
    assert (stats.archives, stats.line_count) == (4, 4)
    assert stats.cleaned_bytes == sum(len(line.encode()) + 1 for line in output_lines)


def test_ingest_finds_archives_in_hidden_paths_and_alongside_parquet_files(
    spark, tmp_path
):
    archive_paths = [
        ".h.zip",
        "_incoming/x.zip",
        "_late.zip",
        "a/_b/.c/deep.zip",
        "ok.zip",
    ]
    for path in [*archive_paths, "manifest.parquet", "a.parquet"]:
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(
            build_zip_archive({"a.csv": build_csv_text(FIRST)})
        )

    extracted_df = ingest.ingest_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert [
        row[0]
        for row in collect_sorted_rows(deliveries.get_extracted_lines(extracted_df))
    ] == archive_paths


def test_archives_over_two_gigabytes_are_read_in_place(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Use sparse files. ZIP archives are read from the end, so leading padding is ignored.
    for name, trailing_bytes in {
        "big.zip": build_zip_archive({"a.csv": build_csv_text(FIRST)}),
        "junk.zip": b"?",
    }.items():
        with open(tmp_path / "in" / name, "wb") as file:
            file.seek(3 * 2**30)
            file.write(trailing_bytes)

    extracted_df = ingest.ingest_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert collect_sorted_rows(deliveries.get_extracted_lines(extracted_df)) == [
        ("big.zip", "a.csv", 1, FIRST)
    ]
    assert [
        row.file_path
        for row in deliveries.get_extraction_failures(extracted_df).collect()
    ] == ["junk.zip"]


def test_storage_error_is_not_treated_as_archive_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    def open_file():
        return extraction._StorageReader(
            FailingStream(build_zip_archive({"a.csv": build_csv_text(FIRST)}))
        )

    with pytest.raises(extraction.StorageError, match="connection reset"):
        list(extraction._read_archive_rows(open_file, 0, CSV_POSITIONS))


def test_multiline_record_is_written_as_one_line_and_logged(spark, tmp_path, caplog):
    write_text(tmp_path / "in/a.csv", ["h,h", '"two', 'lines",1', "plain,2"])

    ingest.extract_csv_columns(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), [0, 1]
    )

    assert read_text_lines(tmp_path / "out/lines") == ["two~lines 1 ", "plain 2 "]
    assert "1 records held line breaks" in caplog.text


def test_header_is_detected_after_bom_in_small_and_large_files(spark):
    files = {str(count): "\ufeff\nh,h\n" + "1,2\n" * count for count in (1, 30_000)}

    extracted_df = extraction.extract_csv_files(create_files_df(spark, files), [0, 1])

    line_counts_df = (
        deliveries.get_extracted_lines(extracted_df)
        .groupBy("file_path", "line")
        .count()
    )
    assert collect_sorted_rows(line_counts_df) == [
        ("1", "1 2 ", 1),
        ("30000", "1 2 ", 30_000),
    ]


def test_ingest_statistics_do_not_require_line_output(spark):
    archives_df = create_files_df(
        spark, {"a.zip": build_zip_archive({"a.csv": "h\né\nbc\n"})}
    )

    reports_df = extraction.extract_archives(archives_df, [0], with_lines=False)

    assert collect_sorted_rows(reports_df.select("kind", "lines")) == [
        ("file", None),
        ("member", None),
    ]
    assert collect_sorted_rows(deliveries.ingest_statistics(reports_df)) == [
        (1, 8, 8, 2)
    ]


def test_ingested_lines_can_be_filtered_by_file_name(spark, delivery_tree, tmp_path):
    ingest.ingest_archives(spark, delivery_tree, str(tmp_path / "out"))

    lines_df = read_lines(
        spark, str(tmp_path / "out/lines"), ingest.DEFAULT_PUBLISH_GLOB
    )

    assert collect_sorted_rows(lines_df) == [
        ("a_2008.csv.txt", line) for line in (FIRST, FIRST, REUSED_CARRIER_CODE_LINE)
    ]


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for directory in (input_dir, output_dir):
        directory.mkdir()
    (output_dir / "notes.txt").write_text("not written by the job")
    (input_dir / "a.csv").write_text("h,h,h\n1,2,3\n")

    ingest.extract_csv_columns(spark, str(input_dir), str(output_dir), [0])
    ingest.extract_csv_columns(spark, str(input_dir), str(output_dir), [2, 0, 2])

    assert read_text_lines(output_dir / "lines") == ["3 1 3 "]
    assert (output_dir / "notes.txt").exists()


def test_csv_parsing_edge_cases(spark):
    files = {
        "quotes": 'h,h\n"a,""b""",c\\\n\n5"x,"two\r\nlines"\r\n\r\n,\n"",last',
        "unclosed": 'h,h\n1,"runs\nto, the end\n',
        "long": "h,h\n1," + "x" * 200_000,
        "narrow header": "h\n1,2\n",
        "blank record": "h,h\n1,2\n \n",
    }

    extracted_df = extraction.extract_csv_files(create_files_df(spark, files), [0, 1])

    assert collect_sorted_rows(
        deliveries.get_extracted_lines(extracted_df).drop("member_name")
    ) == [
        ("long", 1, f"1 {'x' * 200_000} "),
        ("narrow header", 1, "1 2 "),
        ("quotes", 1, 'a,"b" c\\ '),
        ("quotes", 2, '5"x two\r\nlines '),
        ("quotes", 3, "  "),
        ("quotes", 4, " last "),
        ("unclosed", 1, "1 runs\nto,~the~end\n "),
    ]
    assert [
        row.file_path
        for row in deliveries.get_extraction_failures(extracted_df).collect()
    ] == ["blank record"]


_FIELD_STRATEGY = st.text('ab ,"\n\r\\é~', max_size=5)
_RECORDS_STRATEGY = st.lists(
    st.lists(_FIELD_STRATEGY, min_size=3, max_size=5), max_size=6
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(_RECORDS_STRATEGY, min_size=10, max_size=20))
def test_csv_writer_output_is_extracted_as_cleaned_lines(spark, tables):
    files, expected = {}, []
    for file_id, records in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([["h"] * 3, *records])
        files[str(file_id)] = buffer.getvalue()
        for line_number, record in enumerate(records, 1):
            expected.append(
                (
                    str(file_id),
                    None,
                    line_number,
                    brute_force.clean_record(record, [2, 0]),
                )
            )

    extracted_df = extraction.extract_csv_files(create_files_df(spark, files), [2, 0])

    assert_same_rows(deliveries.get_extracted_lines(extracted_df), expected)


def test_fuzzed_csv_extraction_matches_brute_force(spark):
    rng = random.Random(5)
    tokens = ["a", " ", ",", ",", '"', '"', "\n", "\r\n", "x,y\n", "x,y\n", '"q\r\nq"']
    files = {
        str(n): "h,h\n" + "".join(rng.choices(tokens, k=n % 12)) for n in range(2000)
    }

    extracted_df = extraction.extract_csv_files(create_files_df(spark, files), [1, 0])

    records_by_file = {
        name: brute_force.parse_csv_records(text)[1:] for name, text in files.items()
    }
    expected = [
        (name, None, line_number, brute_force.clean_record(record, [1, 0]))
        for name, records in records_by_file.items()
        if all(len(record) >= 2 for record in records)
        for line_number, record in enumerate(records, 1)
    ]
    assert_same_rows(deliveries.get_extracted_lines(extracted_df), expected)


def test_large_members_are_streamed_in_chunks_and_fail_atomically(spark, monkeypatch):
    monkeypatch.setattr(extraction, "CHUNK_LINES", 7)
    csv_text = "h,h\n" + "".join(f"{n},x\n" for n in range(1, 51))
    archive = build_zip_archive(
        {"sound.csv": csv_text, "short_at_the_end.csv": csv_text + "51\n"}
    )

    extracted_df = extraction.extract_archives(
        create_files_df(spark, {"a.zip": archive}), [0, 1]
    )

    expected = [("a.zip", "sound.csv", n, f"{n} x ") for n in range(1, 51)]
    assert_same_rows(deliveries.get_extracted_lines(extracted_df), expected)


@pytest.mark.parametrize("positions", [[], [3, -1]])
def test_rejects_invalid_column_positions(spark, positions):
    with pytest.raises(ValueError, match="Positions"):
        extraction.extract_csv_files(create_files_df(spark, {}), positions)


def test_layout_audit_detects_shifted_columns_and_ragged_rows(spark):
    files = {
        "usual": "a,b,c\n1,2,3\n",
        "ragged": 'a,b,d\n1,2\n1,2,3\n\n1,"2\n",3,4',
        "shifted": "id,a\n0,1\n",
        "empty": "",
    }

    assert collect_sorted_rows(
        quality.audit_csv_layout(create_files_df(spark, files), [2, 0, 5])
    ) == [
        ("empty", 0, 0, 0, "0,2,5"),
        ("ragged", 3, 3, 2, "2,5"),
        ("shifted", 2, 1, 0, "0,2,5"),
        ("usual", 3, 1, 0, "5"),
    ]


class TestQueriesAgainstBruteForce:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(data_root):
        return str(data_root / "sf0.01")

    @pytest.fixture(scope="class")
    @staticmethod
    def members(data_dir):
        return brute_force.read_archive_members(
            pq.read_table(f"{data_dir}/flight_archives.parquet").to_pylist()
        )

    @pytest.fixture(scope="class")
    @staticmethod
    def csv_files(data_dir):
        files = pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
        return {
            file["file_path"]: brute_force.parse_csv_records(file["file_text"])
            for file in files
        }

    def test_ingest(self, spark, data_dir, members):
        expected = [
            (member.file_path, member.name, line_number, line)
            for member in members
            for line_number, line in enumerate(member.lines or [], 1)
        ]
        assert_same_rows(ingest_queries.ingest_archives(spark, data_dir), expected)

    def test_ingest_from_filesystem(self, spark, data_dir, members, tmp_path):
        for file in pq.read_table(f"{data_dir}/flight_archives.parquet").to_pylist():
            path = tmp_path / "in" / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])

        ingest.ingest_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))

        expected = [
            (member.name.rpartition("/")[2] + ".txt", re.sub(r"\r?\n", "~", line))
            for member in members
            for line in member.lines or []
        ]
        assert_same_rows(read_lines(spark, str(tmp_path / "out/lines")), expected)

    def test_statistics_and_failures(self, spark, data_dir, members):
        paths = pq.read_table(f"{data_dir}/flight_archives.parquet")[
            "file_path"
        ].to_pylist()
        lines = [line for member in members for line in member.lines or []]
        assert tuple(ingest_queries.ingest_statistics(spark, data_dir).first()) == (
            sum(path.endswith(".zip") for path in paths),
            sum(member.size for member in members),
            sum(len(line.encode()) + 1 for line in lines),
            len(lines),
        )
        failures_df = (
            ingest_queries.ingest_failures(spark, data_dir).drop("problem").dropna()
        )
        assert_same_rows(
            failures_df, [(m.file_path, m.name) for m in members if m.lines is None]
        )

    def test_route_rankings(self, spark, data_dir, members):
        lines = [line for member in members for line in member.lines or []]
        actual_df = ingest_queries.archives_to_route_rankings(spark, data_dir)
        assert_same_rows(actual_df, brute_force.rank_carriers_by_route(lines))

    def test_latest_deliveries(self, spark, data_dir, members):
        valid_members = sorted(member for member in members if member.lines is not None)
        latest_by_name = {
            member.name.rpartition("/")[2] + ".txt": member for member in valid_members
        }
        expected = [
            (name, line_number, member.file_path, line)
            for name, member in latest_by_name.items()
            for line_number, line in enumerate(member.lines, 1)
        ]
        assert len(latest_by_name) < len(valid_members)
        assert_same_rows(
            stream_queries.stream_archive_deliveries(spark, data_dir), expected
        )

    def test_column_extraction(self, spark, data_dir, csv_files):
        expected = [
            (path, line_number, brute_force.clean_record(record, [4, 6, 37]))
            for path, records in csv_files.items()
            if all(len(record) > 37 for record in records[1:])
            for line_number, record in enumerate(records[1:], 1)
        ]
        assert_same_rows(ingest_queries.extract_csv_columns(spark, data_dir), expected)

    def test_layout_audit(self, spark, data_dir, csv_files):
        headers = {
            path: records[0] if records else [] for path, records in csv_files.items()
        }
        name_counts = {
            p: Counter(h[p] for h in headers.values() if len(h) > p)
            for p in CSV_POSITIONS
        }
        most_common_names = {
            p: max(sorted(counts), key=counts.get) for p, counts in name_counts.items()
        }
        expected = [
            (
                path,
                len(header),
                len(csv_files[path][1:]),
                sum(len(record) != len(header) for record in csv_files[path]),
                ",".join(
                    str(p)
                    for p in CSV_POSITIONS
                    if header[p : p + 1] != [most_common_names[p]]
                ),
            )
            for path, header in headers.items()
        ]
        assert_same_rows(quality_queries.csv_layout_audit(spark, data_dir), expected)
