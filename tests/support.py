"""Helpers for building small inputs and comparing results."""

import datetime
import io
import math
import os
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from airtally.plans.flights import parse_flights
from airtally.queries.dataset import TABLES
from airtally.schema import CSV_POSITIONS

# Synthetic flights covering ties, noon departures, a month boundary, a cancellation, lowercase
# codes and a truncated line.
EDGE_CASE_LINES = [
    "2008 1 30 3 AA BOS ATL 0700 5.00 10.00 ",
    "2008 1 30 3 DL BOS ATL 1200 -2.00 -2.50 ",
    "2008 1 30 3 UA BOS ATL 1201 -9.00 -20.00 ",
    "2008 2 1 5 AA ATL LAX 1200 2.50 4.00 ",
    "2008 2 1 5 DL ATL LAX 1800 0.00 4.00 ",
    "2008 2 1 5 UA ATL LAX 1800 7.00 30.00 ",
    "2008 2 1 5 AA ATL LAX 2100   ",
    "2007 1 30 2 aa bos atl 0800 1.00 -2.00 ",
    "2008 1 30 3 AA ",
]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that using it does not start Python workers."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    arrow_table = empty_df.toArrow()
    records = [dict(zip(empty_df.columns, row, strict=True)) for row in rows]
    return (
        spark.createDataFrame(arrow_table.from_pylist(records, arrow_table.schema))
        if records
        else empty_df
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with the given strings in a `line` column."""
    return create_df(spark, [(line,) for line in lines], "line string")


def create_flights_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse cleaned lines into a DataFrame of normalized flights."""
    return parse_flights(create_lines_df(spark, lines))


def write_text(path: Path, lines: Iterable[str]) -> None:
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def set_mtime(path: Path, modified_at: datetime.datetime) -> None:
    """Set a file's modification time, which is used as its delivery time."""
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))


def read_text_lines(output_dir: Path | str) -> list[str]:
    """Read all lines from the part files in a Spark output directory."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def build_csv_text(*lines: str, width: int = 38) -> str:
    """Build raw CSV text with the fields of each cleaned line placed at `CSV_POSITIONS`."""
    records = [[f"h{position}" for position in range(width)]]
    for line in lines:
        fields = dict(zip(CSV_POSITIONS, line.split(" ")))
        records.append(
            [f'"{fields.get(p, "a, b").replace("~", " ")}"' for p in range(width)]
        )
    return "".join(",".join(record) + "\r\n" for record in records)


def build_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_duckdb_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps converted to UTC."""

    def normalize_timestamp(value):
        return (
            value.astimezone(datetime.UTC)
            if isinstance(value, datetime.datetime)
            else value
        )

    def sort_key(row: tuple):
        non_float_values = [
            None if isinstance(value, float) else value for value in row
        ]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted((tuple(map(normalize_timestamp, row)) for row in rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare two results as multisets of rows, with a tolerance for doubles."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
