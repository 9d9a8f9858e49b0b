"""Extract columns from delivered CSV files, zipped or plain, inside Spark tasks.

This runs in Python because Spark cannot open ZIP archives, and its CSV reader can neither number a
file's records nor distinguish missing fields from empty ones. Neither format is splittable, so the
unit of parallelism is one file. Each file is streamed in a single pass, regardless of size.

Files must be UTF-8 CSV with a header. Quoted fields may contain commas, doubled quotes and line
breaks. Invalid bytes become U+FFFD, a byte order mark is ignored, and empty lines are skipped.
"""

import csv
import hashlib
import io
import itertools
import lzma
import struct
import sys
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.functions.codes import SPACE_PLACEHOLDER
from airtally.functions.text import FIELD_TERMINATOR
from airtally.schema import CSV_POSITIONS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SUFFIX = ".csv"
CHUNK_LINES = 10_000

_READ_AHEAD_BYTES = 2**20

# Exceptions that reading a corrupt, encrypted or malformed file can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_EXTRACTED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "delivery_id": pa.binary(),
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "problem": pa.string(),
        "raw_bytes": pa.int64(),
        "cleaned_bytes": pa.int64(),
        "line_count": pa.int64(),
        "multiline_records": pa.int64(),
        "first_line_no": pa.int64(),
        "lines": pa.list_(pa.string()),
    }
)

_LAYOUT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "header": pa.list_(pa.string()),
        "record_count": pa.int64(),
        "ragged_records": pa.int64(),
    }
)

FileOpener = Callable[[], IO[bytes]]


class StorageError(Exception):
    """A read error unrelated to the file's contents. Fails the task so that Spark retries it."""


class _StorageReader(io.RawIOBase):
    """File wrapper that raises read errors as `StorageError` to separate them from corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def extract_archives(
    archives: DataFrame,
    positions: Sequence[int] = CSV_POSITIONS,
    with_lines: bool = True,
) -> DataFrame:
    """Extract the cleaned lines of all `*.csv` members, along with the status of each file.

    `kind` gives the row type. There is one "file" row per archive and one "member" row per CSV
    member, with its declared size in `raw_bytes`. Both set `problem` on failure. A valid member has
    `line_count`, `cleaned_bytes` and `multiline_records`, the number of cleaned lines containing a
    line break. If `with_lines` is set, "chunk" rows hold the `lines` for the selected `positions`.

    A member may fail after some of its chunks were emitted; `plans.deliveries` filters those out.
    """
    return _extract_files(archives, _read_archive_rows, positions, with_lines)


def extract_csv_files(
    files: DataFrame, positions: Sequence[int] = CSV_POSITIONS
) -> DataFrame:
    """Like `extract_archives`, but for plain CSV files, which produce no "member" rows."""
    return _extract_files(files, _read_plain_file_rows, positions, with_lines=True)


def csv_layouts(files: DataFrame) -> DataFrame:
    """Return each CSV file's `header`, `record_count` and `ragged_records`.

    A record is ragged if its field count differs from the header's.
    """
    return _map_files(files, _read_layout_rows, _LAYOUT_SCHEMA)


def _extract_files(
    files: DataFrame, read_rows: Callable, positions: Sequence[int], with_lines: bool
) -> DataFrame:
    if not positions or min(positions) < 0:
        raise ValueError(
            f"Positions must be column numbers from 0, not {list(positions)}"
        )

    def read_filtered_rows(open_file: FileOpener, size: int) -> Iterator[dict]:
        rows = read_rows(open_file, size, positions)
        return (row for row in rows if with_lines or row["kind"] != "chunk")

    return _map_files(files, read_filtered_rows, _EXTRACTED_SCHEMA)


def _map_files(
    files: DataFrame,
    read_rows: Callable[[FileOpener, int], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `read_rows` to each file, emitting the rows in Arrow batches of bounded size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for file in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            path, modified_at, file_size, location, content = file.as_py().values()
            content = content or b""
            delivery_key = repr((path, modified_at, zlib.crc32(content))).encode()
            file_metadata = {
                "delivery_id": hashlib.blake2b(delivery_key, digest_size=16).digest(),
                "file_path": path,
                "modified_at": modified_at,
                "member_no": 0,
            }
            for row in read_rows(
                partial(_open, location, content), file_size or len(content)
            ):
                buffer.append(file_metadata | row)
                size += 1 + len(row.get("lines", ()))
                if size >= CHUNK_LINES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    columns = (
        "file_path",
        unix_micros("modified_at"),
        "file_size",
        "location",
        "file_bytes",
    )
    return files.select(*columns).mapInArrow(
        process_partition, from_arrow_schema(schema)
    )


def _open(location: str | None, content: bytes) -> IO[bytes]:
    if location is None:
        return io.BytesIO(content)
    filesystem, path = FileSystem.from_uri(location)
    return io.BufferedReader(
        _StorageReader(filesystem.open_input_file(path)), _READ_AHEAD_BYTES
    )


def _read_archive_rows(
    open_file: FileOpener, _size: int, positions: Sequence[int]
) -> Iterator[dict]:
    try:
        with open_file() as stream, zipfile.ZipFile(stream) as archive:
            for member_no, member in enumerate(archive.infolist(), 1):
                if member.filename.endswith(MEMBER_SUFFIX):
                    status = {"kind": "member", "raw_bytes": member.file_size}
                    for row in _read_csv_rows(
                        status, partial(archive.open, member), positions
                    ):
                        yield row | {
                            "member_no": member_no,
                            "member_name": member.filename,
                        }
    except _CORRUPT_FILE_ERRORS as error:
        yield {"kind": "file", "problem": _format_error(error)}
    else:
        yield {"kind": "file"}


def _read_plain_file_rows(
    open_file: FileOpener, size: int, positions: Sequence[int]
) -> Iterator[dict]:
    return _read_csv_rows({"kind": "file", "raw_bytes": size}, open_file, positions)


def _read_csv_rows(
    status: dict, open_file: FileOpener, positions: Sequence[int]
) -> Iterator[dict]:
    """Yield a CSV file's lines in chunks, followed by a status row with the totals or the error."""
    totals = {"line_count": 0, "cleaned_bytes": 0, "multiline_records": 0}
    try:
        for lines in itertools.batched(
            _read_cleaned_lines(open_file, positions), CHUNK_LINES
        ):
            yield {
                "kind": "chunk",
                "first_line_no": totals["line_count"] + 1,
                "lines": lines,
            }
            totals["line_count"] += len(lines)
            totals["cleaned_bytes"] += len("".join(lines).encode()) + len(lines)
            totals["multiline_records"] += sum(
                "\n" in line or "\r" in line for line in lines
            )
    except _CORRUPT_FILE_ERRORS as error:
        yield status | {"problem": _format_error(error)}
    else:
        yield status | totals


def _read_cleaned_lines(
    open_file: FileOpener, positions: Sequence[int]
) -> Iterator[str]:
    min_fields = max(positions) + 1
    with open_file() as stream:
        records = _read_csv_records(stream)
        if next(records, None) is None:
            raise ValueError("no header")
        for record_no, record in enumerate(records, 1):
            if len(record) < min_fields:
                raise ValueError(
                    f"record {record_no} has {len(record)} fields, {min_fields} are needed"
                )
            fields = [
                record[position].replace(FIELD_TERMINATOR, SPACE_PLACEHOLDER)
                for position in positions
            ]
            yield FIELD_TERMINATOR.join(fields) + FIELD_TERMINATOR


def _read_layout_rows(open_file: FileOpener, _size: int) -> Iterator[dict]:
    with open_file() as stream:
        records = _read_csv_records(stream)
        header = next(records, [])
        width_counts = Counter(map(len, records))
    yield {
        "header": header,
        "record_count": width_counts.total(),
        "ragged_records": width_counts.total() - width_counts[len(header)],
    }


def _read_csv_records(stream: IO[bytes]) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    return filter(
        None, csv.reader(io.TextIOWrapper(stream, "utf-8-sig", "replace", newline=""))
    )


def _format_error(error: Exception) -> str:
    return str(error) or type(error).__name__
