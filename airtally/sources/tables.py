"""Keyed tables backed by Parquet or Cassandra, with read, upsert and full reload support."""

import datetime
import re
import time
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, trunc

from airtally.schema import ColumnTypes, to_ddl
from airtally.sources import filesystem

# Sequence number column that merge rules use to order the writes to a table.
WRITE_NO = "write_no"

_MONTH_PARTITION = "month"

Dates = Collection[datetime.date]
MergeRule = Callable[[DataFrame, "TableSpec"], DataFrame]


def keep_newest(df: DataFrame, spec: "TableSpec") -> DataFrame:
    """Merge rule: keep the most recently written row for each key."""
    return df.groupBy(*spec.keys).agg(
        *(max_by(v, WRITE_NO).alias(v) for v in spec.values)
    )


def keep_least(df: DataFrame, spec: "TableSpec") -> DataFrame:
    """Merge rule: keep each column's minimum per key. Idempotent and order-independent."""
    return df.groupBy(*spec.keys).agg(*(F.min(v).alias(v) for v in spec.values))


def add_up(df: DataFrame, spec: "TableSpec") -> DataFrame:
    """Merge rule: sum each value column per key."""
    return df.groupBy(*spec.keys).agg(*(F.sum(v).alias(v) for v in spec.values))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and merge rule for resolving key conflicts.

    A table with a `date_key` is organized by that column and supports reads filtered by date.
    """

    name: str
    keys: ColumnTypes
    values: ColumnTypes
    merge: MergeRule = keep_newest
    date_key: str | None = None

    @property
    def layout(self) -> ColumnTypes:
        """The full schema, with key columns first."""
        return {**self.keys, **self.values}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in self.layout.items())
        )


class Table(ABC):
    """Base class for persisted tables. Keys must be unique within a single write."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `dates`. Key filters are pushed down."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Upsert rows using the table's merge rule, leaving other keys unchanged."""

    @abstractmethod
    def reload(self, df: DataFrame) -> None:
        """Overwrite the entire table."""

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.reload(self._no_rows())

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], to_ddl(self.spec.layout)).limit(0)

    def _on(self, dates: Dates | None, df: DataFrame) -> DataFrame:
        if dates is None:
            return df
        date_literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
        return df.filter(f"{self.spec.date_key} IN ({date_literals or 'NULL'})")

    def _merged(self, writes: list[DataFrame]) -> DataFrame:
        """Apply the merge rule to `writes`, which must be ordered oldest first."""
        if len(writes) == 1:
            return self.spec.conform(writes[0])
        versioned_dfs = (
            self.spec.conform(df).withColumn(WRITE_NO, lit(write_no))
            for write_no, df in enumerate(writes)
        )
        return self.spec.conform(
            self.spec.merge(reduce(DataFrame.union, versioned_dfs), self.spec)
        )


class _WriteSegment(NamedTuple):
    """A Parquet table subdirectory holding the merged result of writes `first` through `last`."""

    first: int
    last: int


class ParquetTable(Table):
    """A merge-on-read Parquet table that supports a single writer and concurrent readers.

    Parquet files are immutable, so each write adds a segment directory, which is committed once
    Spark writes its `_SUCCESS` marker, and `read` merges the segments. The cost of an upsert
    therefore scales with its input, interrupted writes are never visible, and `read` returns a
    snapshot that is isolated from later writes.

    With a `date_key`, each segment is partitioned by month and sorted by date within partitions.
    Reads prune to the requested months and merge only partitions present in multiple segments.
    """

    FOLD_EVERY = 8
    READER_GRACE_SECONDS = 3600

    def __init__(self, spark: SparkSession, spec: TableSpec, folder: str):
        super().__init__(spark, spec)
        self.folder = folder
        self._own_writes: dict[
            _WriteSegment, tuple[filesystem.OwnedParquetFolder, float]
        ] = {}

    def read(self, dates: Dates | None = None) -> DataFrame:
        writes = [
            self._partitions(segment, dates) for segment in self._current(self._spans())
        ]
        version_counts = Counter(name for write in writes for name in write)
        direct_paths = [
            path
            for write in writes
            for name, path in write.items()
            if version_counts[name] == 1
        ]
        merge_paths = [
            [path for name, path in write.items() if version_counts[name] > 1]
            for write in writes
        ]
        if not any(merge_paths):
            return self._on(dates, self._scan(direct_paths))
        merged = self._merged([self._scan(paths) for paths in merge_paths if paths])
        return self._on(
            dates, merged.union(self._scan(direct_paths)) if direct_paths else merged
        )

    def upsert(self, df: DataFrame) -> None:
        segments = self._spans()
        write_no = self._next_number(segments)
        # Tiered compaction: every 8th write compacts the previous 7, every 64th the previous 63,
        # and so on. Readers merge few segments, and write amplification stays logarithmic.
        tier_size = 1
        while write_no % (tier_size * self.FOLD_EVERY) == 0:
            tier_size *= self.FOLD_EVERY
        to_compact = [
            s for s in self._current(segments) if s.first > write_no - tier_size
        ]
        existing_dfs = [
            self._scan(self._partitions(segment).values()) for segment in to_compact
        ]
        merged = self._merged([*existing_dfs, df])
        self._write(
            merged,
            _WriteSegment(to_compact[0].first if to_compact else write_no, write_no),
        )

    def reload(self, df: DataFrame) -> None:
        self._write(
            self.spec.conform(df), _WriteSegment(1, self._next_number(self._spans()))
        )

    def truncate(self) -> None:
        if self._spans():
            super().truncate()

    def outdated_folders(self) -> list[str]:
        """List segment directories eligible for cleanup, which only old snapshots still read."""
        segments = self._spans()
        active = self._current(segments)
        last_commit = max((segment.last for segment in active), default=0)
        return [
            self._path(s)
            for s in sorted(segments)
            if s.last < last_commit and s not in active
        ]

    def _path(self, segment: _WriteSegment) -> str:
        return f"{self.folder}/writes-{segment.first:09d}-{segment.last:09d}"

    def _partitions(
        self, segment: _WriteSegment, dates: Dates | None = None
    ) -> dict[str, str]:
        """Map a segment's partition names to paths, pruning those that cannot contain `dates`."""
        if not self.spec.date_key:
            return {"": self._path(segment)}
        folder = self._path(segment)
        prefix = f"{_MONTH_PARTITION}="
        names = {
            name
            for name in filesystem.entries(self.spark, folder)
            if name.startswith(prefix)
        }
        if dates is not None:
            names &= {f"{prefix}{date.replace(day=1)}" for date in dates}
        return {name: f"{folder}/{name}" for name in sorted(names)}

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        return self.spark.read.schema(to_ddl(self.spec.layout)).parquet(*paths)

    def _spans(self) -> list[_WriteSegment]:
        names = filesystem.entries(self.spark, self.folder)
        matches = (re.fullmatch(r"writes-(\d+)-(\d+)", name) for name in names)
        return [
            _WriteSegment(int(match[1]), int(match[2])) for match in matches if match
        ]

    @staticmethod
    def _next_number(segments: list[_WriteSegment]) -> int:
        return max((segment.last for segment in segments), default=0) + 1

    def _current(self, segments: list[_WriteSegment]) -> list[_WriteSegment]:
        """Return committed segments not superseded by a compaction or reload, oldest first."""
        active: list[_WriteSegment] = []
        for segment in sorted(segments, key=lambda segment: segment.last, reverse=True):
            superseded = active and segment.last >= active[0].first
            if not superseded and filesystem.exists(
                self.spark, f"{self._path(segment)}/_SUCCESS"
            ):
                active.insert(0, segment)
        return active

    def _write(self, df: DataFrame, segment: _WriteSegment) -> None:
        # Sort by key so that key lookups can skip most of a file using Parquet page statistics.
        partition_by = []
        sort_columns = list(self.spec.keys)
        if date_key := self.spec.date_key:
            partition_by = [_MONTH_PARTITION]
            sort_columns.sort(key=lambda name: name != date_key)
            with_month = df.withColumn(_MONTH_PARTITION, trunc(date_key, "month"))
            df = with_month.hint("rebalance", _MONTH_PARTITION)
        sorted_df = df.sortWithinPartitions(*partition_by, *sort_columns)
        output_folder = filesystem.OwnedParquetFolder(
            sorted_df, self._path(segment), partition_by
        )
        self._own_writes[segment] = output_folder, time.monotonic()
        self._remove_own_outdated_writes()

    def _remove_own_outdated_writes(self) -> None:
        """Delete this writer's superseded segments after the grace period to limit disk usage."""
        cutoff = time.monotonic() - self.READER_GRACE_SECONDS
        old_segments = [
            s for s, (_, written_at) in self._own_writes.items() if written_at <= cutoff
        ]
        for segment in set(old_segments) - set(self._current(old_segments)):
            folder, _ = self._own_writes.pop(segment)
            folder.remove()


class CassandraTable(Table):
    """An existing Cassandra table matching the spec. Requires the Spark Cassandra connector."""

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(self, spark: SparkSession, spec: TableSpec, keyspace: str):
        super().__init__(spark, spec)
        self.options = {"keyspace": keyspace, "table": spec.name}

    def read(self, dates: Dates | None = None) -> DataFrame:
        df = self.spark.read.load(format=self.FORMAT, **self.options)
        return self._on(dates, self.spec.conform(df))

    def upsert(self, df: DataFrame) -> None:
        if self.spec.merge is keep_least:
            # The connector can optimize an inner join on the full primary key into point lookups.
            keys = list(self.spec.keys)
            df = self._merged([df.select(keys).join(self.read(), keys), df])
        elif self.spec.merge is not keep_newest:
            raise ValueError(
                f"Table {self.spec.name} needs atomic writes; keep it in a folder"
            )
        self.spec.conform(df).write.save(
            format=self.FORMAT, mode="append", **self.options
        )

    def reload(self, df: DataFrame) -> None:
        writer = self.spec.conform(df).write.option("confirm.truncate", "true")
        writer.save(format=self.FORMAT, mode="overwrite", **self.options)


@dataclass(frozen=True)
class TableStore:
    """A storage location for keyed tables: a directory or `cassandra://KEYSPACE`."""

    spark: SparkSession
    location: str

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`. A Parquet table that was never written reads as empty."""
        scheme, _, keyspace = self.location.partition("://")
        if scheme == "cassandra" and keyspace:
            return CassandraTable(self.spark, spec, keyspace)
        return ParquetTable(self.spark, spec, f"{self.location}/{spec.name}")

    def read(self, spec: TableSpec, dates: Dates | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to `dates`."""
        return self.table(spec).read(dates)
