"""Input table readers and a per-query scratch workspace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airtally import schema
from airtally.functions.text import matches_glob
from airtally.jobs.ingest import DEFAULT_PUBLISH_GLOB
from airtally.plans.flights import normalize_flights
from airtally.sources import filesystem
from airtally.sources.lines import read_lines
from airtally.sources.scratch import new_scratch_path
from airtally.sources.tables import TableStore
from airtally.sources.topic import FolderTopic
from airtally.streaming.runner import StreamOptions, await_queries

TABLES = {
    "flights": schema.FLIGHT_SCHEMA,
    "flight_lines": schema.LINE_SCHEMA,
    "flight_messages": schema.MESSAGE_SCHEMA,
    "flight_archives": schema.ARCHIVE_SCHEMA,
    "csv_files": schema.CSV_FILE_SCHEMA,
    "origin_requests": schema.ORIGIN_REQUEST_SCHEMA,
    "route_requests": schema.ROUTE_REQUEST_SCHEMA,
    "trip_requests": schema.TRIP_REQUEST_SCHEMA,
    "load_runs": schema.LOAD_RUN_SCHEMA,
    "load_lines": schema.LOAD_LINE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory containing a `<name>.parquet` file or directory for each table in `TABLES`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema, without normalization."""
        return self.spark.read.schema(schema.to_ddl(TABLES[table_name])).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return filesystem.stream_parquet(
            self.spark, self.path(table_name), TABLES[table_name]
        )

    def flights(self) -> DataFrame:
        """Read and normalize the typed flights table."""
        return normalize_flights(self.read("flights"))

    def lines(self) -> DataFrame:
        """Read the lines of all cleaned files."""
        return read_lines(self.spark, self.path("flight_lines"))

    def published_lines(self) -> DataFrame:
        """Read the lines of the cleaned files that are published to the topic."""
        return read_lines(self.spark, self.path("flight_lines"), DEFAULT_PUBLISH_GLOB)

    def history_lines(self) -> DataFrame:
        """Read the lines of the cleaned files that are not published to the topic."""
        return self.lines().filter(
            ~matches_glob(col("file_name"), DEFAULT_PUBLISH_GLOB)
        )

    def messages(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the topic from the beginning, optionally limiting the files per micro-batch."""
        return FolderTopic(self.spark, self.folder, "flight_messages.parquet").stream(
            max_files_per_trigger
        )

    def numbered_messages(self) -> DataFrame:
        """Stream the topic from the beginning, with each message's zero-based `file_no`."""
        return FolderTopic(
            self.spark, self.folder, "flight_messages.parquet"
        ).numbered_stream()


class Workspace:
    """A new scratch directory for query output, a table store and streaming checkpoints."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        root = new_scratch_path(spark, "query")
        self.output = f"{root}/output"
        self.store = TableStore(spark, f"{root}/tables")
        self.topic = FolderTopic(spark, f"{root}/topic")
        # Checkpoints are not reused across runs, so match state partitions to the current cores.
        cores = spark.sparkContext.defaultParallelism
        self.options = StreamOptions(
            f"{root}/checkpoints", drain=True, state_partitions=cores
        )

    def drain(self, query: StreamingQuery) -> None:
        """Wait until a query that was started with `options` has processed all its input."""
        await_queries([query], self.options)

    def read_output(
        self, table_name: str, column_types: schema.ColumnTypes
    ) -> DataFrame:
        """Read a Parquet table that a streaming query wrote to the output directory."""
        reader = self._spark.read.schema(schema.to_ddl(column_types))
        return reader.parquet(f"{self.output}/{table_name}").select(*column_types)
