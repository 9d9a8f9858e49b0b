"""Start streaming queries with shared options and stop them after an idle timeout."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.session import get_shuffle_partitions, temporary_settings
from airtally.sources import filesystem
from airtally.sources.tables import TableStore, Table

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    checkpoint: shared checkpoint root. Each query stores its offsets and state under its own name.
        Restarting a job with the same directory resumes it.
    interval_seconds: micro-batch trigger interval.
    idle_seconds: idle timeout after which `await_queries` stops the job. None disables it.
    drain: process all input available at startup, without pausing between batches, then stop.
    truncate: truncate the job's tables on a fresh start. Ignored when resuming.
    state_partitions: number of state store partitions, fixed on the first run. Defaults to the
        session's shuffle partition count.
    """

    checkpoint: str
    interval_seconds: float = 5
    idle_seconds: float | None = 60
    drain: bool = False
    truncate: bool = False
    state_partitions: int | None = None

    def is_fresh_start(self, spark: SparkSession, name: str) -> bool:
        """Return True if the named query has never started a micro-batch."""
        offset_files = filesystem.entries(spark, f"{self.checkpoint}/{name}/offsets")
        return not any(filename.isdigit() for filename in offset_files)

    def own_store(self, spark: SparkSession, name: str) -> TableStore:
        """Return the store for the named query's state tables, located in its checkpoint."""
        return TableStore(spark, f"{self.checkpoint}/{name}/tables")


class PollingQuery(StreamingQuery):
    """A query that polls for input on every trigger, so it produces batches even when idle."""

    def __init__(self, query: StreamingQuery, idle_seconds: Callable[[], float]):
        super().__init__(query._jsq)
        self.idle_seconds = idle_seconds


def start_foreach_batch(
    name: str,
    df: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    options: StreamOptions,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query. `handler` must be idempotent, as a restart replays a batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler)
    return _start_query(df.sparkSession, name, writer, options, settings or {})


def start_polling(
    spark: SparkSession, name: str, poll: Callable[[int], bool], options: StreamOptions
) -> PollingQuery:
    """Start a query that, on each trigger, calls `poll(batch_id)` until it reports no input."""
    last_input_time = last_poll_time = time.monotonic()

    def process_batch(_tick_df: DataFrame, batch_id: int) -> None:
        nonlocal last_input_time, last_poll_time
        while poll(batch_id):
            last_input_time = time.monotonic()
        last_poll_time = time.monotonic()

    ticks_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    query = start_foreach_batch(name, ticks_df, "append", process_batch, options)
    return PollingQuery(query, lambda: last_poll_time - last_input_time)


def start_upserts(
    df: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert the changed keys of a streaming aggregate into a table.

    Rows are running totals rather than increments, so replaying a batch is idempotent.
    """
    name = table.spec.name
    if options.truncate and options.is_fresh_start(df.sparkSession, name):
        table.truncate()
    return start_foreach_batch(
        name, df, "update", lambda batch_df, _: table.upsert(batch_df), options
    )


def start_appends(
    name: str,
    df: DataFrame,
    output_dir: str,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows exactly once to the Parquet table `<output_dir>/<name>`."""
    spark = df.sparkSession
    table_path = f"{output_dir}/{name}"
    # Spark would treat batches in the sink's metadata log as committed and silently skip them.
    has_metadata_log = filesystem.entries(spark, f"{table_path}/_spark_metadata")
    if has_metadata_log and options.is_fresh_start(spark, name):
        raise ValueError(
            f"{table_path} belongs to another checkpoint; resume that or use a new output"
        )
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )
    return _start_query(spark, name, writer, options, {})


def cached(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to persist its micro-batch, avoiding recomputation across actions."""

    def cached_handler(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cached_handler


def _start_query(
    spark: SparkSession,
    name: str,
    writer: DataStreamWriter,
    options: StreamOptions,
    settings: Mapping[str, str],
) -> StreamingQuery:
    if options.drain:
        writer = writer.trigger(availableNow=True)
    else:
        interval_ms = round(options.interval_seconds * 1000)
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    writer = writer.option("checkpointLocation", f"{options.checkpoint}/{name}")
    # A query copies the session's settings when it starts.
    num_partitions = str(options.state_partitions or get_shuffle_partitions(spark))
    with temporary_settings(spark, {_SHUFFLE_PARTITIONS: num_partitions, **settings}):
        return writer.start()


def await_queries(queries: Sequence[StreamingQuery], options: StreamOptions) -> None:
    """Block until the queries terminate or have all been idle for `idle_seconds`.

    If a query fails, stop the others and propagate its exception.
    """
    idle_timeout = None if options.drain else options.idle_seconds
    tracker = _IdleTracker()
    try:
        while active := [
            query for query in queries if not query.awaitTermination(0.001)
        ]:
            if idle_timeout is not None and tracker.idle_seconds(active) > idle_timeout:
                log.info("No input for %s seconds; stopping", idle_timeout)
                return
            active[0].awaitTermination(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()


class _IdleTracker:
    """Tracks how long a set of queries has been idle across repeated status checks."""

    def __init__(self) -> None:
        self._last_input = time.monotonic()
        self._batches: list[int | None] = []

    def idle_seconds(self, queries: Sequence[StreamingQuery]) -> float:
        polling = [query for query in queries if isinstance(query, PollingQuery)]
        non_polling = [query for query in queries if query not in polling]
        return min(
            [
                self._seconds_without_batch(non_polling),
                *(query.idle_seconds() for query in polling),
            ]
        )

    def _seconds_without_batch(self, queries: Sequence[StreamingQuery]) -> float:
        batch_ids = [getattr(query.lastProgress, "batchId", None) for query in queries]
        statuses = [query.status for query in queries]
        if batch_ids != self._batches or any(
            status["isDataAvailable"] for status in statuses
        ):
            self._last_input, self._batches = time.monotonic(), batch_ids
        # A query that is initializing or listing its source may still find input, so it isn't idle.
        if all(status["message"].startswith("Waiting") for status in statuses):
            return time.monotonic() - self._last_input
        return 0.0
