"""Incrementally ingest cleaned files and archives from a landing directory."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.extraction import extract_archives
from airtally.operators.joins import lookup_join
from airtally.operators.rows import union_by_name
from airtally.plans import deliveries
from airtally.plans.flights import parse_flights
from airtally.sources import filesystem
from airtally.sources.deliveries import (
    list_archives,
    repartition_files,
    stream_archive_table,
)
from airtally.sources.flight_table import (
    FLIGHT_TABLE,
    YEAR_PARTITION,
    with_year_partition,
)
from airtally.sources.scratch import stored_briefly
from airtally.sources.tables import WRITE_NO, TableStore, TableSpec
from airtally.streaming.runner import (
    StreamOptions,
    start_appends,
    start_foreach_batch,
    start_polling,
)

log = logging.getLogger(__name__)


def start_flight_ingest(
    lines: DataFrame, output: str, options: StreamOptions
) -> StreamingQuery:
    """Parse each line and append it exactly once to `<output>/flights`, partitioned by year."""
    flights = with_year_partition(parse_flights(lines, keep=["file_name"]))
    return start_appends(
        FLIGHT_TABLE, flights, output, options, partition_by=[YEAR_PARTITION]
    )


def _keep_latest_delivery(df: DataFrame, _spec: TableSpec) -> DataFrame:
    """Merge rule: keep the rows of each file name's latest delivery across all writes."""
    version_columns = ["modified_at", "file_path", "member_name", WRITE_NO]
    headers = df.filter(col("line_no") == 0).groupBy("file_name")
    latest = headers.agg(F.max(struct(version_columns)).alias("latest")).select(
        "file_name", "latest.*"
    )
    return lookup_join(df, latest, ["file_name", *version_columns], "left_semi")


# Each delivery has a header row (`line_no` 0), so even an empty one can supersede older ones.
CLEANED_FILES = TableSpec(
    "cleaned_files",
    {"file_name": "string", "line_no": "bigint"},
    {
        "file_path": "string",
        "member_name": "string",
        "modified_at": "timestamp",
        "line": "string",
    },
    merge=_keep_latest_delivery,
)
FAILED_DELIVERIES = TableSpec(
    "failed_deliveries",
    {"file_path": "string", "member_name": "string"},
    {"problem": "string"},
)
# A file at a known path counts as a new delivery if its modification time or size has changed.
EXTRACTED_DELIVERIES = TableSpec(
    "unpacked_deliveries",
    {"file_path": "string", "modified_at": "timestamp", "file_size": "bigint"},
    {"batch_id": "bigint"},
)


def start_archive_ingest(
    source: str, store: TableStore, options: StreamOptions, max_files: int | None = None
) -> StreamingQuery:
    """Ingest new archives from `source`, replacing the existing lines of redelivered CSV files.

    Modification time determines the latest version, regardless of arrival order. Failed archives
    and members leave existing data unchanged and are recorded in `failed_deliveries`.

    Spark's file source processes each path only once, so a directory tree is instead listed on
    every trigger and compared with the deliveries recorded in the checkpoint.
    """
    spark = store.spark
    query_name = CLEANED_FILES.name
    files_table = store.table(CLEANED_FILES)
    failures_table = store.table(FAILED_DELIVERIES)
    if options.truncate and options.is_fresh_start(spark, query_name):
        files_table.truncate()
        failures_table.truncate()

    def ingest_batch(archives: DataFrame, batch_id: int) -> None:
        with stored_briefly(extract_archives(archives), "extracted") as extracted:
            failures = deliveries.get_extraction_failures(extracted).dropDuplicates(
                list(failures_table.spec.keys)
            )
            if count := failures.count():
                failures_table.upsert(failures)
                log.warning(
                    "Batch %d: %d failures went to %s",
                    batch_id,
                    count,
                    failures_table.spec.name,
                )
            files_table.upsert(
                _keep_latest_delivery(_get_valid_rows(extracted), CLEANED_FILES)
            )

    if filesystem.is_parquet(source):
        archives = stream_archive_table(spark, source, max_files)
        return start_foreach_batch(
            query_name, archives, "append", ingest_batch, options
        )

    processed_table = options.own_store(spark, query_name).table(EXTRACTED_DELIVERIES)

    def poll(batch_id: int) -> bool:
        listing = list_archives(spark, source).dropna(
            subset=list(processed_table.spec.keys)
        )
        pending = listing.join(
            processed_table.read(), list(processed_table.spec.keys), "left_anti"
        )
        with stored_briefly(
            pending.limit(max_files) if max_files else pending, "arrivals"
        ) as new_archives:
            if new_archives.isEmpty():
                return False
            ingest_batch(repartition_files(new_archives), batch_id)
            processed_table.upsert(new_archives.withColumn("batch_id", lit(batch_id)))
            return True

    return start_polling(spark, query_name, poll, options)


def _get_valid_rows(extracted: DataFrame) -> DataFrame:
    """Build the `CLEANED_FILES` rows for all successfully extracted archive members."""
    members = extracted.filter("kind = 'member' AND problem IS NULL")
    headers = members.selectExpr(
        "file_path", "member_name", "modified_at", "0L AS line_no"
    )
    df = union_by_name(
        [headers, deliveries.get_extracted_lines(extracted, "modified_at")]
    )
    return df.withColumns(
        {"file_name": deliveries.cleaned_file_name(), WRITE_NO: lit(0)}
    )


def read_delivered_lines(store: TableStore) -> DataFrame:
    """Read the current cleaned lines with their source archive paths."""
    lines = store.read(CLEANED_FILES).filter(col("line_no") > 0)
    return lines.select("file_name", "line_no", "file_path", "line")
