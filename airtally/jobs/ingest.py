"""Ingest raw files as cleaned lines, then load them into a typed table or publish them to a topic.

Each job writes to fixed subdirectories of its `output` and overwrites them on a rerun.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from airtally.operators.extraction import extract_archives, extract_csv_files
from airtally.plans import deliveries
from airtally.plans.flights import parse_flights
from airtally.plans.quality import with_validation_faults
from airtally.schema import CSV_POSITIONS
from airtally.sources.deliveries import read_archives, read_csv_files
from airtally.sources.flight_table import (
    FLIGHT_TABLE,
    YEAR_PARTITION,
    read_flight_table,
    with_year_partition,
)
from airtally.sources.lines import read_lines, read_numbered_lines, write_lines
from airtally.sources.topic import Topic

log = logging.getLogger(__name__)

# Default glob for selecting the cleaned files to publish to the topic.
DEFAULT_PUBLISH_GLOB = "*2008*.txt"


def ingest_archives(
    spark: SparkSession,
    source: str,
    output: str,
    positions: Sequence[int] = CSV_POSITIONS,
    keep_names: bool = True,
) -> DataFrame:
    """Convert the zipped CSV files under `source` to cleaned lines, skipping corrupt input.

    Writes plain text to `<output>/lines`, with one subdirectory per CSV file. Disabling
    `keep_names` produces fewer files, but the publish and merge jobs rely on those names, so only
    disable it if neither runs downstream. The output of `extract_archives` is written to
    `<output>/extracted` and returned.
    """
    extracted_df = extract_archives(read_archives(spark, source), positions)
    return _write_extracted(extracted_df, output, keep_names)


def extract_csv_columns(
    spark: SparkSession,
    source: str,
    output: str,
    positions: Sequence[int] = CSV_POSITIONS,
    keep_names: bool = True,
) -> DataFrame:
    """Convert uncompressed CSV files to cleaned lines. See `ingest_archives` for the outputs."""
    extracted_df = extract_csv_files(read_csv_files(spark, source), positions)
    return _write_extracted(extracted_df, output, keep_names)


def _write_extracted(
    extracted_df: DataFrame, output: str, keep_names: bool
) -> DataFrame:
    path = f"{output}/extracted"
    stored_df = _overwrite_parquet(extracted_df, path)
    lines = deliveries.get_extracted_lines(stored_df)
    write_lines(
        lines.withColumn("file_name", deliveries.cleaned_file_name()),
        output,
        keep_names,
    )
    failure_count, multiline_count = stored_df.agg(
        count("problem"), F.sum("multiline_records")
    ).first()
    if failure_count:
        log.warning(
            "%d files or members failed; see `problem` in %s", failure_count, path
        )
    if multiline_count:
        log.warning(
            "%d records held line breaks; see `multiline_records` in %s",
            multiline_count,
            path,
        )
    return stored_df


def build_flight_table(
    spark: SparkSession, source: str, output: str, pattern: str | None = None
) -> DataFrame:
    """Parse cleaned lines into the table `<output>/flights`, partitioned by year, and return it."""
    lines = read_numbered_lines(spark, source, pattern)
    flights = parse_flights(lines, keep=["file_name", "line_no"])
    _overwrite_parquet(
        with_year_partition(flights), f"{output}/{FLIGHT_TABLE}", YEAR_PARTITION
    )
    return read_flight_table(spark, output)


def quarantine_lines(
    spark: SparkSession, source: str, output: str, pattern: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return them with their `faults` column.

    Writes both partitions of `<output>/checked.parquet` in a single pass: `status=quarantined` and
    `status=accepted`. Downstream jobs can use the accepted partition as their source.
    """
    status = when(col("faults") == "", "accepted").otherwise("quarantined")
    validated_df = with_validation_faults(
        read_numbered_lines(spark, source, pattern)
    ).withColumn("status", status)
    stored_df = _overwrite_parquet(validated_df, f"{output}/checked.parquet", "status")
    return stored_df.filter(col("status") == "quarantined").drop("status")


def publish_lines(
    spark: SparkSession,
    source: str,
    topic: Topic,
    pattern: str = DEFAULT_PUBLISH_GLOB,
    append: bool = False,
) -> None:
    """Publish every line of the cleaned files matching `pattern` to the topic."""
    lines = read_lines(spark, source, pattern)
    if lines.isEmpty():
        log.warning(
            "No file in %s matches %s and has lines, so nothing is sent",
            source,
            pattern,
        )
    topic.publish(lines, append)


def _overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
