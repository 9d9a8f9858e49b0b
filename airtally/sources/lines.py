"""Read and write cleaned lines, stored in a directory of text files or a `*.parquet` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from airtally.functions.codes import SPACE_PLACEHOLDER
from airtally.functions.text import format_cleaned_line, matches_glob
from airtally.operators.joins import broadcast_if_small
from airtally.schema import FLIGHT_SCHEMA, LINE_SCHEMA, to_ddl
from airtally.sources import filesystem
from airtally.sources.filesystem import Reader
from airtally.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Read `file_name` and `line` from all files, or from those whose names match `pattern`."""
    read = _read_line_table if filesystem.is_parquet(path) else _read_text_files
    return _filter_by_file_name(read(spark.read, path), pattern).select(
        "file_name", "line"
    )


def read_numbered_lines(
    spark: SparkSession, path: str, pattern: str | None = None
) -> DataFrame:
    """Like `read_lines`, but add `line_no`, the 1-based line number within each file.

    Large text files are still read in parallel blocks. A cumulative sum of the per-block line
    counts gives each block's line number offset.
    """
    if filesystem.is_parquet(path):
        return _filter_by_file_name(_read_line_table(spark.read, path), pattern)

    # Row IDs are consecutive within a block. Materialize them, because a second scan might split
    # the files differently if the cluster has gained or lost executors.
    filtered_lines = _filter_by_file_name(_read_text_files(spark.read, path), pattern)
    lines = materialize(
        filtered_lines.withColumn("row_id", monotonically_increasing_id()), "lines"
    )
    block_keys = ["file_path", "block_start"]
    block_stats = lines.groupBy(block_keys).agg(
        F.max("row_id").alias("last_id"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_keys, (last_line_no - col("last_id")).alias("shift")
    )
    return lines.join(
        broadcast_if_small(materialize(offsets, "line-shifts")), block_keys
    ).select("file_name", (col("row_id") + col("shift")).alias("line_no"), "line")


def stream_lines(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Like `read_lines`, but stream up to `max_files` new files per micro-batch."""
    reader = filesystem.create_file_stream_reader(spark, max_files)
    read = _read_line_table if filesystem.is_parquet(path) else _read_text_files
    lines = read(reader, filesystem.to_stream_path(spark, path))
    return _filter_by_file_name(lines, pattern).select("file_name", "line")


def _read_line_table(reader: Reader, path: str) -> DataFrame:
    return reader.schema(to_ddl(LINE_SCHEMA)).parquet(path)


def _read_text_files(reader: Reader, path: str) -> DataFrame:
    text_df = reader.text(path)
    # Spark reports URI-encoded file names, in which "+" is a literal plus, not an encoded space.
    decoded_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    file_name = (
        col("file_name").cast("string")
        if "file_name" in text_df.columns
        else decoded_name
    )
    return text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )


def _filter_by_file_name(lines: DataFrame, pattern: str | None) -> DataFrame:
    """Filter by file name glob. Spark prunes non-matching text files without opening them."""
    return lines.filter(matches_glob(col("file_name"), pattern)) if pattern else lines


def write_lines(lines: DataFrame, output: str, keep_names: bool = True) -> str:
    """Write the `line` column as text files under `<output>/lines` and return that path.

    Spark generates its own file names. `keep_names` partitions the output by `file_name`, so the
    readers above can recover the original names. Embedded line breaks are replaced with `~`.
    """
    path = f"{output}/lines"
    partition_cols = ["file_name"] if keep_names else []
    sanitized_line = regexp_replace("line", r"\r\n?|\n", SPACE_PLACEHOLDER).alias(
        "line"
    )
    writer = lines.select(*partition_cols, sanitized_line).write.partitionBy(
        partition_cols
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)
    return path


def write_flight_lines(flights: DataFrame, output: str) -> str:
    """Write typed flights as cleaned lines to `<output>/lines` and return that path."""
    lines = flights.select(format_cleaned_line(*map(col, FLIGHT_SCHEMA)).alias("line"))
    return write_lines(lines, output, keep_names=False)
