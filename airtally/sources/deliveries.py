"""Read source files from a directory tree or a Parquet table of compacted small files.

In both cases each file is a row of `schema.DELIVERY_SCHEMA`. Files from a table have inline bytes.
Files in a tree are opened from their `location` by the extraction task, so they can be of any size.

Directory listing also runs on the executors. Spark's built-in listing would skip empty files and
names that start with `_` or `.`, which must be ingested too.
"""

import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from airtally.functions.text import matches_glob
from airtally.schema import ARCHIVE_SCHEMA, CSV_FILE_SCHEMA, DELIVERY_SCHEMA, to_ddl
from airtally.session import get_shuffle_partitions
from airtally.sources import filesystem

# Pickle this module's functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_PATTERN = "*.zip"

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "file_size": pa.int64(),
        "location": pa.string(),
        "is_folder": pa.bool_(),
    }
)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per `*.zip` file under `root`, at any depth."""
    if filesystem.is_parquet(root):
        return _filter_archives(
            _conform_to_schema(spark.read.schema(to_ddl(ARCHIVE_SCHEMA)).parquet(root))
        )
    return repartition_files(list_archives(spark, root))


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """List the `*.zip` files currently in a directory tree, without `repartition_files` applied."""
    return _filter_archives(_list_tree(spark, root))


def stream_archive_table(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table of archives as a file stream."""
    return _filter_archives(
        _conform_to_schema(
            filesystem.stream_parquet(spark, path, ARCHIVE_SCHEMA, max_files)
        )
    )


def read_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under `root`, at any depth."""
    if filesystem.is_parquet(root):
        files = spark.read.schema(to_ddl(CSV_FILE_SCHEMA)).parquet(root)
        return _conform_to_schema(files.withColumnRenamed("file_text", "file_bytes"))
    return repartition_files(_list_tree(spark, root))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing for parallelism. Spark would use few tasks, as it is so small."""
    return files.repartition(get_shuffle_partitions(files.sparkSession))


def _filter_archives(files: DataFrame) -> DataFrame:
    return files.where(matches_glob(col("file_path"), ARCHIVE_PATTERN))


def _conform_to_schema(files: DataFrame) -> DataFrame:
    columns = {
        name: col(name) if name in files.columns else lit(None)
        for name in DELIVERY_SCHEMA
    }
    return files.select(
        *(
            columns[name].cast(DELIVERY_SCHEMA[name]).alias(name)
            for name in DELIVERY_SCHEMA
        )
    )


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the root in one task, then recursively list its subdirectories in parallel."""
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)
    root_df = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"),
        lit(filesystem.to_arrow_uri(spark, root)).alias("location"),
        lit(True).alias("is_folder"),
    )
    schema = from_arrow_schema(_LISTING_SCHEMA)
    children = repartition_files(
        root_df.mapInArrow(partial(_expand_folders, False), schema)
    )
    entries = children.mapInArrow(partial(_expand_folders, True), schema)
    return _conform_to_schema(entries.where(~col("is_folder")))


def _expand_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents and pass file entries through unchanged."""
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [x for x in entries if not x["is_folder"]], _LISTING_SCHEMA
        )
        for folder in (entry for entry in entries if entry["is_folder"]):
            yield pa.RecordBatch.from_pylist(
                list(_list_folder(folder, recursive)), _LISTING_SCHEMA
            )


def _list_folder(folder: dict, recursive: bool) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(folder["location"])
    for info in fs.get_file_info(FileSelector(path, recursive=recursive)):
        relative_path = info.path.removeprefix(path).lstrip("/")
        yield {
            "file_path": f"{folder['file_path']}/{relative_path}".lstrip("/"),
            "modified_at": info.mtime,
            "file_size": info.size,
            "location": f"{folder['location'].rstrip('/')}/{quote(relative_path)}",
            "is_folder": info.type == FileType.Directory,
        }
