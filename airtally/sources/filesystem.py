"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so a path may be on HDFS, an object store or a local disk.
"""

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airtally.schema import ColumnTypes, to_ddl

Reader = DataFrameReader | DataStreamReader


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow's file systems can open on an executor."""
    return quote(re.sub("^s3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files_by_age(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the data files at a path, in the format of `_metadata.file_path`.

    The order matches a file stream's: oldest modification time first, with ties in listing order.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def walk(folder: JavaObject) -> Iterator[tuple[int, str]]:
        for status in fs.listStatus(folder):
            entry = path_class(status.getPath().toString())
            if entry.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from walk(entry)
            else:
                yield status.getModificationTime(), entry.toUri().toString()

    return [uri for _, uri in sorted(walk(hadoop_path), key=lambda file: file[0])]


def is_parquet(path: str) -> bool:
    """Return whether the path is a `*.parquet` table or a `column=value` partition of one."""
    return bool(re.search(r"\.parquet(/[^/=]+=[^/]*)*/*$", path))


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every new file, up to `max_files` per micro-batch.

    By default Spark would silently skip files that are a week older than the newest it has seen.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that a file stream accepts, converting a single file's path to a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path
    return f"{fs.makeQualified(hadoop_path).getParent().toString()}/{{{hadoop_path.getName()}}}"


def stream_parquet(
    spark: SparkSession, path: str, schema: ColumnTypes, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet table, which may be a single file, as a file stream."""
    return (
        create_file_stream_reader(spark, max_files)
        .schema(to_ddl(schema))
        .parquet(to_stream_path(spark, path))
    )


class OwnedParquetFolder:
    """A newly written Parquet directory that its creator can safely delete.

    The write fails if the directory exists, so `remove` cannot delete pre-existing data.
    """

    def __init__(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()):
        self._spark = df.sparkSession
        self._path = path
        self._schema = df.schema
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path, mode="errorifexists")

    def read(self) -> DataFrame:
        """Read back the rows that were written."""
        return self._spark.read.schema(self._schema).parquet(self._path)

    def remove(self) -> None:
        """Delete the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
