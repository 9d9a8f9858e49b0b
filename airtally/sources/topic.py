"""The flight topic, backed by Kafka or a Parquet directory, with one cleaned line per message."""

from abc import ABC, abstractmethod
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from airtally.operators.joins import broadcast_if_small
from airtally.schema import MESSAGE_SCHEMA, to_ddl
from airtally.sources import filesystem


class Topic(ABC):
    """A topic of messages matching `schema.MESSAGE_SCHEMA`, always read from the beginning."""

    @abstractmethod
    def publish(self, lines: DataFrame, append: bool = False) -> None:
        """Publish each `line` with a null key. Expects an empty topic unless `append` is set."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch."""

    @abstractmethod
    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream all messages. `batch_limit` caps the Kafka offsets or files per micro-batch."""


class KafkaTopic(Topic):
    """A Kafka topic. Requires the Spark Kafka connector.

    Spark cannot delete messages, so publishing to a non-empty topic fails unless `append` is set.
    """

    FORMAT = "kafka"

    def __init__(self, spark: SparkSession, brokers: str, name: str):
        self._spark = spark
        self._name = name
        self.options = {"kafka.bootstrap.servers": brokers}

    def publish(self, lines: DataFrame, append: bool = False) -> None:
        if not append and not self.read().isEmpty():
            raise ValueError(
                f"Topic {self._name} has messages; use a new one or ask to append"
            )
        writer = lines.select(col("line").alias("value")).write.options(**self.options)
        writer.save(format=self.FORMAT, mode="append", topic=self._name)

    def read(self) -> DataFrame:
        return self._subscribe(self._spark.read)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        reader = self._spark.readStream
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return self._subscribe(reader)

    def _subscribe(self, reader: filesystem.Reader) -> DataFrame:
        records = reader.options(**self.options).load(
            format=self.FORMAT,
            subscribe=self._name,
            startingOffsets="earliest",
            # Split offset ranges to use every core even when topic partitions are few or skewed.
            minPartitions=self._spark.sparkContext.defaultParallelism,
        )
        return records.select(
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("message_offset"),
            col("timestamp").alias("sent_at"),
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("line"),
        )


class FolderTopic(Topic):
    """A topic stored as Parquet files in `<root>/<name>`. New files are read as new input.

    Publishing overwrites existing messages unless `append` is set.
    """

    # `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
    _POSITION_MASK = 2**33 - 1

    def __init__(self, spark: SparkSession, root: str, name: str = "messages"):
        self._spark = spark
        self._path = f"{root}/{name}"

    def publish(self, lines: DataFrame, append: bool = False) -> None:
        offset = monotonically_increasing_id().bitwiseAND(self._POSITION_MASK)
        if append and filesystem.exists(self._spark, self._path):
            offset += (
                self.read().agg(zeroifnull(F.max("message_offset") + 1)).first()[0]
            )
        messages = lines.select(
            spark_partition_id().cast("bigint").alias("partition_id"),
            offset.alias("message_offset"),
            current_timestamp().alias("sent_at"),
            lit(None).cast("string").alias("message_key"),
            "line",
        )
        messages.write.parquet(self._path, mode="append" if append else "overwrite")

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have partition IDs, offsets and timestamps."""
        messages.select(*MESSAGE_SCHEMA).write.parquet(self._path, mode="append")

    def read(self) -> DataFrame:
        return self._spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self._path)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        return filesystem.stream_parquet(
            self._spark, self._path, MESSAGE_SCHEMA, batch_limit
        )

    def numbered_stream(self) -> DataFrame:
        """Stream all messages with `file_no`, the source file's index in arrival order.

        Intended for runs that drain the topic: files arriving after this call share one index.
        """
        paths = pa.array(
            filesystem.list_files_by_age(self._spark, self._path), pa.string()
        )
        indices = pa.array(range(len(paths)), pa.int64())
        files = self._spark.createDataFrame(
            pa.table({"file_path": paths, "file_no": indices})
        )
        messages = self.stream().select(*MESSAGE_SCHEMA, "_metadata.file_path")
        indexed = messages.join(broadcast_if_small(files), "file_path", "left")
        return indexed.select(
            *MESSAGE_SCHEMA, coalesce("file_no", lit(len(paths))).alias("file_no")
        )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at `location`, either `kafka://BROKERS/NAME` or a directory."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"))
    return FolderTopic(spark, location)
