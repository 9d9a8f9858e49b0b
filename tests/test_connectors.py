"""Test the Kafka and Cassandra adapters, using Spark file formats in place of the connectors.

These tests cover column mapping and row merging. They do not connect to either system.
"""

import datetime

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from airtally import catalog
from airtally.jobs.incremental import DELAY_PARTIALS
from airtally.schema import to_ddl
from airtally.session import temporary_settings
from airtally.sources.tables import CassandraTable, TableStore
from airtally.sources.topic import KafkaTopic, open_topic
from airtally.streaming.runner import StreamOptions, start_foreach_batch, await_queries
from tests.support import create_df, create_lines_df, collect_sorted_rows

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


@pytest.fixture
def topic(spark, tmp_path, monkeypatch) -> KafkaTopic:
    # The broker addresses are fake.
    kafka_topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/flights")
    assert kafka_topic.options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092"
    }
    monkeypatch.setattr(KafkaTopic, "FORMAT", "parquet")
    kafka_topic.options["path"] = str(tmp_path / "records")
    return kafka_topic


def test_lines_are_published_as_values_without_keys(spark, topic):
    topic.publish(create_lines_df(spark, ["a b ", ""]), append=True)

    records_df = spark.read.parquet(topic.options["path"])
    assert (records_df.columns, collect_sorted_rows(records_df)) == (
        ["value"],
        [("",), ("a b ",)],
    )


@pytest.mark.parametrize(
    ("reader", "how"), [(DataFrameReader, "read"), (DataStreamReader, "stream")]
)
def test_subscribes_from_earliest_offsets(spark, topic, monkeypatch, reader, how):
    captured_options = {}
    records_df = create_df(spark, [], KAFKA_RECORD_SCHEMA)
    monkeypatch.setattr(
        reader,
        "load",
        lambda _, **options: captured_options.update(options) or records_df,
    )

    getattr(topic, how)()

    assert (captured_options["subscribe"], captured_options["startingOffsets"]) == (
        "flights",
        "earliest",
    )


def test_publish_rejects_non_empty_topic(spark, topic):
    create_df(spark, [(None, b"a ", 0, 0, None)], KAFKA_RECORD_SCHEMA).write.parquet(
        topic.options["path"]
    )

    with pytest.raises(ValueError, match="has messages"):
        topic.publish(create_lines_df(spark, ["a "]))
    assert topic.read().count() == 1


def test_kafka_records_map_to_message_schema(spark, topic, tmp_path):
    sent_at = datetime.datetime(2009, 3, 2, tzinfo=datetime.UTC)
    records = [(b"k", "é ".encode(), 1, 7, sent_at), (None, None, 1, 8, sent_at)]
    create_df(spark, records, KAFKA_RECORD_SCHEMA).write.parquet(topic.options["path"])

    streamed_rows = []
    options = StreamOptions(str(tmp_path / "checkpoints"), drain=True)
    with temporary_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        stream_df = topic.stream(batch_limit=10)
    query = start_foreach_batch(
        "all",
        stream_df,
        "append",
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df)),
        options,
    )
    await_queries([query], options)

    assert (
        collect_sorted_rows(topic.read())
        == streamed_rows
        == [(1, 7, sent_at, "k", "é "), (1, 8, sent_at, None, None)]
    )


def test_cassandra_upsert_never_increases_trip_delay(spark, tmp_path, monkeypatch):
    table = TableStore(spark, "cassandra://flights").table(catalog.TRIPS)
    assert table.options == {"keyspace": "flights", "table": "trips"}
    monkeypatch.setattr(CassandraTable, "FORMAT", "parquet")
    table.options["path"] = str(tmp_path / "inserts")

    def create_trips_df(*departures):
        rows = [
            ("BOS", "ATL", datetime.date(2008, 1, 1), *departure)
            for departure in departures
        ]
        return create_df(spark, rows, to_ddl(catalog.TRIPS.layout))

    table.reload(create_trips_df((700, 5), (800, 6)))
    table.upsert(create_trips_df((700, 9), (900, 1)))

    # The Parquet stub retains every insert, whereas Cassandra would keep the last write per key.
    assert [row[3:] for row in collect_sorted_rows(table.read())] == [
        (700, 5),
        (700, 5),
        (800, 6),
        (900, 1),
    ]


def test_cassandra_rejects_tables_requiring_atomic_writes(spark):
    with pytest.raises(ValueError, match="atomic"):
        TableStore(spark, "cassandra://flights").table(DELAY_PARTIALS).upsert(
            spark.range(0)
        )
