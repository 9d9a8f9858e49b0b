"""Monitor the topic's message volume, malformed message rate and idle gaps.

Windows use event time (`sent_at`). By default all late messages are included, and state grows by
one row per partition and window. Set `max_lateness`, such as "1 day", to add a watermark that
closes older windows.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lag,
    octet_length,
    unix_micros,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.text import split_cleaned_line
from airtally.schema import FLIGHT_SCHEMA
from airtally.sources.tables import TableStore, TableSpec
from airtally.streaming.runner import StreamOptions, start_upserts

HEALTH_WINDOW_SECONDS = 5
SESSION_GAP_SECONDS = 60

_WINDOW_KEY_SCHEMA = {"partition_id": "bigint", "window_start": "timestamp"}

FEED_HEALTH = TableSpec(
    "feed_health",
    _WINDOW_KEY_SCHEMA,
    {"messages": "bigint", "short_messages": "bigint", "line_bytes": "bigint"},
)
FEED_ACTIVITY = TableSpec(
    "feed_activity",
    _WINDOW_KEY_SCHEMA,
    {"first_sent": "timestamp", "last_sent": "timestamp", "messages": "bigint"},
)


def start_feed_health(
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Count messages, messages with too few fields, and total bytes per partition and window."""
    field_count = zeroifnull(
        array_size(split_cleaned_line(col("line"), len(FLIGHT_SCHEMA)))
    )
    health = _group_by_window(messages, HEALTH_WINDOW_SECONDS, max_lateness).agg(
        col("window.start").alias("window_start"),
        count("*").alias("messages"),
        count_if(field_count < len(FLIGHT_SCHEMA)).alias("short_messages"),
        F.sum(zeroifnull(octet_length("line"))).alias("line_bytes"),
    )
    return start_upserts(health, store.table(FEED_HEALTH), options)


def start_feed_activity(
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the activity table that `compute_feed_sessions` uses to sessionize the topic.

    `session_window` would sort all messages of a topic partition in one task. A session gap cannot
    fit inside a tumbling window of the same length, so each window's first and last timestamps
    are sufficient.
    """
    activity = _group_by_window(messages, SESSION_GAP_SECONDS, max_lateness).agg(
        col("window.start").alias("window_start"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        count("*").alias("messages"),
    )
    return start_upserts(activity, store.table(FEED_ACTIVITY), options)


def compute_feed_sessions(store: TableStore) -> DataFrame:
    """Sessionize each partition's activity, splitting on gaps longer than 60 seconds."""
    window_spec = Window.partitionBy("partition_id").orderBy("window_start")
    gap_micros = unix_micros("first_sent") - unix_micros(
        lag("last_sent").over(window_spec)
    )
    activity = store.read(FEED_ACTIVITY).withColumn(
        "resumes", gap_micros > SESSION_GAP_SECONDS * 10**6
    )
    sessionized = activity.withColumn("session", count_if("resumes").over(window_spec))
    sessions = sessionized.groupBy("partition_id", "session").agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("messages").alias("messages"),
    )
    return sessions.drop("session")


def _group_by_window(
    messages: DataFrame, seconds: int, max_lateness: str | None
) -> GroupedData:
    if max_lateness:
        messages = messages.withWatermark("sent_at", max_lateness)
    return messages.groupBy("partition_id", window("sent_at", f"{seconds} seconds"))
