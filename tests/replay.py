"""Replay recorded messages in their original order to exercise a streaming job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from airtally.sources.topic import FolderTopic


def replay(
    messages_df: DataFrame, topic: FolderTopic, steps: int
) -> Iterator[DataFrame]:
    """Append messages to a topic in equal `sent_at` intervals, yielding its stream after each."""
    sent_micros = unix_micros("sent_at")
    min_micros, max_micros = (
        bound or 0
        for bound in messages_df.agg(F.min(sent_micros), F.max(sent_micros)).first()
    )
    interval_micros = (max_micros - min_micros) // steps + 1
    for step in range(steps):
        start, end = (
            timestamp_micros(lit(min_micros + interval_micros * s))
            for s in (step, step + 1)
        )
        topic.append(
            messages_df.filter((col("sent_at") >= start) & (col("sent_at") < end))
        )
        yield topic.stream()
