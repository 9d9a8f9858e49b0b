"""Helpers for preparing document DataFrames and materializing intermediate tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from airtally.llm.expressions import content_digest
from airtally.session import temporary_settings
from airtally.sources.scratch import materialize, stored_briefly

Materializer = Callable[[DataFrame, str], DataFrame]

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are never read again once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def materialize_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage so that it survives executor loss, and read it back."""
    with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a function like `materialize_to_storage` whose tables are deleted on context exit."""
    with ExitStack() as stack:

        def materialize_temporary(df: DataFrame, label: str) -> DataFrame:
            with temporary_settings(df.sparkSession, _MATERIALIZE_CONF):
                return stack.enter_context(stored_briefly(df, label))

        yield materialize_temporary


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def coalesce_by_size(df: DataFrame, task_bytes: int) -> DataFrame:
    """Coalesce partitions to about `task_bytes` each, without going below one partition per core."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_tasks = max(
        estimated_bytes // task_bytes + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(min(n_tasks, 2**31 - 1))


def nest_documents(docs: DataFrame, exclude_columns: Sequence[str] = ()) -> DataFrame:
    """Nest all columns except `exclude_columns` in a `doc` struct, alongside a non-null `text`.

    Temporary columns can then be added without colliding with the caller's column names.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.drop(*exclude_columns).columns
    ]
    return docs.select(struct(*columns).alias("doc"), text.alias("text"))


def deduplicate_texts(docs: DataFrame, materializer: Materializer) -> DataFrame:
    """Materialize each distinct `text` with its minimum `doc_id`, plus `text_id`, `digest`, `n_bytes`.

    Map-side aggregation removes duplicates before the shuffle, so a heavily duplicated text does
    not become a hot key.
    """
    deduplicated = (
        select_texts(docs).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    )
    with_metadata = deduplicated.select(
        "*",
        monotonically_increasing_id().alias("text_id"),
        content_digest(col("text")).alias("digest"),
        octet_length("text").alias("n_bytes"),
    )
    return materializer(with_metadata, "distinct-texts")
