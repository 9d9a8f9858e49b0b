"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, xxhash64

BROADCAST_LIMIT_BYTES = 32 * 2**20
MAX_PUSHDOWN_KEYS = 100

_BYTES_PER_FIELD = 16


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly
    from a shuffle, and a table that was just aggregated by the join keys does not. Adding a hash
    of the keys to the join forces that shuffle. It also lets Spark see the table's actual size and
    broadcast it if it is small.
    """
    key_hash = xxhash64(*join_keys)
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, table))
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate a materialized table's size and add a broadcast or sort-merge join hint.

    Spark's own estimate uses the file size, which can be far smaller than the in-memory size.
    """
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    row_count, *string_bytes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in string_cols)
    ).first()
    size_bytes = row_count * len(df.columns) * _BYTES_PER_FIELD + sum(
        filter(None, string_bytes)
    )
    return df.hint("broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge")


def push_down_key_filter(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Pre-filter `table` to a superset of the rows that match `keys_df`.

    A small set of distinct keys is pushed down to the data source, so that a single lookup avoids
    a full table scan. With many keys, filtering is left to the subsequent join.
    """
    keys = keys_df.distinct().head(MAX_PUSHDOWN_KEYS + 1)
    if len(keys) <= MAX_PUSHDOWN_KEYS:
        for key_col in keys_df.columns:
            table = table.filter(
                col(key_col).isin({key[key_col] for key in keys} - {None})
            )
    return table
