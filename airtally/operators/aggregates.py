"""Counts and means per key, from raw rows or a pre-aggregated summary.

Every aggregate is a sum or a count, which Spark partially aggregates in each task before the
shuffle. Skewed keys therefore add no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from airtally.operators.rows import all_not_null

# Number of raw rows in each group. The presence of this column marks a DataFrame as a summary.
ROW_COUNT_COLUMN = "summarized_rows"


def summarize(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate rows into sums and counts per key, keeping keys that contain NULLs.

    `count_by`, `partial_sums` and `mean_by` accept the summary in place of the raw rows, for any
    subset of its keys, so several aggregations can share one scan.
    """
    sums = [F.sum(value_col).alias(f"{value_col}_sum") for value_col in value_cols]
    counts = [
        F.count(value_col).alias(f"{value_col}_count") for value_col in value_cols
    ]
    return df.groupBy(*keys).agg(F.count("*").alias(ROW_COUNT_COLUMN), *sums, *counts)


def summary_mean(value_col: str) -> Column:
    """Return an aggregate for the mean of `value_col` over a summary; NULL if it has no values."""
    return try_divide(F.sum(f"{value_col}_sum"), F.sum(f"{value_col}_count"))


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key in `count_col`, excluding keys that contain NULLs."""
    count = F.sum(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else F.count("*")
    return _filter_valid_groups(
        df.groupBy(*keys).agg(count.alias(count_col)), keys, count_col
    )


def partial_sums(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `delay_sum` and `delay_count` for each fully non-null key with at least one value."""
    if ROW_COUNT_COLUMN in df.columns:
        total = F.sum(f"{value_col}_sum")
        count = F.sum(f"{value_col}_count")
    else:
        total = F.sum(value_col)
        count = F.count(value_col)
    sums = df.groupBy(*keys).agg(total.alias("delay_sum"), count.alias("delay_count"))
    return _filter_valid_groups(sums, keys, "delay_count")


def _filter_valid_groups(
    agg_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    # Combine the null check with the count so it runs once per group. A standalone predicate would
    # be pushed below the aggregation, where it would normalize every row's keys a second time.
    return agg_df.filter(when(all_not_null(keys), col(count_col)) > 0)


def with_mean(partials: DataFrame) -> DataFrame:
    """Add `mean_delay` to partial sums."""
    return partials.withColumn("mean_delay", try_divide("delay_sum", "delay_count"))


def mean_by(
    df: DataFrame, keys: Sequence[str], value_col: str, min_count: int = 1
) -> DataFrame:
    """Return `delay_count` and `mean_delay` for each key with at least `min_count` values.

    Keys that contain NULLs are excluded.
    """
    means = with_mean(partial_sums(df, keys, value_col)).drop("delay_sum")
    return means.filter(col("delay_count") >= min_count) if min_count > 1 else means


def merge_partials(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two sets of partial sums by key and compute the combined `mean_delay`."""
    grouped = left.unionByName(right).groupBy(*keys)
    return with_mean(
        grouped.agg(*(F.sum(c).alias(c) for c in ("delay_sum", "delay_count")))
    )
