"""Row filtering and union helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the columns is NULL."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of `columns`. Each analysis passes only the columns it uses."""
    return df.filter(all_not_null(columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that downstream filters use the already computed columns.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    repeats any text parsing for every predicate. It does not push down a filter on a generator's
    output. The barrier also blocks column pruning, so select the required columns first.
    """
    return df.select(inline(array(struct("*"))))
