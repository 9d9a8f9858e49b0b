"""Request tables: each row has a `request_id` and query parameters with raw, user-entered codes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.codes import normalize_key
from airtally.operators.joins import lookup_join
from airtally.operators.rows import prevent_filter_pushdown, drop_null_rows


def normalize_requests(requests: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Select `request_id` and `key_cols`, normalizing string codes to match the stored format."""
    types = dict(requests.dtypes)
    columns = (
        normalize_key(col(c)).alias(c) if types[c] == "string" else c for c in key_cols
    )
    return prevent_filter_pushdown(requests.select("request_id", *columns))


def solve_distinct_requests(
    requests: DataFrame,
    key_cols: Sequence[str],
    solve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `solve` on the deduplicated request keys and join the results back to the requests."""
    valid_requests = drop_null_rows(normalize_requests(requests, key_cols), key_cols)
    return lookup_join(
        valid_requests, solve(valid_requests.select(*key_cols).distinct()), key_cols
    )
