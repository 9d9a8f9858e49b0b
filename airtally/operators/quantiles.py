"""Exact percentiles per key, without collecting all of a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    floor,
    log1p,
    signum,
    when,
    zeroifnull,
)

from airtally.operators.aggregates import count_by

# Values are bucketed into log-scale bands that widen by 1/256 each; 364,000 cover all doubles.
_BANDS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return `delay_count` and one column per percentile, such as `p50`, for each key.

    Percentile p is the smallest value with at least p% of the values at or below it. Spark's
    `percentile_disc` holds all of a key's distinct values in memory. This instead uses a histogram
    of value bands to locate the band containing each percentile, and sorts only those bands.
    """
    value = col(value_col)
    # Keep the band non-nullable. Otherwise Spark adds a null filter to one side of the join below,
    # and the two sides no longer share a single scan of the input.
    band = zeroifnull(floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT))
    value_counts = count_by(df, [*keys, value_col], "occurrences").withColumn(
        "band", band
    )

    key_window = Window.partitionBy(*keys)
    histogram = value_counts.groupBy(*keys, "band").agg(
        F.sum("occurrences").alias("in_band")
    )
    histogram = histogram.withColumns(
        {
            "below_band": F.sum("in_band").over(key_window.orderBy("band"))
            - col("in_band"),
            "delay_count": F.sum("in_band").over(key_window),
        }
    )
    ranks = {
        percentile: expr(f"(delay_count * {percentile:d} + 99) DIV 100")
        for percentile in percentiles
    }
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("below_band")).between(1, col("in_band")),
    )

    running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    candidates = value_counts.join(
        histogram.filter(contains_rank), [*keys, "band"]
    ).withColumn("at_or_below", col("below_band") + running_count)
    return candidates.groupBy(*keys, "delay_count").agg(
        *(
            F.min(when(col("at_or_below") >= rank, value)).alias(f"p{percentile}")
            for percentile, rank in ranks.items()
        )
    )
