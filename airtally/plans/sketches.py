"""Estimates from mergeable, bounded-size sketches, for when exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    substr,
    xxhash64,
)

from airtally.operators.rows import drop_null_rows
from airtally.schema import ROUTE_FIELDS

# The relative rank error of each key's quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch tracking this many routes overcounts by under 0.00011 of all flights.
_MAX_TRACKED_ROUTES = 20_000
_MERGE_GROUPS = 256


def estimate_arrival_quantiles(
    flights: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles (e.g. `p50`) per key, with an exact `delay_count`.

    `flights` may be a streaming DataFrame.
    """
    probabilities = [p / 100 for p in percentiles]
    groups = drop_null_rows(flights, [*keys, "arr_delay"]).groupBy(*keys)
    estimated = groups.agg(
        count("*").alias("delay_count"),
        percentile_approx("arr_delay", probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    columns = (col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles))
    return estimated.select(*keys, "delay_count", *columns)


def build_service_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of services (carrier, dest, dep_time) per origin and year."""
    service_cols = ("carrier", "dest", "dep_time")
    keys = ("origin", "flight_year")
    groups = drop_null_rows(flights, [*keys, *service_cols]).groupBy(*keys)
    return groups.agg(
        hll_sketch_agg(xxhash64(*service_cols), _HLL_LOG_REGISTERS).alias("sketch")
    )


def estimate_distinct_services(sketches: DataFrame) -> DataFrame:
    """Estimate each origin's distinct services per year and overall (`period` "all").

    `sketches` is the output of `build_service_sketches`.
    """
    periods = explode(array(col("flight_year").cast("string"), lit("all")))
    groups = sketches.withColumn("period", periods).groupBy("origin", "period")
    return groups.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("services"))


def estimate_busiest_routes(
    flights: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find routes with at least 1 / `share_denominator` of all flights, in a single pass.

    Memory use is independent of the number of routes. Counts are never underestimated, so there
    are no false negatives, but routes just below the threshold may be included.
    """
    if not 1 <= share_denominator <= _MAX_TRACKED_ROUTES // 5:
        raise ValueError(f"The sketch cannot find shares of one in {share_denominator}")
    route_key = concat(length("origin"), lit(":"), "origin", "dest")
    # Merge sketches in two stages so the final task does not receive one per input partition.
    merge_group = (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    partials = (
        drop_null_rows(flights, ROUTE_FIELDS)
        .select(route_key.alias("route"), merge_group)
        .groupBy("merge_group")
    )
    partials = partials.agg(
        expr(f"approx_top_k_accumulate(route, {_MAX_TRACKED_ROUTES})").alias("sketch"),
        count("*").alias("flights"),
    )
    # approx_top_k_combine fails on empty input; grouping by a constant returns no rows instead.
    merged = partials.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ROUTES})").alias("sketch"),
        F.sum("flights").alias("total_flights"),
    )
    items = merged.selectExpr(
        "total_flights", f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_ROUTES}))"
    )
    origin_length, codes = (split("item", ":", 2)[i] for i in (0, 1))
    return items.filter(
        col("count") * share_denominator >= col("total_flights")
    ).select(
        left(codes, origin_length.cast("int")).alias("origin"),
        substr(codes, origin_length.cast("int") + 1).alias("dest"),
        col("count").alias("flight_estimate"),
        "total_flights",
    )
