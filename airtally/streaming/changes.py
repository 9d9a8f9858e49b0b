"""A change feed of carriers entering or leaving each airport's top N."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from airtally import catalog
from airtally.operators.aggregates import partial_sums, with_mean
from airtally.operators.ranking import rank_within_group
from airtally.operators.rows import union_by_name
from airtally.plans.flights import parse_flights
from airtally.plans.punctuality import TOP_N
from airtally.sources.tables import TableStore, TableSpec
from airtally.streaming.runner import StreamOptions, cached, start_foreach_batch

_KEY_SCHEMA = {"batch_id": "bigint", "origin": "string", "carrier": "string"}
_PARTIALS_SCHEMA = {"delay_sum": "double", "delay_count": "bigint"}

# Full rankings and running totals for the last two micro-batches, so that a replayed batch can
# still read the previous batch's state.
STANDINGS = TableSpec(
    "carrier_standings",
    _KEY_SCHEMA,
    {"rank": "int", "mean_delay": "double", **_PARTIALS_SCHEMA},
)
RANKING_CHANGES = TableSpec(
    "ranking_changes",
    _KEY_SCHEMA,
    {"change": "string", "old_rank": "int", "new_rank": "int", "mean_delay": "double"},
)


def start_ranking_changes(
    messages: DataFrame,
    store: TableStore,
    options: StreamOptions,
    n: int = TOP_N,
    batch_by: str | None = None,
) -> StreamingQuery:
    """Record the carriers that "entered" or "left" an origin's top `n` after each micro-batch.

    Carriers are ranked by running mean departure delay. Consumers can reconstruct the current
    top `n` by applying the rows of `ranking_changes` in `batch_id` order.

    `batch_by` names a column to use as each message's logical `batch_id`, such as its file number.
    The output is the same as running one micro-batch per ID, but multiple IDs are processed
    together. All IDs in a micro-batch must be greater than those in the previous one.
    """
    standings = store.table(STANDINGS)
    change_feed = store.table(RANKING_CHANGES)
    if options.is_fresh_start(store.spark, change_feed.spec.name):
        standings.truncate()
        change_feed.truncate()

    def process_batch(flights: DataFrame, batch_id: int) -> None:
        previous = standings.read().filter(col("batch_id") == batch_id - 1)

        @cached
        def write_rankings(ranks: DataFrame, batch_id: int) -> None:
            current = ranks.filter("is_latest").withColumn("batch_id", lit(batch_id))
            standings.reload(STANDINGS.conform(current).union(previous))
            change_feed.upsert(
                ranks.filter("change IS NOT NULL").withColumnRenamed("rank", "new_rank")
            )

        batched = flights.withColumn(
            "batch_id", col(batch_by) if batch_by else lit(batch_id)
        )
        ranks = _compute_batch_rankings(
            previous, partial_sums(batched, list(_KEY_SCHEMA), "dep_delay")
        )
        write_rankings(
            _with_change_type(ranks, n).filter("is_latest OR change IS NOT NULL"),
            batch_id,
        )

    passthrough_columns = [batch_by] if batch_by else []
    flights = parse_flights(
        messages, catalog.CARRIERS_BY_ORIGIN.fields, passthrough_columns
    )
    return start_foreach_batch(
        change_feed.spec.name, flights, "append", process_batch, options
    )


def _compute_batch_rankings(previous: DataFrame, new_partials: DataFrame) -> DataFrame:
    """Compute each origin's full ranking after every batch that updates it in `new_partials`.

    The `previous` standings sort first, with a null `batch_id`. `turn` numbers an origin's ranking
    snapshots. All windows share one shuffle by origin, with at most one row per carrier and batch.
    """
    origin_window = Window.partitionBy("origin")
    carrier_window = Window.partitionBy("origin", "carrier").orderBy("turn")
    partials = union_by_name(
        [new_partials, previous.select("origin", "carrier", *_PARTIALS_SCHEMA)]
    )
    sequenced = partials.withColumn(
        "turn", dense_rank().over(origin_window.orderBy("batch_id"))
    )
    sequenced = sequenced.withColumn("last_turn", F.max("turn").over(origin_window))
    # Forward-fill a carrier's totals until its next update, as other carriers can change its rank.
    valid_until = coalesce(lead("turn").over(carrier_window) - 1, "last_turn")
    totals = sequenced.withColumns(
        {
            "until": valid_until,
            **{c: F.sum(c).over(carrier_window) for c in _PARTIALS_SCHEMA},
        }
    )
    means = with_mean(totals).withColumn("turn", explode(sequence("turn", "until")))
    return rank_within_group(
        means, ["origin", "turn"], "carrier", "mean_delay"
    ).withColumns(
        {
            "batch_id": F.max("batch_id").over(Window.partitionBy("origin", "turn")),
            "old_rank": lag("rank").over(carrier_window),
            "is_latest": col("turn") == col("last_turn"),
        }
    )


def _with_change_type(ranks: DataFrame, n: int) -> DataFrame:
    """Add `change`, which is NULL unless a batch moved the carrier into or out of the top `n`."""
    was_top_n = coalesce(col("old_rank") <= n, lit(False))
    is_top_n = col("rank") <= n
    has_changed = col("batch_id").isNotNull() & (was_top_n != is_top_n)
    return ranks.withColumn(
        "change", when(has_changed, when(is_top_n, "entered").otherwise("left"))
    )
