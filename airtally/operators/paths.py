"""All-pairs shortest paths in a directed graph, using iterative joins.

The graph is a DataFrame of edges from `src` to `dst`, one per pair. Each step extends only the
frontier: the paths that the previous step found or improved. The search ends when it is empty.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from airtally.operators.joins import broadcast_if_small
from airtally.session import temporary_settings
from airtally.sources.scratch import IterationState, materialize

# Number of steps that run as a single query between state checkpoints.
_STEPS_PER_PASS = 5

# Each step fans out its input by the nodes' out-degree, which adaptive query execution does not
# account for when it coalesces small partitions.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


def fewest_hops(edges: DataFrame) -> DataFrame:
    """Return `source`, `target` and the minimum `hops` for each reachable pair of distinct nodes."""

    def select_best(paths: DataFrame) -> DataFrame:
        return paths.groupBy("source", "target").agg(
            F.min("cost").alias("cost"), bool_and("moved").alias("fresh")
        )

    paths = _relax_paths(edges.withColumn("cost", lit(1)), select_best)
    return paths.select("source", "target", col("cost").alias("hops"))


def cheapest_paths(edges: DataFrame) -> DataFrame:
    """Return `source`, `target`, the minimum `cost` and its `stops`. Edge costs must be >= 0."""

    def select_best(paths: DataFrame) -> DataFrame:
        # Break cost ties in favor of the existing path, so zero-cost cycles are never followed.
        best_paths = paths.groupBy("source", "target").agg(
            F.min(struct("cost", "moved", "stops")).alias("best")
        )
        extended_stops = array_append("best.stops", col("target"))
        return best_paths.select(
            "source",
            "target",
            "best.cost",
            when(col("best.moved"), extended_stops)
            .otherwise(col("best.stops"))
            .alias("stops"),
            col("best.moved").alias("fresh"),
        )

    return _relax_paths(edges, select_best).select("source", "target", "cost", "stops")


def _relax_paths(
    edges: DataFrame, select_best: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Relax edges until no path improves.

    `select_best` keeps one path per pair and sets `fresh` if that path is new or improved.
    """
    # A zero-cost self-loop on each node carries existing paths into the next step. Each step then
    # references the state only once, so the query plan grows linearly with the number of steps.
    self_loop = struct(col("src").alias("dst"), (col("cost") * 0).alias("cost"))
    out_edge = struct("dst", "cost")
    transitions = edges.filter("src <> dst").select(
        "src", inline(array(out_edge, self_loop))
    )
    transitions = (
        transitions.distinct()
        .toDF("target", "next", "step_cost")
        .withColumn("fresh", lit(True))
    )
    transitions = materialize(transitions, "moves")

    paths = transitions.filter("target = next").select(
        col("target").alias("source"),
        "target",
        col("step_cost").alias("cost"),
        array("target").alias("stops"),
        "fresh",
    )
    transitions = broadcast_if_small(transitions)
    path_updates = {
        "moved": coalesce(col("next") != col("target"), lit(False)),
        "target": coalesce("next", "target"),
        "cost": col("cost") + coalesce("step_cost", lit(0)),
    }
    state = IterationState("paths")
    while True:
        for _ in range(_STEPS_PER_PASS):
            paths = select_best(
                paths.join(transitions, ["target", "fresh"], "left").withColumns(
                    path_updates
                )
            )
        with temporary_settings(edges.sparkSession, _SMALL_PARTITION_CONF):
            paths = state.advance(paths)
        if paths.filter("fresh").isEmpty():
            return paths.filter("source <> target")
