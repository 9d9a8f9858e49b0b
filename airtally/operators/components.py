"""Connected components of multiple undirected graphs at once, by iterative contraction.

The algorithm follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). It needs a logarithmic number of iterations even on long chains, and no graph
has to fit in a single task.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from airtally.operators.joins import lookup_join
from airtally.sources.scratch import IterationState, materialize


def connected_components(
    input_edges: DataFrame, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and `component_size`.

    Edges between `src` and `dst` are undirected. The `graph_keys` columns identify each graph.
    """
    both_directions = array(
        struct(col("src").alias("node"), col("dst").alias("neighbour")),
        struct(col("dst").alias("node"), col("src").alias("neighbour")),
    )
    state = IterationState("component-links")
    edges = state.advance(
        input_edges.select(*graph_keys, inline(both_directions)).distinct()
    )

    leader_maps: list[DataFrame] = []
    for seed in itertools.count():
        leader_maps.append(
            materialize(_find_leaders(edges, graph_keys, seed), "component-leaders")
        )
        for node_col in ("node", "neighbour"):
            edges = _relabel_nodes(edges, leader_maps[-1], graph_keys, node_col)
        edges = state.advance(edges.filter("node <> neighbour").distinct())
        if edges.isEmpty():
            break

    # Later mappings cover progressively fewer nodes, so compose them from last to first.
    roots = leader_maps.pop()
    while leader_maps:
        roots = _relabel_nodes(leader_maps.pop(), roots, graph_keys, "leader")
    components = roots.groupBy(*graph_keys, "leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    members = lookup_join(roots, components, [*graph_keys, "leader"])
    return members.select(*graph_keys, "node", "component", "component_size")


def _find_leaders(edges: DataFrame, graph_keys: Sequence[str], seed: int) -> DataFrame:
    """Return each node's leader: the node with the lowest seeded hash within two hops."""

    def build_sort_key(node_col: str):
        return struct(
            xxhash64(node_col, lit(seed)).alias("order"), col(node_col).alias("node")
        )

    one_hop_min = edges.groupBy(*graph_keys, "neighbour").agg(
        F.min(least(build_sort_key("node"), build_sort_key("neighbour"))).alias("first")
    )
    candidates = lookup_join(edges, one_hop_min, [*graph_keys, "neighbour"])
    return candidates.groupBy(*graph_keys, "node").agg(
        F.min("first")["node"].alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, leaders: DataFrame, graph_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        *graph_keys, col("node").alias(node_col), col("leader").alias("merged")
    )
    joined = df.join(mapping, [*graph_keys, node_col], "left")
    return joined.withColumn(node_col, coalesce("merged", node_col)).drop("merged")
