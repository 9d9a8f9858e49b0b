"""Minimum-cost walks through a directed graph whose edges change from day to day.

Walks fan out widely at hubs, and a join would shuffle every extension of every walk. But a walk
only uses edges from the few days after its start. The work is therefore partitioned by start week
and source, and each task extends many walks at once in NumPy. A group has at most one row per
pair of graph nodes and day, so the graph bounds its size regardless of the number of queries.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, floor, lit, pmod, sequence, unix_date

from airtally.operators.joins import lookup_join
from airtally.operators.rows import union_by_name
from airtally.session import get_shuffle_partitions
from airtally.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_GROUPS = 4

_DAYS_PER_WEEK = 7
_SOURCE_BATCH_SIZE = 32


@dataclass(frozen=True)
class WalkConfig:
    """A walk has `steps` steps, `gap_days` apart. Each follows an edge or, if allowed, waits."""

    steps: int
    gap_days: int = 1
    may_wait: bool = False

    @property
    def offsets(self) -> list[int]:
        """Each step's offset from the start date, in days."""
        return [step * self.gap_days for step in range(self.steps)]


def compute_walk_costs(
    queries: DataFrame,
    edges: DataFrame,
    config: WalkConfig,
    source_groups: int = SOURCE_GROUPS,
) -> DataFrame:
    """Compute the minimum cost per step for each query whose endpoints are both in the graph.

    Both inputs must be unique on `src`, `dst` and `day`. An edge has an integer `cost`; a query's
    `day` is the start date of its walks. The result adds the array `costs` to the queries, with
    NULL for the steps after which no walk is at `dst`.
    """
    keys = ["week", "source_group"]
    search_df = build_search_groups(
        queries, materialize(edges, "timetable"), config, source_groups
    )
    groups = search_df.repartition(
        get_shuffle_partitions(search_df.sparkSession), *keys
    ).groupBy(keys)
    return groups.applyInArrow(
        lambda table: _compute_week_costs(table, config),
        "src string, dst string, day date, costs array<bigint>",
    )


def build_search_groups(
    queries: DataFrame, edges: DataFrame, config: WalkConfig, source_groups: int
) -> DataFrame:
    """Key queries by `week` and `source_group`, and replicate edges to the groups needing them."""
    nodes = edges.select(explode(array("src", "dst"))).distinct()
    for endpoint in ("src", "dst"):
        queries = lookup_join(queries, nodes.toDF(endpoint), [endpoint], "left_semi")
    day = unix_date("day")
    keyed_queries = queries.withColumns(
        {
            "week": floor(day / _DAYS_PER_WEEK),
            "source_group": pmod(F.hash("src"), source_groups),
        }
    )
    weeks = sequence(
        floor((day - max(config.offsets)) / _DAYS_PER_WEEK), floor(day / _DAYS_PER_WEEK)
    )
    weekly_edges = edges.withColumn("week", explode(weeks))
    replicated_edges = weekly_edges.withColumn(
        "source_group", explode(lit(list(range(source_groups))))
    )
    return union_by_name([replicated_edges, keyed_queries])


def _compute_week_costs(table: pa.Table, config: WalkConfig) -> pa.Table:
    endpoints = pa.concat_arrays(
        [*table["src"].chunks, *table["dst"].chunks]
    ).dictionary_encode()
    src, dst = np.split(endpoints.indices.to_numpy(), 2)
    day = table["day"].cast(pa.int32()).to_numpy()
    cost = table["cost"].cast(pa.float64()).to_numpy()
    is_query = np.isnan(cost)
    self_loops = np.arange(len(endpoints.dictionary) if config.may_wait else 0)

    def get_daily_edges(date: int) -> list[np.ndarray]:
        """Return the edges for `date` as arrays of src, dst and cost, sorted by dst."""
        mask = (day == date) & ~is_query
        columns = (
            np.r_[src[mask], self_loops],
            np.r_[dst[mask], self_loops],
            np.r_[cost[mask], 0 * self_loops],
        )
        order = np.argsort(columns[1])
        return [column[order] for column in columns]

    costs = np.full((len(day), config.steps), np.inf)
    for start_day in np.unique(day[is_query]):
        edges_by_step = [
            get_daily_edges(start_day + offset) for offset in config.offsets
        ]
        query_idx = np.flatnonzero(is_query & (day == start_day))
        batch_ids = (
            np.unique(src[query_idx], return_inverse=True)[1] // _SOURCE_BATCH_SIZE
        )
        for batch in (
            query_idx[batch_ids == batch_id] for batch_id in range(batch_ids.max() + 1)
        ):
            costs[batch] = _compute_cost_matrix(src[batch], dst[batch], edges_by_step)

    unreachable = np.isinf(costs[is_query]).ravel()
    values = pa.array(costs[is_query].ravel(), mask=unreachable).cast(pa.int64())
    cost_lists = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, config.steps), values
    )
    return (
        table.select(["src", "dst", "day"])
        .filter(is_query)
        .append_column("costs", cost_lists)
    )


def _compute_cost_matrix(
    sources: np.ndarray, targets: np.ndarray, edges_by_step: list[list[np.ndarray]]
) -> np.ndarray:
    """Return a matrix with the minimum cost of each source-target pair after each step."""
    cost_matrix = np.full((len(targets), len(edges_by_step)), np.inf)
    # `min_costs` has one row per node in `frontier`, which is sorted, and one column per source.
    frontier, source_idx = np.unique(sources, return_inverse=True)
    min_costs = np.where(np.eye(len(frontier)), 0, np.inf)
    for step, (src, dst, cost) in enumerate(edges_by_step):
        usable = np.isin(src, frontier)
        if not usable.any():
            break
        candidates = (
            min_costs[np.searchsorted(frontier, src[usable])] + cost[usable, np.newaxis]
        )
        frontier, dst_offsets = np.unique(dst[usable], return_index=True)
        min_costs = np.minimum.reduceat(candidates, dst_offsets)
        reached = np.isin(targets, frontier)
        cost_matrix[reached, step] = min_costs[
            np.searchsorted(frontier, targets[reached]), source_idx[reached]
        ]
    return cost_matrix
