"""Test graph operators against brute-force implementations on edge-case graphs."""

import itertools
import random

import pytest

from airtally.operators.components import connected_components
from airtally.operators.pagerank import pagerank
from airtally.operators.paths import cheapest_paths, fewest_hops
from airtally.queries import network, sql
from tests import brute_force
from tests.support import assert_same_rows, create_df, run_duckdb_sql


def build_edge_case_graph() -> list[tuple[str, str]]:
    """Build a graph with a hub, a long chain ending in a sink, and a separate two-node component."""
    rng = random.Random(1)
    spokes = [f"s{i}" for i in range(8)]
    edges = {("hub", s) for s in spokes} | {(s, "hub") for s in spokes[1:]}
    edges |= {tuple(rng.sample(spokes, 2)) for _ in range(12)}
    edges |= set(itertools.pairwise(["s0", *(f"c{i}" for i in range(12))]))
    return sorted(edges | {("i0", "i1"), ("i1", "i0")})


def assert_shortest_paths(paths_df, edges: list[tuple[str, str, float]]) -> None:
    actual = paths_df.collect()
    expected = [
        (*pair, cost) for pair, cost in brute_force.shortest_path_costs(edges).items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    edge_costs = {(src, dst): cost for src, dst, cost in edges}
    for source, target, cost, path in actual:
        assert (path[0], path[-1], len(set(path))) == (source, target, len(path))
        assert sum(
            edge_costs[edge] for edge in itertools.pairwise(path)
        ) == pytest.approx(cost)


@pytest.mark.parametrize("damping", [0.0, 0.85])
def test_pagerank_converges(spark, damping):
    edges = [(*edge, 1 + i**3 % 50) for i, edge in enumerate(build_edge_case_graph())]

    scores_df = pagerank(
        create_df(spark, edges, "src string, dst string, weight bigint"), damping
    )

    assert_same_rows(scores_df, brute_force.pagerank(edges, damping), tolerance=1e-8)


def test_fewest_hops_has_no_depth_limit(spark):
    edges = [*build_edge_case_graph(), ("hub", "hub")]

    hops_df = fewest_hops(create_df(spark, edges, "src string, dst string"))

    expected = brute_force.shortest_path_costs([(*edge, 1) for edge in edges])
    assert max(expected.values()) > 12
    assert_same_rows(hops_df, [(*pair, count) for pair, count in expected.items()])


def test_cheapest_paths_avoid_zero_cost_cycles(spark, monkeypatch):
    monkeypatch.setattr("airtally.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(2)
    edges = [
        (*edge, rng.choice([0.0, 0.0, 0.1, 0.3, 7.0]))
        for edge in build_edge_case_graph()
    ]

    paths_df = cheapest_paths(
        create_df(spark, edges, "src string, dst string, cost double")
    )

    assert_shortest_paths(paths_df, edges)


def test_connected_components_are_computed_per_graph(spark):
    chain = list(itertools.pairwise(f"n{i:03d}" for i in range(300)))
    graphs = {
        "awkward": [*build_edge_case_graph(), ("alone", "alone")],
        "cut": chain[:99] + chain[100:],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]

    edges_df = create_df(spark, edges, "name string, src string, dst string")
    actual_df = connected_components(edges_df, ["name"])

    expected = [
        (name, *row) for name in graphs for row in brute_force.components(graphs[name])
    ]
    assert_same_rows(actual_df, expected)


def test_airport_pagerank_weights_routes_by_flight_count(spark, odd_dir):
    routes_sql = f"SELECT origin, dest, count(*) FROM {sql.FLIGHTS} WHERE origin <> dest GROUP BY ALL"
    _, edges = run_duckdb_sql(odd_dir, routes_sql)

    actual_df = network.airport_pagerank(spark, odd_dir)

    assert_same_rows(actual_df, brute_force.pagerank(edges), tolerance=1e-8)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_least_delay_paths_clamp_negative_delays_to_zero(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, edges = run_duckdb_sql(
        data_dir,
        f"""SELECT origin, dest, avg(greatest(arr_delay, 0)) FROM {sql.FLIGHTS}
            WHERE origin <> dest AND arr_delay IS NOT NULL GROUP BY ALL""",
    )

    assert_shortest_paths(network.least_delay_paths(spark, data_dir), edges)
