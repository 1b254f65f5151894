import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest

from hoodreach.operators import overlay, relaxation, routing
from hoodreach.operators.network import SUBGRAPH_KEYS, build_network
from hoodreach.operators.overlay import get_or_build_overlay
from hoodreach.operators.routing import (
    ConvergenceError,
    SearchConfig,
    find_nearest_routes,
    shortest_walks,
)
from hoodreach.sources import files
from hoodreach.sources.scratch import ZonedTable
from hoodreach.sources.tables import declared_schema
from tests.support import graphs
from tests.support.compare import assert_same_rows, final_plan, collect_rows

GRID_SIZE = 8
ISOLATED, UNLISTED = 900, 901
SMALL_BATCHES = SearchConfig(destinations_per_task=5, origins_per_task=20)


def make_network():
    """Build a grid with ties, one-way and zero-length edges, a hub, a disconnected component and a missing node."""
    rng = random.Random(3)
    neighbours = [
        (n, n + step)
        for n in range(GRID_SIZE**2)
        for step in (1, GRID_SIZE)
        if n + step < GRID_SIZE**2
    ]
    streets = [
        pair for a, b in neighbours for pair in ((a, b), (b, a)) if rng.random() < 0.85
    ]
    edges = [
        (a, b, rng.choice([0, 10, 10, 20]), rng.choice([0, 5, 9])) for a, b in streets
    ]
    edges += [(n, 27, 35, 1) for n in range(0, GRID_SIZE**2, 2)]
    edges += [(0, UNLISTED, 1, 1), (UNLISTED, 63, 1, 1), (800, 801, 5, 5), (5, 5, 0, 0)]
    nodes = [
        (n, 100.0 * (n % GRID_SIZE), 100.0 * (n // GRID_SIZE))
        for n in [*range(GRID_SIZE**2), 800, 801, ISOLATED]
    ]
    return nodes, edges + edges[:20]


NODES, EDGES = make_network()
ORIGINS = [(f"block {i}", node) for i, (node, _, _) in enumerate(NODES + NODES[:5])]
DESTINATIONS = [
    (i, node, "ab"[i % 2])
    for i, node in enumerate([9] * 6 + [3, 20, 31, 44, 50, 62, 801, ISOLATED])
]


def make_network_dfs(spark, nodes=NODES, edges=EDGES):
    walkable_edges = [(*edge, True) for edge in edges]
    return (
        spark.createDataFrame(walkable_edges, declared_schema("walk_edges")),
        spark.createDataFrame(nodes, declared_schema("walk_nodes")),
    )


@pytest.fixture(scope="module", params=["whole", "cut"])
def network(request, spark):
    graph = build_network(
        *make_network_dfs(spark), edges_per_piece=90 if request.param == "cut" else 1000
    )
    assert graph.has_gates == (request.param == "cut")
    return graph


@pytest.fixture(autouse=True)
def small_matrices(monkeypatch):
    monkeypatch.setattr(relaxation, "_COLUMNS", 3)
    monkeypatch.setattr(relaxation, "_ORIGINS", 7)
    monkeypatch.setattr(relaxation, "_OFFERS", 16)


@pytest.fixture(scope="module")
def ends(spark):
    return (
        spark.createDataFrame(ORIGINS, "dbuid string, node_id bigint").checkpoint(),
        spark.createDataFrame(
            DESTINATIONS, "mh_id bigint, node_id bigint, kind string"
        ).checkpoint(),
    )


def all_walks(edges=EDGES):
    costs = {
        mh_id: graphs.costs_to(node, graphs.index_incoming_edges(edges))
        for mh_id, node, _ in DESTINATIONS
    }
    return [
        (dbuid, mh_id, *costs[mh_id][node])
        for dbuid, node in ORIGINS
        for mh_id in costs
        if node in costs[mh_id]
    ]


def test_all_pairs_match_dijkstra(network, ends):
    assert_same_rows(
        shortest_walks(network, *ends, "mh_id", SMALL_BATCHES), all_walks()
    )


def test_exchanges_write_only_improved_costs_and_clean_up_scratch_files(
    spark, ends, monkeypatch
):
    original_write, writes = routing.scratch_table, []

    def spy_write(df):
        table = original_write(df)
        writes.append(
            (
                table.inputFiles(),
                table.filter("_home").collect() if "_found_in" in df.columns else [],
            )
        )
        return table

    monkeypatch.setattr(routing, "scratch_table", spy_write)
    monkeypatch.setattr(routing, "_EDGES_PER_ZONE", 50)
    monkeypatch.setattr(overlay, "PIECES_PER_GROUP", 2)
    assert_same_rows(
        shortest_walks(
            build_network(*make_network_dfs(spark), edges_per_piece=50), *ends, "mh_id"
        ),
        all_walks(),
    )
    exchanges = [rows for _, rows in writes if rows]
    best_costs = {}
    for row in (row for rows in exchanges for row in rows):
        key = (row["_destination"], row.node_id)
        cost = (row["_cost"], row["_tiebreak"])
        assert key not in best_costs or cost < best_costs[key]
        best_costs[key] = cost
    assert len(exchanges) > 2
    assert not any(
        files.exists(spark, path) for paths, _ in writes[:-1] for path in paths
    )


def test_later_exchanges_read_only_partitions_with_updates(spark, monkeypatch):
    original_read, reads = ZonedTable.read, []

    def spy_read(table, zones):
        df = original_read(table, zones)
        if "edges" in df.columns:
            reads.append(
                (
                    df.inputFiles(),
                    sorted(row["_chunk"] for row in df.select("_chunk").collect()),
                )
            )
            assert {
                int(re.search(r"_zone=(\d+)", path)[1]) for path in df.inputFiles()
            } == set(zones)
        return df

    monkeypatch.setattr(ZonedTable, "read", spy_read)
    monkeypatch.setattr(routing, "_EDGES_PER_ZONE", 0.01)
    monkeypatch.setattr(overlay, "PIECES_PER_GROUP", 2)
    # A one-way road split into ten subgraphs in five groups, with destinations at its last three nodes.
    road_dfs = make_network_dfs(
        spark,
        [(n, 100.0 * n, 0.0) for n in range(41)],
        [(n, n + 1, 7, 5) for n in range(40)],
    )
    origins = spark.range(41).selectExpr("id AS origin", "id AS node_id")
    destinations = spark.range(38, 41).selectExpr("id AS mh_id", "id AS node_id")
    walks = shortest_walks(
        build_network(*road_dfs, edges_per_piece=4),
        origins,
        destinations,
        "mh_id",
        SearchConfig(k=2),
    )
    expected = [
        (n, dst, 7 * (dst - n)) for n in range(41) for dst in range(max(n, 38), 41)[:2]
    ]
    assert_same_rows(walks.select("origin", "mh_id", "length_m"), expected)
    assert [groups for _, groups in reads] == [[0, 1, 2, 3, 4], [3], [2], [1], [0]]
    assert not any(files.exists(spark, path) for paths, _ in reads for path in paths)


@pytest.mark.parametrize("most_gates", [1000, 20])
def test_overlay_preserves_costs_between_boundary_nodes(spark, monkeypatch, most_gates):
    monkeypatch.setattr(overlay, "MOST_GATES", most_gates)
    network = build_network(*make_network_dfs(spark), edges_per_piece=70)
    boundary_nodes = {
        node for (node,) in network.members.filter("_gate").select("node_id").collect()
    }
    shortcuts = collect_rows(get_or_build_overlay(network).edges.drop(*SUBGRAPH_KEYS))
    assert ({node for edge in shortcuts for node in edge[:2]} <= boundary_nodes) == (
        most_gates == 1000
    )
    for target in boundary_nodes:
        actual, expected = (
            graphs.costs_to(target, graphs.index_incoming_edges(edges))
            for edges in (shortcuts, EDGES)
        )
        assert [actual.get(source) for source in boundary_nodes] == [
            expected.get(source) for source in boundary_nodes
        ]


def test_limit_applies_to_configured_cost_column(network, ends):
    config = SearchConfig(cost="time_s", tiebreak="length_m", limit=10)
    expected = [
        walk
        for walk in all_walks([(a, b, time, length) for a, b, length, time in EDGES])
        if walk[2] <= 10
    ]
    assert_same_rows(shortest_walks(network, *ends, "mh_id", config), expected)


def test_k_nearest_per_kind(network, ends):
    grouped_walks = defaultdict(list)
    k = {"a": 2, "b": 3}
    for dbuid, mh_id, metres, seconds in all_walks():
        grouped_walks[DESTINATIONS[mh_id][2], dbuid].append((metres, mh_id, seconds))
    ranked = [
        (*key, *walk, rank)
        for key, walks in grouped_walks.items()
        for rank, walk in enumerate(sorted(walks), 1)
    ]
    expected = [row for row in ranked if row[-1] <= k[row[0]]]
    result = shortest_walks(
        network, *ends, "mh_id", replace(SMALL_BATCHES, k=k, per="kind")
    )
    assert_same_rows(
        result.select("kind", "dbuid", "length_m", "mh_id", "time_s", "nearness"),
        expected,
    )


def nearest_walks(k):
    walks_by_block = defaultdict(list)
    for dbuid, mh_id, metres, seconds in sorted(
        all_walks(), key=lambda walk: (walk[2], walk[1])
    ):
        walks_by_block[dbuid].append(
            (dbuid, mh_id, metres, seconds, len(walks_by_block[dbuid]) + 1)
        )
    return [walk for walks in walks_by_block.values() for walk in walks[:k]]


def test_k_nearest_across_subgraphs_without_overlay(spark, ends):
    network = build_network(*make_network_dfs(spark), edges_per_piece=70)
    assert_same_rows(
        shortest_walks(network, *ends, "mh_id", SearchConfig(k=4, use_overlay=False)),
        nearest_walks(4),
    )
    assert network.has_gates and not network.overlays


def test_k_nearest_ranking_needs_no_extra_shuffle_or_sort(network, ends):
    walks = shortest_walks(network, *ends, "mh_id", replace(SMALL_BATCHES, k=4))
    assert not re.search(
        "Exchange|Sort|Window", final_plan(walks).split("MapInArrow")[0]
    )
    assert_same_rows(walks, nearest_walks(4))


@pytest.mark.parametrize("k", [1, 4, 20])
def test_task_ranks_more_destinations_than_matrix_columns(k):
    seeds = [(mh_id, node, 0, 0) for mh_id, node, _ in reversed(DESTINATIONS)]
    tables = (EDGES, seeds, [origin[::-1] for origin in ORIGINS])
    subgraph = (pa.array([dict(zip("abcd", row)) for row in rows]) for rows in tables)
    batches = (
        [column.to_pylist() for column in columns]
        for columns in relaxation._search_subgraph(*subgraph, k, None)
    )
    assert_same_rows(
        [row for columns in batches for row in zip(*columns)], nearest_walks(k)
    )


def test_batches_compute_boundary_costs_once_and_use_only_their_subgraphs(
    network, ends, monkeypatch
):
    original_settle = routing._settle_gates
    original_workplaces = routing._workplaces
    settle_calls = []
    edge_counts = []

    def spy_workplaces(subnetwork, origins, config):
        if "dbuid" in origins.columns:
            edge_counts.append(subnetwork.edges.count())
        return original_workplaces(subnetwork, origins, config)

    monkeypatch.setattr(routing, "_workplaces", spy_workplaces)
    monkeypatch.setattr(
        routing,
        "_settle_gates",
        lambda *args: settle_calls.append(1) or original_settle(*args),
    )
    batches = routing.iter_shortest_walk_batches(
        network, *ends, "mh_id", ["node_id >= 800", "node_id < 800"]
    )
    assert_same_rows(
        [walk for walks in batches for walk in collect_rows(walks)], all_walks()
    )
    assert (
        edge_counts == [1, network.n_edges - 1]
        and len(settle_calls) == network.has_gates
    )


def test_routes_are_shortest_paths_without_cycles(network, ends):
    routes = collect_rows(
        find_nearest_routes(network, *ends, "mh_id").select(
            "dbuid", "length_m", "mh_id", "route"
        )
    )
    nearest = {
        w[0]: (w[2], w[1])
        for w in sorted(all_walks(), key=lambda w: (w[2], w[1]), reverse=True)
    }
    assert {dbuid: (metres, mh_id) for dbuid, metres, mh_id, _ in routes} == nearest
    min_edge_lengths = {
        (a, b): metres for a, b, metres, _ in sorted(EDGES, reverse=True)
    }
    for dbuid, metres, mh_id, route in routes:
        assert (route[0], route[-1]) == (dict(ORIGINS)[dbuid], DESTINATIONS[mh_id][1])
        assert (
            len(set(route)) == len(route)
            and sum(min_edge_lengths[edge] for edge in pairwise(route)) == metres
        )


def test_subgraph_size_is_bounded_and_unconverged_search_raises(spark, ends):
    network = build_network(*make_network_dfs(spark), edges_per_piece=20)
    assert (
        network.edges.groupBy("_component", "_chunk")
        .count()
        .filter("count > 20")
        .isEmpty()
    )
    with pytest.raises(ConvergenceError):
        shortest_walks(network, *ends, "mh_id", SearchConfig(max_exchanges=1))


def test_large_lengths_do_not_overflow(spark, ends):
    edges = [(0, 1, 2**61, 2**40), (1, 9, 2**60, 2**40), (0, 9, 2**61 + 2**60, 2**42)]
    network = build_network(*make_network_dfs(spark, edges=edges))
    assert_same_rows(shortest_walks(network, *ends, "mh_id"), all_walks(edges))
