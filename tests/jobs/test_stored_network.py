"""Tests for routing on a persisted network and on a network with all barriers removed."""

from collections import defaultdict
from copy import copy
from statistics import fmean

import pytest

from hoodreach.plans import matrix, walk_store, walking
from hoodreach.plans.barriers import barrier_detours
from hoodreach.plans.inputs import Inputs
from tests.support import graphs, samples
from tests.support.compare import assert_same_rows


@pytest.fixture(autouse=True)
def pieces_smaller_than_the_network(monkeypatch):
    monkeypatch.setattr(walking, "EDGES_PER_PIECE", 250)


def test_new_destinations_reuse_partitioned_network_and_snapped_blocks(
    spark, rough, tmp_path, monkeypatch
):
    folder = samples.write_tables(tmp_path / "in", samples.world_to_tables(rough))
    out = tmp_path / "out"
    components = walking.prepare_walk_network(spark, folder, out)
    edges = [edge[:2] for edge in rough.usable_edges if edge[0] != edge[1]]
    groups = graphs.groups({node for edge in edges for node in edge}, edges)
    expected = [
        (min(nodes), len(nodes), sum(len(rough.blocks_at[node]) for node in nodes))
        for nodes in groups
    ]
    assert_same_rows(components.select("component_id", "n_nodes", "n_blocks"), expected)
    assert not components.filter("n_pieces > 1 AND n_gates > 0").isEmpty()

    def fail_on_recompute(*_):
        raise AssertionError("a stored stage was computed again")

    monkeypatch.setattr(walking, "build_network", fail_on_recompute)
    monkeypatch.setattr("hoodreach.operators.overlay._build_overlay", fail_on_recompute)
    monkeypatch.setattr(Inputs, "centroids_of", fail_on_recompute)
    addresses = rough.gazetteer[::40]
    destinations = spark.createDataFrame(
        addresses, "address_id bigint, address string, lat double, lon double"
    )
    walks = walking.block_walk_distances(spark, folder, out, destinations, "address_id")
    assert_same_rows(walks, rough.walks_to(rough.positions(addresses)))

    ledger = walk_store.resumable_walk_distances(spark, folder, out)
    assert ledger.groupBy().sum("n_pairs").first()[0] == len(rough.walks)

    samples.add_file(folder, "walk_edges", [(1, 2, 3, 4, True)])
    walking.stored_origins(Inputs(spark, folder), str(out))
    with pytest.raises(AssertionError, match="computed again"):
        walking.stored_network(Inputs(spark, folder), str(out))


def walks_between(world, origins, destinations, quickest=False):
    order = -1 if quickest else 1
    incoming_edges = graphs.index_incoming_edges(
        [(*edge[:2], *edge[2:][::order]) for edge in world.usable_edges]
    )
    starts, ends = (
        world.snapped(world.positions(locations))
        for locations in (origins, destinations)
    )
    for destination, end_node in ends.items():
        costs = graphs.costs_to(end_node, incoming_edges)
        yield from (
            (origin, destination, *costs[node][::order])
            for origin, node in starts.items()
            if node in costs
        )


def test_matrix_searches_from_smaller_side_on_stored_overlay(
    spark, rough, tmp_path, monkeypatch
):
    small = rough.gazetteer[::90]
    large = rough.gazetteer[::7]
    # Duplicate locations and null IDs must not add output rows.
    tables = [[*small, small[0], (None, *small[1][1:])], large]
    schema = "id bigint, address string, lat double, lon double"
    origins, destinations = (spark.createDataFrame(rows, schema) for rows in tables)
    walking.stored_network(Inputs(spark, rough.folder), str(tmp_path))
    original_search = matrix.shortest_walks
    seed_sides = []
    monkeypatch.setattr(
        matrix,
        "shortest_walks",
        lambda *args: seed_sides.append(args[3]) or original_search(*args),
    )
    monkeypatch.delattr("hoodreach.operators.overlay._build_overlay")
    result = matrix.walk_matrix(
        spark, rough.folder, tmp_path, origins, "id", destinations, "id"
    )
    assert_same_rows(result, walks_between(rough, small, large))
    assert seed_sides == ["origin"] and not result.isEmpty()


def test_matrix_returns_k_quickest_walks_within_time_limit(spark, rough):
    by_origin = defaultdict(list)
    for walk in sorted(
        walks_between(rough, rough.gazetteer, rough.facilities, True),
        key=lambda walk: walk[::-2],
    ):
        by_origin[walk[0]].append(walk)
    expected = [
        walk for walks in by_origin.values() for walk in walks[:2] if walk[3] <= 600
    ]
    assert_same_rows(
        matrix.walk_matrix(spark, rough.folder, quickest=True, nearest=2, limit=600),
        expected,
    )


def test_barrier_detours(spark, world):
    barrier_free = copy(world)
    barrier_free.usable_edges = [
        edge[:4]
        for edge in world.walk_edges
        if None not in edge[:4] and min(edge[2:4]) >= 0
    ]
    distances = [
        world.least(world.walks),
        world.least(barrier_free.walks_to(world.pins)),
    ]
    expected = []
    ks = (1, 3, 10, len(world.facilities) + 11)
    for dbuid in world.block_nodes:
        for k in ks:
            nearest = (
                sorted(min_distances[dbuid].values())[:k] for min_distances in distances
            )
            walk_m, open_m = (
                fmean(metres) if len(metres) == k else None for metres in nearest
            )
            expected.append(
                (dbuid, k, walk_m, open_m, None if walk_m is None else walk_m - open_m)
            )
    assert_same_rows(barrier_detours(spark, world.folder, ks=ks), expected)
