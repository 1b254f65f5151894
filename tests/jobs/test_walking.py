from collections import defaultdict
from functools import partial
from itertools import batched, pairwise

import pyarrow.parquet as pq
import pytest

from hoodreach.operators import components, network
from hoodreach.operators.coordinates import with_point
from hoodreach.plans import walk_store, walking
from hoodreach.plans.inputs import Inputs
from tests.support import geometry, graphs, samples
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.world import CATEGORIES, World, text_key


def rank_walks_by_block(walks):
    by_block = defaultdict(list)
    for dbuid, mh_id, metres, _ in walks:
        by_block[dbuid].append((metres, mh_id))
    return {dbuid: sorted(block_walks) for dbuid, block_walks in by_block.items()}


def expected_ledger(world, tranche_size):
    rows = []
    for i, ids in enumerate(
        batched(sorted(block.dbuid for block in world.census_blocks), tranche_size), 1
    ):
        walks = [walk for walk in world.walks if ids[0] <= walk[0] <= ids[-1]]
        rows.append(
            (
                i,
                ids[0],
                ids[-1],
                len(ids),
                len(walks),
                sum(w[2] for w in walks),
                sum(w[3] for w in walks),
            )
        )
    return rows


def test_block_walk_distances(spark, world):
    assert_same_rows(walking.block_walk_distances(spark, world.folder), world.walks)


def test_accepts_point_destinations_with_custom_id_column(spark, rough):
    sites = with_point(Inputs(spark, rough.folder)["facilities"]).selectExpr(
        "'site ' || mh_id AS site", "point"
    )
    result = walking.block_walk_distances(
        spark, rough.folder, destinations=sites, destination_id="site"
    )
    assert result.columns == ["dbuid", "site", "distance_m", "time_s"]
    assert_same_rows(
        result,
        [(dbuid, f"site {mh_id}", *costs) for dbuid, mh_id, *costs in rough.walks],
    )


def test_trial_walk_distances(spark, world):
    trial_ids = set(sorted(block.dbuid for block in world.census_blocks)[:100])
    with pytest.warns(UserWarning, match="only the first 100 blocks"):
        result = walking.trial_walk_distances(spark, world.folder)
        origins = walking.trial_origins(spark, world.folder)
    assert_same_rows(
        origins,
        [
            (dbuid, *point)
            for dbuid, point in world.centroids.items()
            if dbuid in trial_ids
        ],
    )
    assert_same_rows(result, [walk for walk in world.walks if walk[0] in trial_ids])


def test_network_nearest_by_category(spark, world):
    expected = []
    for category, (_, ks) in CATEGORIES.items():
        facility_ids = world.members(category)
        for dbuid, ranked in rank_walks_by_block(
            walk for walk in world.walks if walk[1] in facility_ids
        ).items():
            expected += [
                (dbuid, category, i, mh_id, metres)
                for i, (metres, mh_id) in enumerate(ranked[: max(ks)], 1)
            ]
    assert_same_rows(walking.network_nearest_by_category(spark, world.folder), expected)


def test_nearest_facility_routes(spark, world):
    routes = collect_rows(walking.nearest_facility_routes(spark, world.folder))
    expected = [
        (dbuid, ranked[0][1], ranked[0][0])
        for dbuid, ranked in rank_walks_by_block(world.walks).items()
    ]
    assert_same_rows([row[:3] for row in routes], expected)
    min_edge_lengths = {
        (src, dst): metres
        for src, dst, metres, _ in sorted(world.usable_edges, reverse=True)
    }
    facility_nodes = world.snapped(world.pins)
    for dbuid, mh_id, metres, route in routes:
        assert (route[0], route[-1]) == (
            world.block_nodes[dbuid],
            facility_nodes[mh_id],
        )
        assert len(set(route)) == len(route)
        assert sum(min_edge_lengths[edge] for edge in pairwise(route)) == metres


def test_find_unreachable_blocks(spark, rough, tmp_path):
    tables = samples.world_to_tables(rough)
    x_cutoff = sorted(node.x for node in rough.walk_nodes)[-90]
    tables["walk_nodes"] = [node for node in rough.walk_nodes if node.x < x_cutoff]
    tables["walk_edges"] = rough.walk_edges[::2]
    world = World(samples.write_tables(tmp_path, tables))
    reasons = dict.fromkeys(world.centroids, "off_network") | dict.fromkeys(
        world.block_nodes, "no_path"
    )
    unreachable = {dbuid for dbuid, pop in world.pop.items() if pop} - {
        walk[0] for walk in world.walks
    }
    expected = [
        (dbuid, world.pop[dbuid], reasons.get(dbuid, "no_shape"))
        for dbuid in unreachable
    ]
    assert len({reason for *_, reason in expected}) == 3
    assert_same_rows(walking.find_unreachable_blocks(spark, world.folder), expected)


def test_compute_walksheds(spark, world):
    in_edges = graphs.index_incoming_edges(
        (src, dst, seconds, 0) for src, dst, _, seconds in world.usable_edges
    )
    nodes = {node.node_id for node in world.walk_nodes}
    expected = []
    for mh_id, target in world.snapped(world.pins).items():
        walkshed = nodes & {
            node
            for node, (seconds, _) in graphs.costs_to(target, in_edges).items()
            if seconds <= 900
        }
        blocks = [dbuid for node in walkshed for dbuid in world.blocks_at[node]]
        expected.append(
            (
                mh_id,
                len(walkshed),
                len(blocks),
                sum(world.pop.get(dbuid, 0) for dbuid in blocks),
            )
        )
    assert_same_rows(walking.compute_walksheds(spark, world.folder), expected)


def test_snap_to_network(spark, world):
    facility_nodes = world.snapped(world.pins)
    expected = [
        ("block", dbuid, world.block_nodes.get(dbuid)) for dbuid in world.centroids
    ]
    expected += [
        ("facility", str(mh_id), facility_nodes.get(mh_id)) for mh_id in world.pins
    ]
    assert_same_rows(walking.snap_to_network(spark, world.folder), expected)


def test_network_components(spark, world):
    nodes = {node.node_id for node in world.walk_nodes}
    groups = graphs.groups(
        nodes, [edge[:2] for edge in world.usable_edges if nodes.issuperset(edge[:2])]
    )
    expected = [
        (node, component_id, len(group))
        for group in groups
        for component_id in [min(group)]
        for node in group
    ]
    assert_same_rows(walking.network_components(spark, world.folder), expected)


def test_node_projection_round_trip(spark, world):
    nodes = walking.unproject_walk_nodes(spark, world.folder).collect()
    points = geometry.project([(node.lon, node.lat) for node in nodes]).tolist()
    assert_same_rows(
        [(node.node_id, *point) for node, point in zip(nodes, points)],
        world.walk_nodes,
        tolerance=1e-5,
    )


def test_straight_line_nearest(spark, world):
    nearest = world.nearest(world.centroids, world.pins, k=3)
    expected = [
        (dbuid, rank, *match)
        for dbuid, matches in nearest.items()
        for rank, match in enumerate(matches, 1)
    ]
    assert_same_rows(
        walking.straight_line_nearest(spark, world.folder), expected, tolerance=1e-5
    )


def test_resumable_walk_distances(spark, world):
    assert_same_rows(
        walk_store.resumable_walk_distances(spark, world.folder),
        expected_ledger(world, 4000),
    )


def test_interrupted_run_resumes_incomplete_tranches(
    spark, rough, tmp_path, monkeypatch
):
    def run():
        return walk_store.resumable_walk_distances(
            spark, rough.folder, tmp_path, tranche_size=60, tranches_at_once=2
        )

    original_write = walk_store.store_partitions
    writes = []

    def interrupt_before_second_commit(*args):
        writes.append(original_write(*args))
        if len(writes) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(walk_store, "store_partitions", interrupt_before_second_commit)
    with pytest.raises(KeyboardInterrupt):
        run()
    files_before = set(tmp_path.glob("*/walk_distances/*/part-*"))
    assert_same_rows(run(), expected_ledger(rough, 60))
    assert {path.parent.name for path in files_before if path.exists()} == {
        "tranche=1",
        "tranche=2",
    }
    assert_same_rows(run(), expected_ledger(rough, 60))
    assert len(writes) == 3
    store = walk_store.TrancheStore(spark, str(next(tmp_path.glob("tranches-*"))))
    assert_same_rows(store.walks().drop("tranche"), rough.walks)


def test_update_walk_distances(spark, world, tmp_path):
    old, new = (
        {world.official[text_key(r.address)] for r in world.prepared(i) if r.matched}
        for i in (0, -1)
    )
    expected_walks = world.walks_to(world.positions(new))
    metres = defaultdict(list)
    for _, address_id, distance_m, _ in expected_walks:
        metres[address_id].append(distance_m)
    actions = {"added": new - old, "kept": new & old, "removed": old - new}
    expected = [
        (i, action, len(metres[i]), sum(metres[i]))
        for action, rows in actions.items()
        for i, *_ in rows
    ]
    assert_same_rows(
        walk_store.update_walk_distances(spark, world.folder, tmp_path), expected
    )
    log = walk_store.AddressWalkLog(spark, str(next(tmp_path.glob("address_walks-*"))))
    assert_same_rows(
        log.read(walk_store.ADDRESS_WALKS).drop("routed_in"), expected_walks
    )


def test_repeated_update_is_a_noop(spark, rough, tmp_path):
    first_result = collect_rows(
        walk_store.update_walk_distances(spark, rough.folder, tmp_path)
    )
    assert {action for _, action, *_ in first_result} == {"added", "kept", "removed"}
    paths_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        walk_store.update_walk_distances(spark, rough.folder, tmp_path), first_result
    )
    assert set(tmp_path.rglob("*")) == paths_before


def test_incremental_update_writes_walks_only_for_added_addresses(
    spark, rough, tmp_path
):
    inputs = Inputs(spark, rough.folder)
    graph, blocks, destinations = walking.on_network(
        inputs, inputs.centroids, inputs.pins.toDF("address_id", "x", "y")
    )
    log = walk_store.AddressWalkLog(spark, str(tmp_path))
    a, b, c = sorted({walk[1] for walk in rough.walks})[:3]

    def get_walks_to(*address_ids):
        return [walk for walk in rough.walks if walk[1] in address_ids]

    def list_files():
        return {
            (path, path.stat().st_mtime_ns) for path in tmp_path.glob("walks/*/part-*")
        }

    for target_ids, added in [
        ((a, b), (a, b)),
        ((a, b, c), (c,)),
        ((b, c), ()),
        ((a, c), (a,)),
    ]:
        before = list_files()
        walk_store.sync_destinations(
            log,
            graph,
            blocks,
            destinations.filter(destinations.address_id.isin(*target_ids)),
        )
        assert before <= list_files()
        assert sum(
            pq.read_metadata(path).num_rows for path, _ in list_files() - before
        ) == len(get_walks_to(*added))
        assert_same_rows(
            log.read(walk_store.ADDRESS_WALKS).drop("routed_in"),
            get_walks_to(*target_ids),
        )
    log.compact()
    assert pq.read_table(next(tmp_path.glob("walks/*-whole"))).num_rows == len(
        get_walks_to(a, c)
    )


def test_network_partitioned_across_tasks_gives_same_walks(spark, rough, monkeypatch):
    limit = len(rough.usable_edges) // 4
    monkeypatch.setattr(
        network,
        "connected_components",
        partial(components.connected_components, links_per_task=limit),
    )

    def build_partitioned_network(edges, nodes, _):
        graph = network.build_network(edges, nodes, edges_per_piece=limit)
        assert graph.has_gates
        return graph

    monkeypatch.setattr(walking, "build_network", build_partitioned_network)
    assert_same_rows(walking.block_walk_distances(spark, rough.folder), rough.walks)
