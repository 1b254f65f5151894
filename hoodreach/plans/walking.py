"""Walking routes from census blocks to facilities over the street and path network."""

import warnings
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.components import with_components
from hoodreach.operators.coordinates import select_lat_lon, unproject_points
from hoodreach.operators.network import (
    EDGES_PER_PIECE,
    Network,
    build_network,
    snap_to_nodes,
    usable_edges,
)
from hoodreach.operators.overlay import get_or_build_overlay
from hoodreach.operators.proximity import nearest
from hoodreach.operators.routing import (
    SearchConfig,
    find_nearest_routes,
    shortest_walks,
)
from hoodreach.operators.skew import skew_join
from hoodreach.plans import geometry_sql
from hoodreach.plans.inputs import Inputs
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import checkpoint, resolve_output_folder
from hoodreach.sources.stores import stage, stage_folder, store

ROUTING_TABLES = ("census_blocks", "walk_nodes", "walk_edges")


def routing_fingerprint(inputs: Inputs, *parameters: object) -> str:
    """Return a fingerprint of everything stored walks depend on, except their destinations."""
    settings = inputs.settings
    return inputs.fingerprint(
        ROUTING_TABLES,
        settings.snap_m,
        settings.plane,
        settings.repair_blocks,
        *parameters,
    )


def build_category_search(settings: Settings) -> SearchConfig:
    """Build a per-category k-nearest search, using the largest k that each category's indicators need."""
    return SearchConfig(
        per="category",
        k={c.name: max(c.nearest) for c in settings.categories if c.nearest},
    )


def on_network(
    inputs: Inputs, blocks: DataFrame, destinations: DataFrame
) -> tuple[Network, DataFrame, DataFrame]:
    """Build the network and return it with the blocks and destinations snapped to its nodes.

    In both DataFrames, ``node_id`` replaces ``x`` and ``y``, and the remaining columns identify each point.
    Both are snapped in a single nearest-node search.
    """
    inputs.check("walk_nodes", "walk_edges")
    block_cols, dest_cols = (
        [c for c in df.columns if c not in ("x", "y")] for df in (blocks, destinations)
    )
    points = blocks.select(F.struct(*block_cols).alias("block"), "x", "y").unionByName(
        destinations.select(F.struct(*dest_cols).alias("destination"), "x", "y"),
        allowMissingColumns=True,
    )
    network, snapped = run_concurrently(
        inputs.spark,
        lambda: build_network(inputs["walk_edges"], inputs["walk_nodes"]),
        lambda: checkpoint(
            snap_to_nodes(
                points,
                ["block", "destination"],
                inputs["walk_nodes"],
                inputs.settings.snap_m,
            )
        ),
    )
    return (
        network,
        snapped.filter("block IS NOT NULL").select("block.*", "node_id"),
        snapped.filter("destination IS NOT NULL").select("destination.*", "node_id"),
    )


def stored_network(inputs: Inputs, out_dir: str, all_open: bool = False) -> Network:
    """Load the partitioned network and its overlay from ``out_dir``, building them first if missing or stale.

    The network is stored as ``walk_network``. With ``all_open``, every edge is treated as walkable and it is
    stored as ``open_network``. That variant is only used for k-nearest searches, so it has no overlay.
    """
    path = f"{out_dir}/{'open_network' if all_open else 'walk_network'}"

    def write_network(staging_path: str) -> None:
        edges = inputs["walk_edges"].withColumn(
            "walkable", F.lit(True) if all_open else F.col("walkable")
        )
        network = build_network(edges, inputs["walk_nodes"], EDGES_PER_PIECE)
        if network.has_gates and not all_open:
            get_or_build_overlay(network)
        network.write(staging_path)

    stage_folder(
        inputs.spark,
        path,
        inputs.fingerprint(["walk_nodes", "walk_edges"], EDGES_PER_PIECE),
        write_network,
    )
    return Network.read(inputs.spark, path)


def stored_origins(inputs: Inputs, out_dir: str) -> DataFrame:
    """Load each block's ``node_id`` from ``block_origins`` in ``out_dir``, computing it first if missing or stale."""
    settings = inputs.settings

    def snap_centroids() -> DataFrame:
        return snap_to_nodes(
            inputs.centroids, ["dbuid"], inputs["walk_nodes"], settings.snap_m
        )

    fingerprint = inputs.fingerprint(
        ["census_blocks", "walk_nodes"],
        settings.snap_m,
        settings.plane,
        settings.repair_blocks,
    )
    return stage(inputs.spark, f"{out_dir}/block_origins", fingerprint, snap_centroids)


def run_while_storing_network(
    inputs: Inputs, out_dir: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``step`` and return its result, storing the network and block origins concurrently."""
    stages = (
        partial(stage_fn, inputs, out_dir)
        for stage_fn in (stored_network, stored_origins)
    )
    return run_concurrently(inputs.spark, step, *stages)[0]


def snap_to_stored_network(
    inputs: Inputs, destinations: DataFrame, out_dir: str
) -> list:
    """Like ``on_network`` for all blocks, but reuse the network and block origins stored in ``out_dir``."""
    inputs.check(*ROUTING_TABLES)
    key_cols = [column for column in destinations.columns if column not in ("x", "y")]
    return run_concurrently(
        inputs.spark,
        lambda: stored_network(inputs, out_dir),
        lambda: stored_origins(inputs, out_dir),
        lambda: checkpoint(
            snap_to_nodes(
                destinations, key_cols, inputs["walk_nodes"], inputs.settings.snap_m
            )
        ),
    )


def walks_to(
    inputs: Inputs,
    places: DataFrame,
    key: str,
    search: SearchConfig = SearchConfig(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return ``dbuid``, ``key``, ``distance_m`` and ``time_s`` from each block centroid to its reachable places.

    ``places`` must have the id column ``key`` and either ``lat`` and ``lon`` or a ``point``. If
    ``search.per`` is set, it must have that column plus ``lat`` and ``lon``. If ``out_dir`` is given, the
    network and block origins are stored there or reused from an earlier run.
    """
    if search.per:
        points = inputs.points(places, key, search.per)
    else:
        points = inputs.points(select_lat_lon(places, key, inputs.settings.plane), key)
    routing_inputs = (
        snap_to_stored_network(inputs, points, out_dir)
        if out_dir
        else on_network(inputs, inputs.centroids, points)
    )
    return shortest_walks(*routing_inputs, key, search).withColumnRenamed(
        "length_m", "distance_m"
    )


def prepare_walk_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Precompute and store the network and block origins so that later runs into ``out_dir`` can reuse them.

    Returns one row per connected component, identified by its lowest node id, with its counts of
    nodes, blocks, graph partitions (pieces) and boundary nodes between partitions (gates).
    """
    inputs, out_dir = Inputs(spark, data_dir, settings), resolve_output_folder(
        spark, out_dir
    )
    inputs.check(*ROUTING_TABLES)
    steps = (
        partial(step, inputs, out_dir) for step in (stored_network, stored_origins)
    )
    network, origins = run_concurrently(spark, *steps)
    return (
        skew_join(
            network.members, origins.groupBy("node_id").count(), ["node_id"], "left"
        )
        .groupBy("_component")
        .agg(
            F.min("node_id").alias("component_id"),
            F.expr("count_if(_home) AS n_nodes"),
            F.expr("zeroifnull(sum(IF(_home, count, 0))) AS n_blocks"),
            F.expr("max(_chunk) + 1 AS n_pieces"),
            F.expr("count_if(_home AND _gate) AS n_gates"),
        )
        .drop("_component")
    )


def block_walk_distances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    destinations: DataFrame | None = None,
    destination_id: str = "mh_id",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the shortest walk from every block to every reachable destination, with no distance limit.

    ``destinations`` has the schema that ``walks_to`` expects and defaults to the register's facilities. Ties
    on distance are broken by walking time. ``report.build_report`` can read the output table directly.
    Rerunning with other destinations and the same ``out_dir`` reuses the partitioned network and snapped blocks.
    """
    inputs = Inputs(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    places = inputs["facilities"] if destinations is None else destinations
    return store(
        walks_to(inputs, places, destination_id, out_dir=folder),
        f"{folder}/walk_distances",
    )


def trial_origins(
    spark: SparkSession,
    data_dir: str,
    trial_size: int = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the origins for a trial run: the centroids, in metres, of the first ``trial_size`` blocks by id."""
    warnings.warn(
        f"trial run: only the first {trial_size} blocks are used, not all of the data",
        stacklevel=2,
    )
    inputs = Inputs(spark, data_dir, settings)
    blocks = inputs["census_blocks"]
    # Collect the cutoff id first so that the scan can skip the geometries of the other blocks.
    max_dbuid = (
        blocks.select("dbuid")
        .orderBy("dbuid")
        .limit(trial_size)
        .agg(F.max("dbuid"))
        .first()[0]
    )
    return inputs.centroids_of(blocks.filter(F.col("dbuid") <= F.lit(max_dbuid)))


def trial_walk_distances(
    spark: SparkSession,
    data_dir: str,
    trial_size: int = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``block_walk_distances`` rows for the first ``trial_size`` blocks, as a cheap check of the inputs.

    The search runs outwards from those blocks, so its cost does not grow with the number of facilities.
    """
    inputs = Inputs(spark, data_dir, settings)
    network, blocks, facilities = on_network(
        inputs, trial_origins(spark, data_dir, trial_size, settings), inputs.pins
    )
    walks = shortest_walks(network.reversed(), facilities, blocks, "dbuid")
    return walks.selectExpr("dbuid", "mh_id", "length_m AS distance_m", "time_s")


def network_nearest_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each block's k nearest facilities per category, using the largest k that the category reports.

    Unlike the all-pairs table, the output grows linearly with the number of blocks on any network.
    """
    inputs = Inputs(spark, data_dir, settings)
    walks = walks_to(inputs, inputs.reported, "mh_id", build_category_search(settings))
    return walks.select("dbuid", "category", "nearness", "mh_id", "distance_m")


def nearest_facility_routes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the route from each block to its nearest facility as a sequence of nodes."""
    inputs = Inputs(spark, data_dir, settings)
    routes = find_nearest_routes(
        *on_network(inputs, inputs.centroids, inputs.pins), "mh_id"
    )
    return routes.selectExpr("dbuid", "mh_id", "length_m AS distance_m", "route")


def find_unreachable_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the populated blocks that cannot reach any facility and are thus excluded from the mean distances.

    ``reason`` is ``no_shape`` if the block has no boundary with a non-zero area, ``off_network`` if there is
    no node within ``snap_m``, and ``no_path`` otherwise.
    """
    inputs = Inputs(spark, data_dir, settings)
    centroids = checkpoint(inputs.centroids)
    network, blocks, facilities = on_network(inputs, centroids, inputs.pins)
    walks = shortest_walks(network, blocks, facilities, "mh_id", SearchConfig(k=1))
    unreachable = inputs["block_pop"].filter("pop > 0").join(walks, "dbuid", "anti")
    reason = "CASE WHEN x IS NULL THEN 'no_shape' WHEN node_id IS NULL THEN 'off_network' ELSE 'no_path' END AS reason"
    return (
        unreachable.join(centroids, "dbuid", "left")
        .join(blocks, "dbuid", "left")
        .selectExpr("dbuid", "pop", reason)
    )


def compute_walksheds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the nodes, blocks and residents that can reach each facility within ``walk_minutes``."""
    inputs = Inputs(spark, data_dir, settings)
    network, blocks, facilities = on_network(inputs, inputs.centroids, inputs.pins)
    node_totals = checkpoint(
        blocks.join(inputs["block_pop"], "dbuid", "left")
        .unionByName(inputs["walk_nodes"].select("node_id"), allowMissingColumns=True)
        .groupBy("node_id")
        .agg(F.count("dbuid").alias("blocks"), F.zeroifnull(F.sum("pop")).alias("pop"))
        .withColumn("junction", F.col("node_id"))
    )
    facility_nodes = facilities.selectExpr("node_id", "node_id AS door").distinct()
    time_search = SearchConfig(
        cost="time_s", tiebreak="length_m", limit=settings.walk_seconds
    )
    walksheds = (
        shortest_walks(network, node_totals, facility_nodes, "door", time_search)
        .groupBy(F.col("door").alias("node_id"))
        .agg(
            F.count("*").alias("n_nodes"),
            F.sum("blocks").alias("n_blocks"),
            F.sum("pop").alias("shed_pop"),
        )
    )
    return skew_join(facilities, walksheds, ["node_id"]).drop("node_id")


def snap_to_network(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Snap each block and facility to a network node. ``node_id`` is null if none is within ``snap_m``."""
    inputs = Inputs(spark, data_dir, settings)
    blocks = inputs.centroids.selectExpr(
        "'block' AS kind", "dbuid AS point_id", "x", "y"
    )
    points = checkpoint(
        blocks.union(inputs.pins.selectExpr("'facility'", "string(mh_id)", "x", "y"))
    )
    keys = ["kind", "point_id"]
    return points.select(*keys).join(
        snap_to_nodes(points, keys, inputs["walk_nodes"], settings.snap_m), keys, "left"
    )


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component, identified by its lowest node id, and the component's size."""
    inputs = Inputs(spark, data_dir)
    nodes = inputs["walk_nodes"].select("node_id")
    edges = usable_edges(inputs["walk_edges"])
    edges = (
        edges.join(nodes.toDF("src"), "src", "semi")
        .join(nodes.toDF("dst"), "dst", "semi")
        .select("src", "dst")
    )
    aggregates = F.min("node_id").alias("component_id"), F.count("*").alias("n_nodes")
    return with_components(nodes, "node_id", edges, *aggregates)


def unproject_walk_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the node coordinates to WGS84 degrees for use on maps."""
    return unproject_points(
        Inputs(spark, data_dir)["walk_nodes"], settings.plane
    ).select("node_id", "lat", "lon")


def straight_line_nearest(
    spark: SparkSession, data_dir: str, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each block's ``k`` nearest facilities by straight-line distance, for use without a walk network."""
    inputs = Inputs(spark, data_dir, settings)
    nearest_facilities = nearest(inputs.centroids, inputs.pins, ["dbuid"], "mh_id", k)
    return nearest_facilities.select("dbuid", "nearness", "mh_id", "distance_m")


BLOCK_WALK_DISTANCES_SQL = geometry_sql.walks(
    geometry_sql.SNAPPED_BLOCKS, geometry_sql.SNAPPED_FACILITIES
)
