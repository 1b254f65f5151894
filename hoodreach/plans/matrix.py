"""Origin-destination walking matrix for any two sets of locations, similar to a routing service's matrix API."""

from pyspark.sql import DataFrame, SparkSession

from hoodreach.operators.coordinates import select_lat_lon
from hoodreach.operators.network import snap_to_nodes
from hoodreach.operators.routing import SearchConfig, shortest_walks
from hoodreach.plans import geometry_sql
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.walking import stored_network
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import (
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
)
from hoodreach.sources.stores import store


def _snap_places(
    inputs: Inputs, places: DataFrame, key: str, key_alias: str
) -> DataFrame:
    """Return ``key`` as ``key_alias``, and ``node_id``, for each distinct location with a node within ``snap_m``."""
    points = inputs.points(
        select_lat_lon(places, key, inputs.settings.plane)
        .toDF(key_alias, "lat", "lon")
        .dropna(),
        key_alias,
    )
    return scratch_table(
        snap_to_nodes(
            points.distinct(), [key_alias], inputs["walk_nodes"], inputs.settings.snap_m
        )
    )


def walk_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    origins: DataFrame | None = None,
    origin_id: str = "address_id",
    destinations: DataFrame | None = None,
    destination_id: str = "mh_id",
    quickest: bool = False,
    nearest: int | None = None,
    limit: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the walk from every origin to every reachable destination, by default from addresses to facilities.

    Both inputs need an id column and either ``lat`` and ``lon`` or a ``point``; they may be the same table.
    They default to the gazetteer and the register. The ``walk_matrix`` table has ``origin``, ``destination``,
    ``distance_m`` and ``time_s``. Locations without an id, coordinates or a node within the snap distance are dropped.

    Routes minimise distance, or time if ``quickest`` is set; the other metric breaks ties. Using the same
    cost metric, ``limit`` excludes longer walks and ``nearest`` keeps the k nearest destinations per origin.

    The network is partitioned once and stored in ``out_dir``. Unless ``nearest`` is given, the search starts from
    the smaller set, so routing a few locations against millions takes only a few searches in either direction.
    """
    inputs, out_dir = Inputs(spark, data_dir, settings), resolve_output_folder(
        spark, out_dir
    )
    search = SearchConfig(
        *(("time_s", "length_m") if quickest else ("length_m", "time_s")),
        k=nearest,
        limit=limit,
    )
    inputs.check("walk_nodes", "walk_edges")
    origins = inputs.spread("gazetteer") if origins is None else origins
    destinations = inputs["facilities"] if destinations is None else destinations
    network, origin_nodes, destination_nodes = run_concurrently(
        spark,
        lambda: stored_network(inputs, out_dir),
        lambda: _snap_places(inputs, origins, origin_id, "origin"),
        lambda: _snap_places(inputs, destinations, destination_id, "destination"),
    )
    if nearest is None and origin_nodes.count() < destination_nodes.count():
        walks = shortest_walks(
            network.reversed(), destination_nodes, origin_nodes, "origin", search
        )
    else:
        walks = shortest_walks(
            network, origin_nodes, destination_nodes, "destination", search
        )
    matrix = walks.selectExpr(
        "origin", "destination", "length_m AS distance_m", "time_s"
    )
    stored_matrix = store(matrix, f"{out_dir}/walk_matrix")
    delete_scratch_tables(origin_nodes, destination_nodes)
    return stored_matrix


_SNAPPED_ADDRESSES = geometry_sql.snapped(
    geometry_sql.select_projected_points("gazetteer", "address_id"), "address_id"
)

WALK_MATRIX_SQL = f"""
SELECT address_id AS origin, mh_id AS destination, distance_m, time_s
FROM ({geometry_sql.walks(_SNAPPED_ADDRESSES, geometry_sql.SNAPPED_FACILITIES)})
"""
