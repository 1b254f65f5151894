"""Normalize and repair boundary geometries.

Most shapes pass a cheap validity precheck and need no shuffle. The rest are exploded into edges and
self-joined on a per-shape grid to find intersections, so the cost of a shape with many vertices,
such as a shoreline, is linear rather than quadratic in its vertex count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions import shapes
from hoodreach.functions.grid import CELL_COLUMNS
from hoodreach.functions.literals import point
from hoodreach.functions.projection import WGS84_SRID, TransverseMercator
from hoodreach.functions.segments import (
    HAS_LENGTH,
    projection_fraction,
    edges_cross,
    ray_crossing,
    side,
)
from hoodreach.operators.coordinates import (
    evaluate_once,
    project_shapes,
    unproject_rings,
)
from hoodreach.operators.edges import (
    cancel_shared_edges,
    explode_to_grid_cells,
    explode_to_grid_rows,
)
from hoodreach.operators.rings import rings_to_shapes, assemble_rings, build_junctions
from hoodreach.sources.scratch import checkpoint

# Snap intersections to a grid of about one micrometre so three edges through one point get identical coordinates.
_STEPS_PER_METRE = "1048576D"


def _split_by_validity_precheck(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the shapes that pass the validity precheck (normalized) and the remaining shapes (unchanged)."""
    checked = checkpoint(
        df.selectExpr(key, "shape", f"{shapes.simple_ring_check('shape')} AS _circuit")
    )
    valid = checked.filter("_circuit != 0").selectExpr(
        key, f"{shapes.normalize_simple_shape('shape', '_circuit')} AS shape"
    )
    return valid, checked.filter("_circuit = 0").drop("_circuit")


def _edges_with_grid(df: DataFrame, key: str) -> DataFrame:
    """Explode each shape into edges, with a ``_grid`` cell size of twice its mean edge extent."""
    total_extent = "aggregate(_edges, 0D, (total, e) -> total + abs(e.x2 - e.x1) + abs(e.y2 - e.y1))"
    return (
        df.selectExpr(key, evaluate_once(shapes.shape_edges("shape"), "_edges"))
        .selectExpr("*", f"try_divide(2 * {total_extent}, size(_edges)) AS _grid")
        .selectExpr(key, "_grid", "inline(_edges)", "1L AS weight")
    )


def _find_candidate_edge_pairs(edges: DataFrame, key: str) -> DataFrame:
    """Return edge pairs ``a`` < ``b`` from the same shape, with one row per grid cell they share."""
    cells = explode_to_grid_cells(
        explode_to_grid_rows(edges, "_grid"),
        key,
        "_grid",
        "struct(x1, y1, x2, y2) AS a",
    )
    return cells.join(
        cells.withColumnRenamed("a", "b"), [key, "_grid", *CELL_COLUMNS]
    ).filter("a < b")


def clean_shapes(df: DataFrame, key: str) -> DataFrame:
    """Return ``key``, the normalized ``shape`` (null if empty) and a ``self_crossing`` flag."""
    valid, unverified = _split_by_validity_precheck(df, key)
    unverified = unverified.selectExpr(
        key, evaluate_once(shapes.normalize_shape("shape"), "shape")
    )
    unverified = unverified.selectExpr(key, "IF(size(shape) > 0, shape, NULL) AS shape")
    crossing_pairs = _find_candidate_edge_pairs(
        _edges_with_grid(unverified, key), key
    ).filter(edges_cross("a.", "b."))
    flagged = unverified.join(
        crossing_pairs.selectExpr(key, "true AS self_crossing").distinct(), key, "left"
    )
    return valid.unionByName(flagged, allowMissingColumns=True).fillna(
        {"self_crossing": False}
    )


def _keep_odd_count_edges(edges: DataFrame, key: str) -> DataFrame:
    """Drop edges that occur an even number of times, since they do not bound any area."""
    return cancel_shared_edges(edges, [key, "_grid"]).filter("weight % 2 != 0")


def _split_at_intersections(edges: DataFrame, key: str) -> DataFrame:
    """Split each edge wherever another edge crosses it or ends on it."""
    start_side = side("b.", "a.x1", "a.y1")
    end_side = side("b.", "a.x2", "a.y2")
    exact_coords = [
        f"a.{axis}1 + (a.{axis}2 - a.{axis}1) * {start_side} / ({start_side} - {end_side})"
        for axis in "xy"
    ]
    intersection = point(
        *(
            f"rint(({coord}) * {_STEPS_PER_METRE}) / {_STEPS_PER_METRE}"
            for coord in exact_coords
        )
    )
    candidates = [
        "struct(a AS edge, _crossing AS cut)",
        "struct(b AS edge, _crossing AS cut)",
    ]
    for edge, other in ("ab", "ba"):
        for x, y in ((f"{other}.x1", f"{other}.y1"), (f"{other}.x2", f"{other}.y2")):
            candidates.append(
                f"struct({edge} AS edge, IF({side(f'{edge}.', x, y)} = 0D, {point(x, y)}, NULL) AS cut)"
            )
    split_points = (
        _find_candidate_edge_pairs(edges, key)
        .selectExpr(
            "*", f"IF({edges_cross('a.', 'b.')}, {intersection}, NULL) AS _crossing"
        )
        .selectExpr(key, "_grid", f"inline(array({', '.join(candidates)}))")
        .selectExpr(
            key,
            "_grid",
            "edge",
            f"{projection_fraction('edge.', 'cut.x', 'cut.y')} AS at",
            "cut.*",
        )
        .filter("at > 0D AND at < 1D")
    )
    endpoints = edges.selectExpr(
        key,
        "_grid",
        "struct(x1, y1, x2, y2) AS edge",
        "stack(2, 0D, x1, y1, 1D, x2, y2) AS (at, x, y)",
    )
    segment_expr = "struct(stops[i].x AS x1, stops[i].y AS y1, to.x AS x2, to.y AS y2)"
    return (
        endpoints.unionByName(split_points)
        .groupBy(key, "_grid", "edge")
        .agg(F.sort_array(F.collect_set(F.struct("at", "x", "y"))).alias("stops"))
        .selectExpr(
            key,
            "_grid",
            f"inline(transform(slice(stops, 2, size(stops)), (to, i) -> {segment_expr}))",
        )
        .withColumn("weight", F.expr("1L"))
        .filter(HAS_LENGTH)
    )


def repair_self_intersections(df: DataFrame, key: str) -> DataFrame:
    """Rebuild the rings of each projected shape (in metres) using the even-odd rule; see ``assemble_rings``."""
    edges = _keep_odd_count_edges(_edges_with_grid(df, key), key)
    edges = checkpoint(
        _keep_odd_count_edges(_split_at_intersections(checkpoint(edges), key), key)
    )
    vertices = checkpoint(build_junctions(edges, [key, "_grid"]))

    # Use ray casting to find the interior sectors. This is only needed where more than two edges meet.
    branch_vertices = vertices.filter("size(_spokes) > 2").selectExpr(
        key, "x", "y", "floor(y / _grid) AS _row"
    )
    crossing_counts = (
        branch_vertices.join(explode_to_grid_rows(edges, "_grid"), [key, "_row"])
        .groupBy(key, "x", "y")
        .agg(F.expr(f"sum({ray_crossing('', 'x', 'y')})").alias("_crossed"))
    )
    return assemble_rings(
        vertices.join(crossing_counts, [key, "x", "y"], "left"),
        key,
        east_is_inside="_crossed % 2 != 0",
    )


def repair_shapes(df: DataFrame, key: str, plane: TransverseMercator) -> DataFrame:
    """Return ``key`` and a valid WGS84 ``shape`` for each row, or a null shape if the input has no area.

    Uses the even-odd rule: a point is inside if a ray from it crosses the input rings an odd number of
    times. This includes both lobes of a bow-tie and islands within holes, but not the holes themselves.
    """
    valid, unverified = _split_by_validity_precheck(df, key)
    rebuilt = rings_to_shapes(
        unproject_rings(
            repair_self_intersections(project_shapes(unverified, plane), key), plane
        ),
        key,
    )
    repaired = valid.unionByName(unverified.select(key).join(rebuilt, key, "left"))
    return repaired.withMetadata("shape", {"srid": WGS84_SRID})
