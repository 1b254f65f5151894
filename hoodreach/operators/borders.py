"""Topology-preserving simplification of shapes that share borders, without creating gaps or overlaps.

Rings are split into arcs at border junctions. Each distinct arc is simplified once, so adjacent shapes
get the same vertices, and the rings are then reassembled. A grid-based spatial join attaches nearby
vertices to each arc, which is the only context needed to simplify it. Tasks therefore only need to
hold individual arcs, rings and shapes in memory.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions import grid, shapes
from hoodreach.functions.literals import double
from hoodreach.functions.projection import TransverseMercator
from hoodreach.functions.segments import EDGE_COLUMNS, HAS_LENGTH, distance_to_edge
from hoodreach.operators.coordinates import evaluate_once, project_shapes
from hoodreach.operators.edges import explode_to_grid_cells, explode_to_grid_rows
from hoodreach.operators.thinning import CLEARANCE_M, thin_arcs
from hoodreach.sources.scratch import scratch_table

_CELL_M = 128.0


def _extract_open_rings(df: DataFrame, key: str) -> DataFrame:
    """Return ``ring_id`` and the normalized ``ring``, without its closing vertex."""
    return (
        df.selectExpr(
            key,
            f"posexplode({shapes.normalize_shape('shape')}) AS (polygon_no, polygon)",
        )
        .selectExpr(key, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            f"struct({key}, polygon_no, ring_no) AS ring_id",
            "slice(ring, 1, size(ring) - 1) AS ring",
        )
    )


def _find_split_points(rings: DataFrame) -> DataFrame:
    """Return the sorted vertex indices where borders meet, diverge or reverse, for each ring that has any."""
    neighbours = (
        "sort_array(array(ring[pmod(i - 1, size(ring))], ring[(i + 1) % size(ring)]))"
    )
    return (
        rings.selectExpr(
            "ring_id",
            f"posexplode(transform(ring, (v, i) -> (v AS vertex, {neighbours} AS sides)))",
        )
        .groupBy("col.vertex")
        .agg(
            F.expr(
                "min(col.sides) != max(col.sides) OR any(col.sides[0] = col.sides[1]) AS is_cut"
            ),
            F.expr("collect_list(struct(ring_id, pos)) AS visits"),
        )
        .filter("is_cut")
        .selectExpr("inline(visits)")
        .groupBy("ring_id")
        .agg(F.sort_array(F.collect_list("pos")).alias("cuts"))
    )


def _split_rings_into_arcs(rings: DataFrame) -> DataFrame:
    """Split rings into ordered arcs, each in its lexicographically smaller direction so that shared arcs match."""
    # A ring with no junctions is split at its minimum vertex, as is any coincident ring enclosing it.
    min_vertex_indices = (
        "filter(sequence(0, size(ring) - 1), i -> ring[i] = least_vertex)"
    )
    arc = "transform(sequence(cut, coalesce(get(cuts, i + 1), cuts[0] + size(ring))), at -> ring[at % size(ring)])"
    return (
        rings.join(_find_split_points(rings), "ring_id", "left")
        .selectExpr("*", evaluate_once("array_min(ring)", "least_vertex"))
        .selectExpr(
            "ring_id",
            "ring",
            evaluate_once(f"coalesce(cuts, {min_vertex_indices})", "cuts"),
        )
        .selectExpr(
            "ring_id",
            f"posexplode(transform(cuts, (cut, i) -> {arc})) AS (arc_no, given)",
        )
        .withColumn("arc", F.expr("least(given, reverse(given))"))
        .selectExpr(
            "ring_id",
            "arc_no",
            "arc != given AS is_reversed",
            "xxhash64(arc) AS arc_id",
            "arc",
        )
    )


def _deduplicate_arcs(
    ring_arcs: DataFrame, projection: TransverseMercator
) -> DataFrame:
    """Return one row per arc: ``arc_id``, ``arc``, its projected form ``metres``, and ``least_inner``.

    ``least_inner`` is the minimum number of interior vertices needed to keep rings from collapsing.
    A closed arc needs two. Among arcs with the same endpoints, only the flattest may be reduced to a
    straight segment, and only if no ring traverses it in both directions.
    """
    arcs = ring_arcs.groupBy("arc_id").agg(
        F.any_value("arc").alias("arc"),
        F.expr("size(collect_set(ring_id)) < count(*) AS is_retraced"),
    )
    start, end = "arc[0]", "element_at(arc, -1)"
    deviation = f"abs((v.x - {start}.x) * ({end}.y - {start}.y) - (v.y - {start}.y) * ({end}.x - {start}.x))"
    max_deviation = F.expr(f"array_max(transform(arc, v -> {deviation}))")
    endpoint_window = Window.partitionBy(F.expr(start), F.expr(end)).orderBy(
        max_deviation, F.size("arc"), "arc"
    )
    needs_interior = F.col("is_retraced") | (F.row_number().over(endpoint_window) > 1)
    min_interior = F.when(F.expr("arc[0] = element_at(arc, -1)"), 2).otherwise(
        needs_interior.cast("int")
    )
    arcs = arcs.select(
        "arc_id",
        "arc",
        min_interior.alias("least_inner"),
        F.array(F.array("arc")).alias("shape"),
    )
    return project_shapes(arcs, projection).selectExpr(
        "arc_id", "arc", "least_inner", "shape[0][0] AS metres"
    )


def _find_nearby_vertices(arcs: DataFrame, radius_m: float) -> DataFrame:
    """For each arc, collect the vertices within ``radius_m`` of each ``edge`` into ``nearby``.

    ``own_place`` is the vertex's index in this arc, or -1 if it belongs to another arc.
    """
    size = double(grid.cell_size(max(_CELL_M, 2 * radius_m)))
    vertices = arcs.selectExpr(
        "arc_id AS of_arc", "posexplode(metres) AS (place, vertex)"
    )
    vertices = vertices.selectExpr(
        "of_arc",
        "place",
        "vertex.*",
        *grid.cell_index_exprs("vertex.x", "vertex.y", size),
    )
    edge = "struct(i AS edge, metres[i].x AS x1, metres[i].y AS y1, to.x AS x2, to.y AS y2)"
    edges = arcs.selectExpr(
        "arc_id",
        f"inline(transform(slice(metres, 2, size(metres)), (to, i) -> {edge}))",
    )
    nearby_vertex = F.expr(
        "struct(edge, IF(of_arc = arc_id, place, -1) AS own_place, x, y)"
    )
    return (
        explode_to_grid_cells(
            explode_to_grid_rows(edges.filter(HAS_LENGTH), size, radius_m),
            "arc_id",
            "edge",
            *EDGE_COLUMNS,
        )
        .join(vertices, grid.CELL_COLUMNS)
        .filter("(x != x1 OR y != y1) AND (x != x2 OR y != y2)")
        .filter(f"{distance_to_edge('', 'x', 'y')} <= {double(radius_m)}")
        .groupBy("arc_id")
        .agg(F.sort_array(F.collect_set(nearby_vertex)).alias("nearby"))
    )


def _reassemble_shapes(ring_arcs: DataFrame, arcs: DataFrame, key: str) -> DataFrame:
    def collect_sorted(sort_key: str, value_expr: str) -> str:
        return (
            f"sort_array(collect_list(struct({sort_key}, {value_expr} AS part))).part"
        )

    arc_tail = "slice(IF(is_reversed, reverse(arc), arc), 2, size(arc))"
    return (
        ring_arcs.drop("arc")
        .join(arcs, "arc_id")
        .select("ring_id.*", "arc_no", "is_reversed", "arc")
        .repartition(key)
        .groupBy(key, "polygon_no", "ring_no")
        .agg(F.expr(f"flatten({collect_sorted('arc_no', arc_tail)}) AS ring"))
        .groupBy(key, "polygon_no")
        .agg(
            F.expr(
                f"{collect_sorted('ring_no', 'concat(slice(ring, -1, 1), ring)')} AS polygon"
            )
        )
        .groupBy(key)
        .agg(F.expr(f"{collect_sorted('polygon_no', 'polygon')} AS shape"))
    )


def simplify_shapes(
    df: DataFrame, key: str, tolerance_m: float, projection: TransverseMercator
) -> DataFrame:
    """Return ``key`` and the simplified WGS84 ``shape``, dropping shapes that are empty after normalization.

    Input shapes must not overlap and must share the vertices of their common borders. No vertex is moved or
    added, and each removed vertex lies within ``tolerance_m`` of the segment that replaces it. Every ring is
    preserved with its orientation and at least three vertices. Shared borders keep identical vertices, and
    no new intersections are introduced.
    """
    if tolerance_m < 0:
        raise ValueError(f"the tolerance must not be negative, got {tolerance_m}")
    ring_arcs = scratch_table(
        _split_rings_into_arcs(scratch_table(_extract_open_rings(df, key)))
    )
    arcs = scratch_table(_deduplicate_arcs(ring_arcs, projection))
    joined = arcs.join(
        _find_nearby_vertices(arcs, tolerance_m + CLEARANCE_M), "arc_id", "left"
    )
    simplified = joined.mapInArrow(
        partial(thin_arcs, tolerance_m=tolerance_m), arcs.select("arc_id", "arc").schema
    )
    return _reassemble_shapes(ring_arcs, simplified, key)
