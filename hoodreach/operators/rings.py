"""Assembling unordered edges into valid polygons, and dissolving shapes that share borders.

Boundary edges meet only at their endpoints. At each vertex, edges that bound the same interior sector are
paired into a corner. Corners chain into rings, and a ring inside an odd number of others is a hole.
Corners are first chained into runs within each tile. The runs are then ordered by pointer jumping, so no
task collects all the run endpoints of a boundary, and their vertices are concatenated in rank order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions import grid
from hoodreach.functions.literals import double
from hoodreach.functions.segments import EDGE_COLUMNS, ray_crossing
from hoodreach.functions.shapes import signed_area
from hoodreach.operators.edges import extract_boundary_edges, cancel_shared_edges
from hoodreach.operators.skew import skew_join
from hoodreach.operators.tracing import RUNS_TYPE, chain_corners
from hoodreach.sources.scratch import (
    write_with_metrics,
    delete_scratch_tables,
    scratch_table,
)

# Large enough for a run to have hundreds of vertices, and for most islands and holes to close within one tile.
TILE_M, TILE_DEGREES = 16_384.0, 0.125

# Horizontal strips per tile, used as the join key between rays and edges.
_NUM_STRIPS = 64

# Number of self-joins per pointer-jumping iteration.
_POINTER_JUMPS = 7


def build_junctions(
    edges: DataFrame, keys: list[str], tile_size: float = TILE_M
) -> DataFrame:
    """Return one row per vertex, with its ``_tile`` and edges (``_spokes``), counter-clockwise from just north of east.

    Edges must be unique. The result is partitioned by the first key and the tile.
    """

    def endpoint_expr(this: int, other: int, is_incoming: str) -> str:
        angle = f"atan2(y{other} - y{this}, x{other} - x{this})"
        edge_id = f"xxhash64({', '.join(EDGE_COLUMNS)})"
        spoke = f"struct(IF({angle} > 0D, {angle}, {angle} + 2 * pi()) AS angle, {edge_id} AS edge, {is_incoming} AS arrives)"
        return f"struct(x{this} AS x, y{this} AS y, {spoke} AS _spoke)"

    return (
        edges.selectExpr(
            *keys,
            f"inline(array({endpoint_expr(1, 2, 'weight < 0')}, {endpoint_expr(2, 1, 'weight > 0')}))",
        )
        .selectExpr("*", *grid.cell_index_exprs("x", "y", double(tile_size)))
        .withColumn("_tile", F.xxhash64(*grid.CELL_COLUMNS))
        .repartition(keys[0], "_tile")
        .groupBy(*keys, "_tile", "x", "y")
        .agg(F.sort_array(F.collect_list("_spoke")).alias("_spokes"))
    )


def _rank_runs(endpoints: DataFrame, key: str) -> DataFrame:
    """Return each ``_run``'s ``_ring_id``, ``_rank`` and ``_is_reversed`` in the cycle formed by shared edges.

    A ``way`` is a directed run: forwards (even) or backwards (odd). Pointer jumping finds the minimum way in
    each cycle and the number of steps to it. A way has covered its whole cycle once it sees that minimum twice.
    """
    ways = endpoints.selectExpr(
        key,
        "inline(array(struct(2 * _run AS way, a, b), (2 * _run + 1 AS way, b AS a, a AS b)))",
    )
    links = ways.join(
        ways.selectExpr(key, "a AS b", "way AS ahead"), [key, "b"]
    ).filter("way div 2 != ahead div 2")
    state = scratch_table(
        links.selectExpr("way", "ahead", "(way, 0L AS steps) AS least", "false AS done")
    )
    stride, has_active = 1, True
    while has_active:
        active = state.filter("NOT done")
        successors = state.selectExpr(
            "way AS ahead", "struct(ahead, least, done) AS next"
        )
        for jump in range(1, _POINTER_JUMPS + 1):
            candidate = (
                f"(next.least.way AS way, next.least.steps + {jump * stride} AS steps)"
            )
            active = active.join(successors, "ahead").selectExpr(
                "way",
                "next.ahead",
                f"IF(done, least, least(least, {candidate})) AS least",
                "done OR next.done OR least.way = next.least.way AS done",
            )
        next_state, has_active = write_with_metrics(
            scratch_table, state.filter("done").unionByName(active), "any(NOT done)"
        )
        delete_scratch_tables(state)
        state = next_state
        stride = (_POINTER_JUMPS + 1) * stride
    return state.filter("least.way % 2 = 0").selectExpr(
        "way div 2 AS _run",
        "least.way div 2 AS _ring_id",
        "-least.steps AS _rank",
        "way % 2 = 1 AS _is_reversed",
    )


def _split_chains_at_forks(
    endpoints: DataFrame, chains: DataFrame, key: str
) -> DataFrame:
    """Update the ranks from ``_rank_runs`` so that chains that revisit a ``_fork`` are split into simple rings.

    A chain never crosses itself, so giving each visit the exit edge of the previous visit splits it.
    """
    directed = endpoints.join(chains, "_run").withColumns(
        {"a": F.expr("IF(_is_reversed, b, a)"), "b": F.expr("IF(_is_reversed, a, b)")}
    )
    fork_window = Window.partitionBy("_ring_id", "_fork")
    prev_exit = F.coalesce(
        F.lag("b").over(fork_window.orderBy("_rank")),
        F.max_by("b", "_rank").over(fork_window),
    )
    new_exits = (
        directed.filter("_fork IS NOT NULL")
        .withColumn("_exit", prev_exit)
        .filter("_exit != b")
    )
    new_exits, has_new_exits = write_with_metrics(
        scratch_table, new_exits, "count(*) > 0"
    )
    if not has_new_exits:
        return chains
    relinked = (
        directed.join(new_exits.select("_run", "_exit"), "_run", "left")
        .transform(
            skew_join,
            new_exits.select("_ring_id").distinct(),
            ["_ring_id"],
            "left_semi",
        )
        .selectExpr(key, "_run", "a", "coalesce(_exit, b) AS b")
    )
    # The relinked runs are already oriented along their chain and keep that direction.
    new_ranks = _rank_runs(relinked, key).selectExpr(
        "_run", "struct(_ring_id, _rank) AS _place"
    )
    merged = chains.join(new_ranks, "_run", "left").withColumn(
        "_place", F.expr("coalesce(_place, (_ring_id, _rank))")
    )
    return merged.select("_run", "_place.*", "_is_reversed")


def _trace_rings(corners: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a simple ``ring`` per cycle of corners, closed at its minimum vertex, in any winding order."""
    tile_corners = F.collect_list(F.struct("a", "b", "is_fork", "x", "y"))
    runs = (
        corners.groupBy(key, "_tile")
        .agg(tile_corners.alias("corners"))
        .select(key, F.inline_outer(F.arrow_udf(chain_corners, RUNS_TYPE)("corners")))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS _run",
            "IF(is_fork, xxhash64(vertices), NULL) AS _fork",
        )
    )
    runs, has_forks = write_with_metrics(scratch_table, runs, "any(is_fork)")
    endpoints = runs.filter("a != b").select(key, "_run", "a", "b", "_fork")
    ranks = (
        _split_chains_at_forks(endpoints, _rank_runs(endpoints, key), key)
        if has_forks
        else _rank_runs(endpoints, key)
    )
    sorted_parts = "sort_array(collect_list(struct(_rank, IF(_is_reversed, reverse(vertices), vertices) AS part))).part"
    return (
        runs.join(ranks, "_run", "left")
        .groupBy(key, F.coalesce("_ring_id", "_run"))
        .agg(F.expr(f"flatten({sorted_parts}) AS loop"))
        .withColumn("least", F.expr("int(array_position(loop, array_min(loop)))"))
        .selectExpr(
            key, "concat(slice(loop, least, size(loop)), slice(loop, 1, least)) AS ring"
        )
    )


def _assign_holes_to_shells(rings: DataFrame, key: str, tile_size: float) -> DataFrame:
    """Classify rings as holes or shells by ray casting, and assign each hole to its shell.

    A ring's ray crosses each enclosing ring an odd number of times and any other an even number, so a hole has
    an odd total. With crossings sorted by area, the first unpaired one belongs to the innermost enclosing ring.
    """
    strip_height = double(tile_size / _NUM_STRIPS)
    ray_origins = rings.selectExpr(
        key,
        "_ring",
        *(f"(ring[0].{axis} + ring[1].{axis}) / 2 AS {axis}" for axis in "xy"),
    )
    edges = (
        rings.selectExpr(
            key,
            "_ring AS _outer",
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (a, b)",
        )
        .selectExpr(key, "_outer", "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")
        .withColumn(
            "_row",
            F.explode(
                F.expr(
                    grid.cell_index_range(
                        "least(y1, y2)", "greatest(y1, y2)", strip_height
                    )
                )
            ),
        )
    )
    crossings = (
        ray_origins.withColumn("_row", F.expr(f"floor(y / {strip_height})"))
        .join(edges, [key, "_row"])
        .filter(f"_outer.area > _ring.area AND {ray_crossing('', 'x', 'y')} != 0")
        .selectExpr(key, "NULL AS ring", "_ring", "_outer")
    )
    is_hole = "size(_crossed) % 2 = 1"
    is_unpaired = "(_o, _i) -> _i % 2 = 0 AND NOT _o <=> get(_crossed, _i + 1)"
    return (
        crossings.unionByName(rings, allowMissingColumns=True)
        .groupBy(key, "_ring")
        .agg(
            F.first("ring", ignorenulls=True).alias("ring"),
            F.sort_array(F.collect_list("_outer")).alias("_crossed"),
        )
        .selectExpr(
            key,
            f"IF({is_hole}, filter(_crossed, {is_unpaired})[0].id, _ring.id) AS polygon_id",
            f"{is_hole} AS is_hole",
            f"IF({is_hole}, reverse(ring), ring) AS ring",
        )
    )


def assemble_rings(
    vertices: DataFrame, key: str, east_is_inside: str, tile_size: float = TILE_M
) -> DataFrame:
    """Return one row per closed ring: ``key``, ``polygon_id``, ``is_hole`` and ``ring``.

    ``vertices`` comes from ``build_junctions``. The sectors around a vertex alternate between interior and
    exterior, and the SQL expression ``east_is_inside`` says whether the first is interior. Shells are oriented
    counter-clockwise and holes clockwise; polygons that touch only at points remain separate.
    """
    offset = f"int(coalesce({east_is_inside}, false))"
    edge_pair = f"struct(_spokes[i + {offset}].edge AS a, _spokes[(i + {offset} + 1) % size(_spokes)].edge AS b)"
    edge_pairs = (
        f"inline(transform(sequence(0, size(_spokes) - 2, 2), i -> {edge_pair}))"
    )
    ring_key = "struct(abs(_area) AS area, xxhash64(ring) AS id)"
    rings = scratch_table(
        _trace_rings(
            vertices.selectExpr(
                key, "_tile", "x", "y", "size(_spokes) > 2 AS is_fork", edge_pairs
            ),
            key,
        )
        .selectExpr("*", f"{signed_area('ring')} AS _area")
        .selectExpr(
            key, "IF(_area < 0, reverse(ring), ring) AS ring", f"{ring_key} AS _ring"
        )
    )
    return _assign_holes_to_shells(rings, key, tile_size)


def dissolve(df: DataFrame, key: str, tile_size: float = TILE_DEGREES) -> DataFrame:
    """Union all shapes with the same ``key`` and return their rings in the ``assemble_rings`` schema.

    The shapes must not overlap, and must share the vertices of their common borders. No new vertices are
    created, so coordinates are used without projection, and ``tile_size`` is in the same unit.
    """
    boundary = cancel_shared_edges(
        extract_boundary_edges(df, [key], None), [key]
    ).filter("weight % 2 != 0")
    # The interior lies to the left of each edge, so the sector before an incoming edge is interior.
    return assemble_rings(
        build_junctions(boundary, [key], tile_size),
        key,
        "_spokes[0].arrives",
        tile_size,
    )


def rings_to_shapes(rings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate assembled rings into one ``shape`` per group. Without keys, the result always has one row."""
    polygon = F.sort_array(F.collect_list(F.struct("is_hole", "ring")))["ring"]
    polygons = rings.groupBy(*keys, "polygon_id").agg(polygon.alias("polygon"))
    return polygons.groupBy(*keys).agg(
        F.sort_array(F.collect_list("polygon")).alias("shape")
    )
