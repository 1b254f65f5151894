"""Operations on a study area: a union of shapes buffered by a distance.

The buffered geometry is never materialised. A point is in the area if and only if it is inside the union's
outline or within the buffer distance of an edge. The area's size and bounds are also derived from those edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions import grid
from hoodreach.functions.literals import double
from hoodreach.functions.projection import TransverseMercator
from hoodreach.functions.segments import EDGE_LENGTH
from hoodreach.operators.containment import Cover, join_points_to_regions
from hoodreach.operators.coordinates import project_points, unproject_points
from hoodreach.operators.edges import extract_boundary_edges, cancel_shared_edges
from hoodreach.operators.skew import repartition_for_fan_out
from hoodreach.sources.scratch import checkpoint

_LINES_PER_RADIUS = 100


def build_union_outline(shapes: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Return the boundary edges, in metres, of the union of WGS84 shapes.

    Shapes may overlap. Borders that do not coincide exactly are retained, which affects only performance.
    """
    return checkpoint(
        cancel_shared_edges(extract_boundary_edges(shapes, [], projection), [])
    )


def filter_within_area(
    points: DataFrame, area: Cover, projection: TransverseMercator
) -> DataFrame:
    """Return, unchanged, the distinct rows whose ``lat`` and ``lon`` lie within a single-region area."""
    return join_points_to_regions(project_points(points, projection), area).select(
        *points.columns
    )


def _join_sweep_lines(outline: DataFrame, max_distance: str, spacing: str) -> DataFrame:
    """Pair each edge with the ``y`` of every sweep line within ``max_distance`` of it."""
    lines = grid.cell_index_range(
        f"least(y1, y2) - {max_distance}", f"greatest(y1, y2) + {max_distance}", spacing
    )
    return outline.selectExpr("*", f"explode({lines}) AS _line").selectExpr(
        "*", f"(_line + 0.5D) * {spacing} AS y"
    )


def _compute_buffer_intervals(
    outline: DataFrame, radius: str, spacing: str
) -> DataFrame:
    """Return the sweep line intervals, from ``west`` to ``east``, that lie within the radius of any edge."""

    def cap_intersection_expr(endpoint: int, sign: str) -> str:
        dy = f"(y - y{endpoint})"
        return f"IF(abs({dy}) <= {radius}, x{endpoint} {sign} sqrt({radius} * {radius} - {dy} * {dy}), NULL)"

    def side_intersection_expr(sign: str) -> str:
        fraction = f"try_divide(y - (y1 {sign} _reach * (x2 - x1)), y2 - y1)"
        return f"IF({fraction} BETWEEN 0D AND 1D, x1 {sign} _reach * (y1 - y2) + {fraction} * (x2 - x1), NULL)"

    crossings = ", ".join(
        x
        for sign in "+-"
        for x in (
            cap_intersection_expr(1, sign),
            cap_intersection_expr(2, sign),
            side_intersection_expr(sign),
        )
    )
    # Neighbouring edges give nearly identical intervals. Those containing the same anchor point merge before the shuffle.
    anchor = (
        f"greatest(west, least(east, rint((west + east) / 2 / {radius}) * {radius}))"
    )
    cell_exprs = grid.cell_index_exprs("x1", "y1", f"(2 * {radius})")
    indexed_edges = outline.selectExpr(
        "*", *cell_exprs, f"{radius} / {EDGE_LENGTH} AS _reach"
    )
    return (
        _join_sweep_lines(
            repartition_for_fan_out(indexed_edges, *grid.CELL_COLUMNS), radius, spacing
        )
        .selectExpr(
            "_line",
            f"inline(array(struct(least({crossings}) AS west, greatest({crossings}) AS east)))",
        )
        .groupBy("_line", F.expr(anchor))
        .agg(F.min("west").alias("west"), F.max("east").alias("east"))
    )


def compute_buffered_area(outline: DataFrame, radius_m: float) -> DataFrame:
    """Return one row with the ``area_m2`` inside or within ``radius_m`` of the outline; null if there are no edges.

    The covered length is measured exactly on east-west sweep lines a hundredth of the radius apart. No
    north-south chord of a buffered shape is shorter than two radii, so the error is below 0.5% for
    any shape, and far lower in practice. Each sweep line processes only the edges near it.
    """
    if radius_m <= 0:
        raise ValueError(f"the radius must be positive, got {radius_m}")
    radius = double(radius_m)
    spacing = double(radius_m / _LINES_PER_RADIUS)
    buffer_events = _compute_buffer_intervals(outline, radius, spacing).selectExpr(
        "_line", "stack(2, west, 1L, east, -1L) AS (x, change)"
    )
    interior_events = (
        _join_sweep_lines(outline, "0D", spacing)
        .filter("(y1 > y) != (y2 > y)")
        .selectExpr(
            "_line",
            "x1 + (x2 - x1) * (y - y1) / (y2 - y1) AS x",
            "IF(y1 > y, weight, -weight) AS change",
        )
    )
    sweep_window = Window.partitionBy("_line").orderBy("x")
    depth = F.sum("change").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    covered = F.when(depth != 0, F.lead("x").over(sweep_window) - F.col("x")).alias(
        "covered"
    )
    return (
        buffer_events.dropna()
        .union(interior_events)
        .select(covered)
        .selectExpr(f"sum(covered) * {spacing} AS area_m2")
    )


def compute_buffered_bounds(
    outline: DataFrame, radius_m: float, projection: TransverseMercator
) -> DataFrame:
    """Return one row with the ``min_lon``, ``min_lat``, ``max_lon`` and ``max_lat`` of the buffered outline.

    The extremes lie one radius due north, east, south or west of the outline. A straight projected edge curves
    relative to the parallels, so long edges are sampled every kilometre, not only at their endpoints.
    """
    n_steps = f"ceil({EDGE_LENGTH} / 1000D)"
    sample_points = outline.selectExpr(
        "*", f"explode(sequence(0L, {n_steps})) AS _step"
    ).selectExpr(
        *(
            f"{axis}1 + ({axis}2 - {axis}1) * _step / {n_steps} AS {axis}"
            for axis in "xy"
        )
    )
    offset_points = (
        unproject_points(sample_points, projection)
        .selectExpr("*", "explode(sequence(0, 3)) AS _quarter")
        .selectExpr(
            "x",
            "y",
            f"{projection.convergence('lon', 'lat')} + _quarter * pi() / 2 AS _angle",
        )
        .selectExpr(
            f"x + {double(radius_m)} * cos(_angle) AS x",
            f"y + {double(radius_m)} * sin(_angle) AS y",
        )
    )
    bounds = (
        f"{bound}({axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    )
    return unproject_points(offset_points, projection).selectExpr(*bounds)
