"""Exact area-weighted allocation of shapes to the cells of a square grid, without polygon clipping.

By Green's theorem, the area within a cell is a sum over the boundary. An edge segment inside the
cell contributes the trapezoid between itself and the cell's west side, and a segment further east in
the same row contributes its rise times the cell width. Each edge is therefore exploded only to the cells
that it crosses, and a running sum along the row fills in the cells between.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions.grid import CELL_COLUMNS
from hoodreach.functions.literals import double
from hoodreach.functions.segments import EDGE_COLUMNS
from hoodreach.operators.edges import explode_to_grid_cells, explode_to_grid_rows

# Upper bound on the rounding error where edges cancel, as a fraction of the cell area.
_EPSILON = 1e-13


def _integrate_edges_per_cell(
    edges: DataFrame, keys: Sequence[str], cell_size: str
) -> DataFrame:
    """Sum the signed ``rise`` of a shape's boundary and the ``trapezoids`` to its west, for each cell it crosses."""

    def cell_crossings(axis: str) -> str:
        return (
            f"try_divide(-{axis}, d{axis}), try_divide({cell_size} - {axis}, d{axis})"
        )

    local_coords = (
        f"x1 - _col * {cell_size} AS x",
        f"y1 - _row * {cell_size} AS y",
        "x2 - x1 AS dx",
        "y2 - y1 AS dy",
    )
    return (
        explode_to_grid_cells(
            explode_to_grid_rows(edges.filter("y1 != y2"), cell_size),
            *keys,
            *EDGE_COLUMNS,
            "weight",
        )
        .filter(f"x1 != x2 OR floor(x1 / {cell_size}) = _col")
        .selectExpr(*keys, *CELL_COLUMNS, "weight", *local_coords)
        .withColumn(
            "enters",
            F.expr(
                f"greatest(0D, least({cell_crossings('x')}), least({cell_crossings('y')}))"
            ),
        )
        .withColumn(
            "leaves",
            F.expr(
                f"least(1D, greatest({cell_crossings('x')}), greatest({cell_crossings('y')}))"
            ),
        )
        .withColumn("rise", F.expr("weight * dy * greatest(leaves - enters, 0D)"))
        .groupBy(*keys, *CELL_COLUMNS)
        .agg(
            F.sum("rise").alias("rise"),
            F.expr("sum(rise * (x + dx * (enters + leaves) / 2)) AS trapezoids"),
        )
    )


def compute_cell_shares(
    edges: DataFrame, keys: Sequence[str], cell_m: float
) -> DataFrame:
    """Return ``keys``, ``cell_x``, ``cell_y``, ``area_m2`` and ``share`` for each cell that a valid shape overlaps.

    ``edges`` is the output of ``extract_boundary_edges`` in metres, and cells are indexed from the
    projection's origin. Each shape's shares sum to 1; a shape with zero area produces no rows.
    """
    if cell_m <= 0:
        raise ValueError(f"cells need a positive size, got {cell_m}")
    cell_size = double(cell_m)
    tolerance = double(_EPSILON * cell_m**2)
    shape_keys = ", ".join(keys)
    westward_window = f"OVER (PARTITION BY {shape_keys}, _row ORDER BY _col DESC)"
    first_col = f"IF(abs(beyond) > {tolerance}, coalesce(next_col + 1, _col), _col)"
    return (
        _integrate_edges_per_cell(edges, keys, cell_size)
        .repartition(*keys)
        .selectExpr(
            "*",
            f"{cell_size} * sum(rise) {westward_window} AS beyond",
            f"lead(_col) {westward_window} AS next_col",
        )
        .withColumn("cell_x", F.expr(f"explode(sequence({first_col}, _col))"))
        .withColumn(
            "area_m2",
            F.expr(
                f"abs(IF(cell_x = _col, beyond - {cell_size} * rise + trapezoids, beyond))"
            ),
        )
        .filter(f"area_m2 > {tolerance}")
        .withColumn(
            "share", F.expr(f"area_m2 / sum(area_m2) OVER (PARTITION BY {shape_keys})")
        )
        .selectExpr(*keys, "cell_x", "_row AS cell_y", "area_m2", "share")
    )
