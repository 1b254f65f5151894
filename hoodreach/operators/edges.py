"""Boundaries as tables of edges.

In this form a shape of any size spreads over many tasks, and the arithmetic runs as generated code,
where a formula over nested arrays would be interpreted at several times the cost.

Functions with a ``plane`` take WGS84 shapes and answer in its metres. With ``None`` for the plane,
they take the coordinates as they are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions import grid, shapes
from hoodreach.functions.literals import double
from hoodreach.functions.projection import TransverseMercator
from hoodreach.functions.segments import EDGE_COLUMNS, EDGE_LENGTH, HAS_LENGTH
from hoodreach.operators.coordinates import transform_coordinates


def _project_to_metres(
    rows: DataFrame, plane: TransverseMercator | None, *points: tuple[str, str]
) -> DataFrame:
    return transform_coordinates(rows, plane.from_degrees, *points) if plane else rows


def _explode_rings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A row per ring. Here and in ``_edges``, a shape that has none keeps one row of nulls."""
    polygons = rows.selectExpr(
        *keys, "posexplode_outer(shape) AS (_polygon_no, _rings)"
    )
    return polygons.selectExpr(
        *keys, "_polygon_no", "posexplode_outer(_rings) AS (_ring_no, _from)"
    )


def _edges(
    rings: DataFrame, keys: Sequence[str], plane: TransverseMercator | None
) -> DataFrame:
    edges = (
        rings.selectExpr(
            "*", "concat(slice(_from, 2, size(_from)), slice(_from, 1, 1)) AS _to"
        )
        .selectExpr(*keys, "inline_outer(arrays_zip(_from, _to)) AS (_a, _b)")
        .selectExpr(*keys, "_a.x AS x1", "_a.y AS y1", "_b.x AS x2", "_b.y AS y2")
    )
    return _project_to_metres(edges, plane, ("x1", "y1"), ("x2", "y2"))


def extract_boundary_edges(
    rows: DataFrame, keys: Sequence[str], plane: TransverseMercator | None
) -> DataFrame:
    """One row per edge of each ``shape``, with ``weight`` 1 if the interior is on its left and -1 if not."""
    weight = f"IF((_ring_no = 0) = ({shapes.signed_area('_from')} >= 0D), 1L, -1L)"
    rings = _explode_rings(rows, keys).selectExpr(
        "*", f"explode(array({weight})) AS weight"
    )
    return _edges(rings, [*keys, "weight"], plane).filter(HAS_LENGTH)


def measure_shapes(rows: DataFrame, plane: TransverseMercator | None) -> DataFrame:
    """Replace ``shape`` by its ``area_m2``, ``perimeter_m``, ``n_edges`` and area centroid ``x``, ``y``.

    Rows that agree in all other columns count as one shape. A polygon's first ring adds its area
    and the others subtract theirs, whichever way they run. Without net area there is no centroid.
    """
    keys = [column for column in rows.columns if column != "shape"]
    # Moments are taken about the shape's first vertex; about the plane's origin they would lose most digits.
    anchored = rows.selectExpr(
        "*", f"inline_outer(slice({shapes.vertices('shape')}, 1, 1)) AS (x0, y0)"
    )
    rings = _explode_rings(
        _project_to_metres(anchored, plane, ("x0", "y0")), [*keys, "x0", "y0"]
    )
    ring = [*keys, "x0", "y0", "_polygon_no", "_ring_no"]
    triangle = "((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2"
    sign = "IF(_ring_no = 0, 1D, -1D) * signum(area)"
    # A hole as large as its shell leaves only rounding noise, hence the relative threshold.
    has_area = f"sum({sign} * area) > 1e-12D * sum(swept)"
    return (
        _edges(rings, ring, plane)
        .groupBy(*ring)
        .agg(
            F.expr(f"sum({triangle}) AS area"),
            F.expr(f"sum(abs({triangle})) AS swept"),
            F.expr(f"sum({EDGE_LENGTH}) AS length"),
            F.expr(f"count_if({HAS_LENGTH}) AS edges"),
            *(
                F.expr(
                    f"sum({triangle} * (({a}1 - {a}0) + ({a}2 - {a}0))) / 3 AS moment_{a}"
                )
                for a in "xy"
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"zeroifnull(sum({sign} * area)) AS area_m2"),
            F.expr("zeroifnull(sum(length)) AS perimeter_m"),
            F.expr("sum(edges) AS n_edges"),
            *(
                F.expr(
                    f"sum({sign} * (moment_{a} + area * {a}0)) / IF({has_area}, sum({sign} * area), NULL) AS {a}"
                )
                for a in "xy"
            ),
        )
    )


def cancel_shared_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net out edges that have interior on both sides, which leaves the outline of shapes that share borders.

    Each remaining edge appears once, from its lesser end. Its ``weight`` is the number of shapes on
    its left less the number on its right.
    """
    forwards = "named_struct('x1', x1, 'y1', y1, 'x2', x2, 'y2', y2, 'weight', weight)"
    backwards = (
        "named_struct('x1', x2, 'y1', y2, 'x2', x1, 'y2', y1, 'weight', -weight)"
    )
    return (
        edges.selectExpr(
            *keys,
            f"inline(array(IF(x1 < x2 OR x1 = x2 AND y1 < y2, {forwards}, {backwards})))",
        )
        .groupBy(*keys, *EDGE_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def explode_to_grid_rows(edges: DataFrame, size: str, margin: float = 0.0) -> DataFrame:
    """One row per edge and grid ``_row`` within ``margin`` of it, from ``_first_col`` to ``_last_col``.

    The columns follow the edge row by row, so a long diagonal does not fill its bounding box. A
    sliver is added to the margin so that rounding never loses a cell.
    """
    reach = f"({double(margin)} + {size} * 1e-6D)"

    def x_at(y: str, if_level: str) -> str:
        return f"IF(y1 = y2, {if_level}, x1 + (x2 - x1) * greatest(0D, least(1D, ({y} - y1) / (y2 - y1))))"

    ends = f"{x_at(f'_row * {size} - {reach}', 'x1')}, {x_at(f'(_row + 1) * {size} + {reach}', 'x2')}"
    rows = grid.cell_index_range(
        f"least(y1, y2) - {reach}", f"greatest(y1, y2) + {reach}", size
    )
    return edges.selectExpr("*", f"explode({rows}) AS _row").selectExpr(
        "*",
        f"floor((least({ends}) - {reach}) / {size}) AS _first_col",
        f"floor((greatest({ends}) + {reach}) / {size}) AS _last_col",
    )


def explode_to_grid_cells(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``_row`` and ``_col`` for each cell of the result of ``edge_rows``."""
    return rows.selectExpr(
        *columns, "_row", "explode(sequence(_first_col, _last_col)) AS _col"
    )
