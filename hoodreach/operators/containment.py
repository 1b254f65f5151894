"""Point-in-polygon and within-distance spatial joins.

Shapes are split into grid tiles. Each tile holds everything needed to test a point in its cell: the
nearby edges, and a signed crossing count that summarizes the rest of the boundary. The spatial join
then becomes an equi-join on the cell. The cost per point depends on local boundary complexity rather
than the size of the shape, and a skewed cell is split like any other hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.functions import grid, segments
from hoodreach.functions.grid import CELL_COLUMNS
from hoodreach.functions.literals import double
from hoodreach.functions.segments import EDGE_COLUMNS, HAS_VALID_COORDS
from hoodreach.operators.edges import explode_to_grid_cells, explode_to_grid_rows
from hoodreach.sources.stores import store

# About a third of the width of a neighbourhood, so each tile contains only a few edges.
TILE_M = 512.0

# Points within this distance count as on the edge; projected coordinates are accurate to about a nanometre.
_TOUCH_TOLERANCE_M = 1e-8


@dataclass(frozen=True)
class Cover:
    """Grid tiles covering a set of regions, each buffered by ``radius_m``."""

    tiles: DataFrame
    radius_m: float
    cell_m: float

    def write(self, path: str, srid: int) -> None:
        """Write the tiles, storing the radius, cell size and SRID as column metadata on ``_col``."""
        metadata = {
            "radius_m": float(self.radius_m),
            "cell_m": self.cell_m,
            "srid": srid,
        }
        store(self.tiles.withMetadata("_col", metadata), path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, srid: int) -> "Cover":
        """Load stored tiles and validate that their SRID matches ``srid``."""
        tiles = spark.read.parquet(path)
        metadata = tiles.schema["_col"].metadata
        if metadata["srid"] != srid:
            raise ValueError(f"{path} is in EPSG:{metadata['srid']}, not EPSG:{srid}")
        return cls(tiles, metadata["radius_m"], metadata["cell_m"])


def build_tile_cover(
    edges: DataFrame, keys: Sequence[str], radius_m: float = 0.0, tile_m: float = TILE_M
) -> Cover:
    """Tile the regions enclosed by edges from ``extract_boundary_edges``, one region per value of ``keys``.

    A tile has one row per edge near its cell. An extra row with null coordinates stores, as its
    ``weight``, the signed count of edges that cross the top of the grid row entirely east of the
    cell. This count is a running sum along the grid row, and also covers interior cells with no edges.
    """
    cell_m = grid.cell_size(max(tile_m, radius_m))
    row_edges = explode_to_grid_rows(edges, double(cell_m), radius_m)
    top = f"(_row + 1) * {double(cell_m)}"
    row_window = f"OVER (PARTITION BY {', '.join([*keys, '_row'])} ORDER BY _first_col)"
    far_edges = (
        row_edges.filter(f"(y1 >= {top}) != (y2 >= {top})")
        .selectExpr(
            *keys,
            "_row",
            "_first_col",
            f"lead(_first_col) {row_window} - 1 AS _last_col",
            f"sum(IF(y1 > y2, weight, -weight)) {row_window} AS weight",
        )
        .filter("weight != 0 AND _first_col <= _last_col")
    )
    near = explode_to_grid_cells(row_edges, *keys, *EDGE_COLUMNS, "weight")
    far = explode_to_grid_cells(far_edges, *keys, "weight")
    return Cover(near.unionByName(far, allowMissingColumns=True), radius_m, cell_m)


def _winding_number_expr(cell_m: float) -> str:
    """Build the SQL expression for a tile row's contribution to the winding number of point ``x``, ``y``.

    The winding number is the signed count of edges that cross the point's eastward ray. The tile's far
    edges were counted along the top of the grid row instead. The counts differ only when a far edge ends
    between the ray and the top, where it connects to a near edge that supplies the correction.
    """

    def correction(endpoint: int) -> str:
        right = f"(_col + 1) * {double(cell_m)}"
        top = f"(_row + 1) * {double(cell_m)}"
        return (
            f"int(x{endpoint} >= {right} AND y{endpoint} > y AND y{endpoint} < {top})"
        )

    return f"weight * IF(x1 IS NULL, 1, {segments.ray_crossing('', 'x', 'y')} + {correction(1)} - {correction(2)})"


def join_points_to_regions(
    points: DataFrame, cover: Cover, on: Sequence[str] = ()
) -> DataFrame:
    """Join each distinct point row to every region that contains it or lies within the cover's radius.

    The result has the point columns, the region keys and ``distance_m``, which is 0 inside a region and
    on its boundary. A point in a hole counts as outside. ``on`` lists additional join keys.
    """
    keys = [
        column
        for column in cover.tiles.columns
        if column not in (*on, *CELL_COLUMNS, *EDGE_COLUMNS, "weight")
    ]
    min_distance = f"min({segments.distance_to_edge('', 'x', 'y')})"
    is_inside = f"sum({_winding_number_expr(cover.cell_m)}) != 0 OR {min_distance} <= {double(_TOUCH_TOLERANCE_M)}"
    return (
        points.filter(HAS_VALID_COORDS)
        .selectExpr("*", *grid.cell_index_exprs("x", "y", double(cover.cell_m)))
        .join(cover.tiles, [*on, *CELL_COLUMNS])
        .groupBy(*points.columns, *keys)
        .agg(F.expr(f"IF({is_inside}, 0D, {min_distance}) AS distance_m"))
        .filter(f"distance_m <= {double(cover.radius_m + _TOUCH_TOLERANCE_M)}")
    )
