"""Exact spatial joins on points: k-nearest-neighbour search and sums within a radius.

Both start as a join on grid cells sized to the search radius. In a dense cell, that join would
compare every point with every site, so the cell is subdivided first, and each point keeps only
the subcells whose bounding boxes can still affect its result.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions import grid
from hoodreach.functions.grid import CELL_COLUMNS
from hoodreach.functions.literals import double
from hoodreach.functions.segments import HAS_VALID_COORDS, length
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import checkpoint

# Cells with more sites than this are subdivided before the pairwise comparison.
MAX_SITES_PER_CELL = 512

_SUBDIVISION_FACTOR = 4
_MIN_CELL_M = 2.0**-20
_DISTANCE_EXPR = length("x - _site_x", "y - _site_y")


def _prepare_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(HAS_VALID_COORDS).withColumnsRenamed(
        {"x": "_site_x", "y": "_site_y"}
    )


def _with_grid_cell(sites: DataFrame, size: float) -> DataFrame:
    return sites.selectExpr(
        "*", *grid.cell_index_exprs("_site_x", "_site_y", double(size))
    )


def _build_probes(points: DataFrame, radius_m: float, size: float) -> DataFrame:
    """Explode each point into one row per grid cell that its search radius may overlap."""
    probes = points.filter(HAS_VALID_COORDS)
    radius = double(radius_m)
    for axis, cell_col in zip("xy", CELL_COLUMNS):
        cells = grid.cell_index_range(
            f"{axis} - {radius}", f"{axis} + {radius}", double(size)
        )
        probes = probes.selectExpr("*", f"explode({cells}) AS {cell_col}")
    return probes


def _has_dense_cells(
    sites: DataFrame, size: float, on: Sequence[str], sites_per_cell: int
) -> bool:
    return (
        not _with_grid_cell(sites, size)
        .groupBy(*on, *CELL_COLUMNS)
        .count()
        .filter(f"count > {sites_per_cell}")
        .isEmpty()
    )


def _iter_finer_cell_sizes(
    sites: DataFrame, size: float, on: Sequence[str], sites_per_cell: int
) -> Iterator[float]:
    """Yield decreasing cell sizes until no cell exceeds ``sites_per_cell`` or the minimum size is reached."""
    while size > _MIN_CELL_M and _has_dense_cells(sites, size, on, sites_per_cell):
        size /= _SUBDIVISION_FACTOR
        yield size


def _refine_probes(
    probes: DataFrame, sites: DataFrame, size: float, on: Sequence[str], *aggs: Column
) -> DataFrame:
    """Expand each probe to its cell's non-empty subcells, adding the site distance bounds ``_near`` and ``_far``."""
    bbox = {
        "_west": "min(_site_x)",
        "_east": "max(_site_x)",
        "_south": "min(_site_y)",
        "_north": "max(_site_y)",
    }
    subcells = (
        _with_grid_cell(sites, size)
        .groupBy(*on, *CELL_COLUMNS)
        .agg(*[F.expr(bound).alias(name) for name, bound in bbox.items()], *aggs)
        .drop(*CELL_COLUMNS)
        .selectExpr(
            "*",
            *grid.cell_index_exprs(
                "_west", "_south", double(size * _SUBDIVISION_FACTOR)
            ),
        )
    )
    min_dist = length(
        "greatest(_west - x, x - _east, 0D)", "greatest(_south - y, y - _north, 0D)"
    )
    max_dist = length(
        "greatest(x - _west, _east - x)", "greatest(y - _south, _north - y)"
    )
    return (
        skew_join(probes, subcells, [*on, *CELL_COLUMNS])
        .drop(*CELL_COLUMNS)
        .selectExpr(
            "*",
            *grid.cell_index_exprs("_west", "_south", double(size)),
            f"{min_dist} AS _near",
            f"{max_dist} AS _far",
        )
        .drop(*bbox)
    )


def nearest_within(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    site_key: str,
    radius_m: float,
    k: int = 1,
    on: Sequence[str] = (),
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return each point's ``k`` nearest sites within ``radius_m``, breaking ties by lowest ``site_key``.

    The result has the point columns, the site columns except their coordinates, ``distance_m``
    and the 1-based rank ``nearness``. ``on`` lists additional join keys.
    """
    size = grid.cell_size(2 * radius_m)
    radius = double(radius_m)
    sites = _prepare_sites(sites)
    probes = _build_probes(points, radius_m, size)
    if _has_dense_cells(sites, size, on, sites_per_cell):
        # Subdividing cannot separate sites with identical coordinates, but only the first k can be selected.
        sites = checkpoint(
            top_per_group(sites, [*on, "_site_x", "_site_y"], [site_key], k)
        )
        window = Window.partitionBy(*point_key).orderBy("_far")
        upper_bound = F.nth_value("_far", k).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        for size in _iter_finer_cell_sizes(sites, size, on, max(sites_per_cell, k)):
            probes = (
                _refine_probes(probes, sites, size, on)
                .filter(f"_near <= {radius}")
                .withColumn("_enough", upper_bound)
                .filter("_enough IS NULL OR _near <= _enough")
                .drop("_near", "_far", "_enough")
            )
    pairs = (
        probes.join(_with_grid_cell(sites, size), [*on, *CELL_COLUMNS])
        .withColumn("distance_m", F.expr(_DISTANCE_EXPR))
        .filter(f"distance_m <= {radius}")
        .drop(*CELL_COLUMNS, "_site_x", "_site_y")
    )
    return top_per_group(
        pairs, point_key, ["distance_m", site_key], k, place="nearness"
    )


def nearest(
    points: DataFrame,
    sites: DataFrame,
    point_key: Sequence[str],
    site_key: str,
    k: int = 1,
    initial_radius_m: float = 1024.0,
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Return each point's ``k`` nearest sites like ``nearest_within``, but with no distance limit.

    Most points are matched within ``initial_radius_m``. Only the rest are retried, with a radius that grows each time.
    """
    sites = checkpoint(sites.filter(HAS_VALID_COORDS))
    pending = checkpoint(points.filter(HAS_VALID_COORDS))
    n_expected = sites.limit(k).count()
    radius_m, results = initial_radius_m, []
    while True:
        matches = nearest_within(
            pending,
            sites,
            point_key,
            site_key,
            radius_m,
            k,
            sites_per_cell=sites_per_cell,
        )
        counted = matches.withColumn(
            "_found", F.count("*").over(Window.partitionBy(*point_key))
        )
        results.append(
            checkpoint(counted.filter(f"_found = {n_expected}").drop("_found"))
        )
        pending = checkpoint(
            pending.join(results[-1].filter("nearness = 1"), list(point_key), "anti")
        )
        if not n_expected or pending.isEmpty():
            return reduce(DataFrame.unionByName, results)
        radius_m *= 2 ** len(results)


def sum_within(
    points: DataFrame,
    sites: DataFrame,
    value_col: str,
    radius_m: float,
    sites_per_cell: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Sum ``value_col`` over the sites within ``radius_m`` of each distinct point, dropping points with none.

    Pairs are aggregated in the join stage and never shuffled. In dense areas, a subcell entirely within
    the radius contributes its pre-aggregated total, and only those on the boundary are refined further.
    """
    size = grid.cell_size(radius_m / 2)
    radius = double(radius_m)
    sites = _prepare_sites(sites.select("x", "y", value_col))
    probes = _build_probes(points, radius_m, size)
    partials = []
    for size in _iter_finer_cell_sizes(sites, size, (), sites_per_cell):
        nearby = checkpoint(
            _refine_probes(
                probes, sites, size, (), F.sum(value_col).alias(value_col)
            ).filter(f"_near <= {radius}")
        )
        partials.append(nearby.filter(f"_far <= {radius}"))
        probes = nearby.filter(f"_far > {radius}").drop("_near", "_far", value_col)
    partials.append(
        probes.join(_with_grid_cell(sites, size), CELL_COLUMNS).filter(
            f"{_DISTANCE_EXPR} <= {radius}"
        )
    )
    combined = reduce(
        DataFrame.unionByName,
        [df.select(*points.columns, value_col) for df in partials],
    )
    return combined.groupBy(*points.columns).agg(F.sum(value_col).alias(value_col))
