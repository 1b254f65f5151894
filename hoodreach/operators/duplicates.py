"""Duplicate detection by spatial proximity and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions import grid
from hoodreach.functions.grid import CELL_COLUMNS
from hoodreach.functions.literals import double
from hoodreach.functions.segments import HAS_VALID_COORDS
from hoodreach.functions.text import normalize_text_key
from hoodreach.operators.components import with_components
from hoodreach.operators.proximity import nearest_within
from hoodreach.operators.similarity import edit_distance_expr, fuzzy_join
from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import checkpoint

# Maximum names per tile for pairwise comparison. Denser tiles use the signature-based fuzzy join.
MAX_NAMES_PER_TILE = 256

_CELLS_PER_TILE = 4
_TILE_KEYS = ["_district_col", "_district_row"]


def _find_similar_clusters(
    clusters: DataFrame, max_edits: int, max_names_per_tile: int
) -> DataFrame:
    """Pair each ``_cluster`` with every similarly named ``_other`` of equal or larger size within two cells."""
    candidates = clusters.selectExpr(
        "_name AS _other_name",
        "struct(_size, _cluster, _col, _row) AS _other",
        *(
            f"floor({cell} / {_CELLS_PER_TILE}) AS {tile}"
            for cell, tile in zip(CELL_COLUMNS, _TILE_KEYS)
        ),
    )
    probes = clusters
    for cell, tile in zip(CELL_COLUMNS, _TILE_KEYS):
        tile_range = grid.cell_index_range(
            f"{cell} - 2", f"{cell} + 2", str(_CELLS_PER_TILE)
        )
        probes = probes.selectExpr("*", f"explode({tile_range}) AS {tile}")

    dense_tiles = checkpoint(
        candidates.groupBy(*_TILE_KEYS).count().filter(f"count > {max_names_per_tile}")
    )
    pairs = probes.join(candidates.join(dense_tiles, _TILE_KEYS, "anti"), _TILE_KEYS)
    pairs = pairs.filter(
        f"{edit_distance_expr('_name', '_other_name', max_edits)} IS NOT NULL"
    )
    if not dense_tiles.isEmpty():
        probes, candidates = (
            skew_join(side, dense_tiles, _TILE_KEYS, "semi")
            for side in (probes, candidates)
        )
        signature_pairs = fuzzy_join(
            probes, "_name", candidates, "_other_name", max_edits, on=_TILE_KEYS
        )
        pairs = pairs.unionByName(signature_pairs.drop("edits"))
    return (
        pairs.filter("abs(_col - _other._col) <= 2 AND abs(_row - _other._row) <= 2")
        .filter("(_size, _cluster) < (_other._size, _other._cluster)")
        .selectExpr("_cluster", "_other._cluster AS _other")
    )


def find_duplicate_groups(
    points: DataFrame,
    key: str,
    name_col: str,
    radius_m: float = 150.0,
    max_edits: int = 2,
    max_names_per_tile: int = MAX_NAMES_PER_TILE,
) -> DataFrame:
    """Return ``key``, ``group_id`` and ``group_size`` for each point that has a duplicate.

    Two points match if they are within ``radius_m`` and their names are within ``max_edits`` edits.
    Groups are the connected components of these matches. Matching pairs are never materialized, since
    a thousand copies would produce a million pairs. Instead, equal names in a cell whose diagonal is
    shorter than the radius form one cluster, and two clusters with similar names are linked if any
    member of the smaller is within the radius of a member of the larger.
    """
    named = (
        points.filter(HAS_VALID_COORDS)
        .select(key, "x", "y", normalize_text_key(name_col).alias("_name"))
        .filter("_name != ''")
    )
    named = checkpoint(
        named.selectExpr("*", *grid.cell_index_exprs("x", "y", double(radius_m / 1.5)))
    )
    members = checkpoint(
        with_group_totals(
            named,
            ["_name", *CELL_COLUMNS],
            F.min(key).alias("_cluster"),
            F.count("*").alias("_size"),
        )
    )
    clusters = members.filter(f"{key} = _cluster").select(
        "_cluster", "_size", "_name", *CELL_COLUMNS
    )
    candidate_pairs = _find_similar_clusters(clusters, max_edits, max_names_per_tile)
    query_points = members.select("_cluster", "x", "y").join(
        candidate_pairs, "_cluster"
    )
    matches = nearest_within(
        query_points,
        members.selectExpr("_cluster AS _other", key, "x", "y"),
        point_key=["_cluster", "_other", "x", "y"],
        site_key=key,
        radius_m=radius_m,
        on=["_other"],
    )
    edges = members.select(key, "_cluster").union(matches.select("_other", "_cluster"))
    group_aggs = F.min(key).alias("group_id"), F.count("*").alias("group_size")
    return with_components(members.select(key), key, edges, *group_aggs).filter(
        "group_size > 1"
    )
