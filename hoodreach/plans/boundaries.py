"""Neighbourhood and city boundaries, and point-in-polygon joins against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.functions import shapes
from hoodreach.functions.projection import WGS84_SRID
from hoodreach.operators.containment import build_tile_cover, join_points_to_regions
from hoodreach.operators.edges import measure_shapes
from hoodreach.operators.rings import rings_to_shapes, dissolve
from hoodreach.operators.study_area import (
    compute_buffered_area,
    compute_buffered_bounds,
    filter_within_area,
)
from hoodreach.plans import geometry_sql
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import CITY_ID, DEFAULTS, Settings
from hoodreach.sources.scratch import resolve_output_folder
from hoodreach.sources.stores import store


def city_hood_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the name for each neighbourhood ID in the report header, without reading any geometry."""
    return Inputs(spark, data_dir, settings).city_hoods.select("hood_id", "hood_name")


def prepare_hoods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_city: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the city's normalized neighbourhood shapes and, if ``with_city`` is set, their union as a citywide row.

    Returns the area and perimeter of each stored shape.
    """
    inputs = Inputs(spark, data_dir, settings)
    hoods = inputs.spread("hoods", inputs.city_hoods)
    prepared = hoods.selectExpr(
        "hood_id", "hood_name", f"{shapes.normalize_shape('shape')} AS shape"
    )
    if with_city:
        city_shape = rings_to_shapes(dissolve(inputs.city_hoods, "city"))
        prepared = prepared.union(
            city_shape.select(F.lit(CITY_ID), F.lit(settings.city), "shape")
        )
    stored = store(
        prepared.withMetadata("shape", {"srid": WGS84_SRID}),
        f"{resolve_output_folder(spark, out_dir)}/city_hoods",
    )
    return measure_shapes(stored, settings.plane).select(
        "hood_id", "hood_name", "area_m2", "perimeter_m"
    )


def dissolve_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Dissolve each municipality's neighbourhoods into one outline and return its measurements.

    The outlines are written to ``city_outlines`` in WGS84, one row per ring, so row size does not grow with
    the number of islands and holes. Use ``operators.rings.rings_to_shapes`` to assemble them into shapes.
    """
    hoods = Inputs(spark, data_dir)["hoods"].filter("city IS NOT NULL")
    rings = dissolve(hoods, "city").withMetadata("ring", {"srid": WGS84_SRID})
    rings = store(rings, f"{resolve_output_folder(spark, out_dir)}/city_outlines")
    ring_shapes = rings.selectExpr(
        "city", "is_hole", "xxhash64(ring) AS ring_id", "array(array(ring)) AS shape"
    )
    metrics = (
        measure_shapes(ring_shapes, settings.plane)
        .groupBy("city")
        .agg(
            F.expr("sum(n_edges) AS n_edges"),
            F.expr("sum(perimeter_m) AS perimeter_m"),
            F.expr("sum(IF(is_hole, -area_m2, area_m2)) AS area_m2"),
        )
    )
    return (
        hoods.groupBy("city")
        .agg(F.count("*").alias("n_hoods"))
        .join(metrics, "city", "left")
        .fillna(0)
    )


def study_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the city boundary buffered by ``study_buffer_m``, and return its area and its bounds in degrees.

    To filter points by it, load ``study_area`` with ``Cover.read`` and pass it to ``filter_within_area``.
    """
    radius_m = settings.study_buffer_m
    plane = settings.plane
    outline = Inputs(spark, data_dir, settings).city_outline
    build_tile_cover(outline, [], radius_m).write(
        f"{resolve_output_folder(spark, out_dir)}/study_area", plane.srid
    )
    area = compute_buffered_area(outline, radius_m)
    bounds = compute_buffered_bounds(outline, radius_m, plane)
    metrics = area.unionByName(bounds, allowMissingColumns=True)
    return metrics.select(
        F.lit(settings.city).alias("city"),
        *(F.max(name).alias(name) for name in metrics.columns),
    )


def facilities_in_study_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the facilities whose coordinates are in the city or within ``study_buffer_m`` of it."""
    inputs = Inputs(spark, data_dir, settings)
    facilities = inputs["facilities"].select("mh_id", "facility_name", "lat", "lon")
    return filter_within_area(facilities, inputs.study_area, settings.plane)


def point_in_hood_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each official address point to its containing neighbourhood; boundary points match every adjacent one."""
    inputs = Inputs(spark, data_dir, settings)
    points = inputs.points(inputs.spread("gazetteer"), "address_id")
    return join_points_to_regions(
        points, inputs.cover(inputs["hoods"], "hood_id")
    ).select("address_id", "hood_id")


def point_near_hood_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each facility to every neighbourhood that contains it or is within ``buffer_m``, with the distance."""
    inputs = Inputs(spark, data_dir, settings)
    hoods = inputs.cover(inputs["hoods"], "hood_id", settings.buffer_m)
    return join_points_to_regions(inputs.pins, hoods).select(
        "mh_id", "hood_id", "distance_m"
    )


CITY_HOOD_NAMES_SQL = (
    f"SELECT hood_id, hood_name FROM hoods WHERE city = '{DEFAULTS.city}'"
)

_HOOD_SEGMENTS_SQL = f"""
SELECT hood_id, city, area, length, count(*) OVER (PARTITION BY city, ends) % 2 = 1 AND length > 0 AS is_outline
FROM hoods LEFT JOIN ({geometry_sql.select_segments("hoods", "hood_id")}) USING (hood_id)
"""

PREPARE_HOODS_SQL = f"""
WITH own AS (FROM ({_HOOD_SEGMENTS_SQL}) WHERE city = '{DEFAULTS.city}')
SELECT hood_id, hood_name, coalesce(sum(area), 0) AS area_m2, coalesce(sum(length), 0) AS perimeter_m
FROM own JOIN hoods USING (hood_id) GROUP BY ALL
UNION ALL
SELECT '{CITY_ID}', '{DEFAULTS.city}', coalesce(sum(area), 0), coalesce(sum(length) FILTER (is_outline), 0) FROM own
"""

DISSOLVE_CITIES_SQL = f"""
SELECT city, count(DISTINCT hood_id) AS n_hoods, count(*) FILTER (is_outline) AS n_edges,
       coalesce(sum(length) FILTER (is_outline), 0) AS perimeter_m, coalesce(sum(area), 0) AS area_m2
FROM ({_HOOD_SEGMENTS_SQL}) WHERE city IS NOT NULL GROUP BY ALL
"""
