"""Convert points and shapes between WGS84 degrees and projected coordinates in metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.functions.literals import point
from hoodreach.functions.projection import (
    WGS84_SRID,
    Conversion,
    TransverseMercator,
    convert_ring,
    convert_shape,
)

# Ten decimal places of a degree is about 0.01 mm. Rounding to that precision restores a vertex's stored
# value after a projection round trip, so adjacent shapes still share it exactly.
_ROUND_DEGREES_EXPRS = ("rint({x} * 1e10D) / 1e10D", "rint({y} * 1e10D) / 1e10D")


def evaluate_once(expr: str, alias: str) -> str:
    """Build a select expression that wraps an expensive ``expr`` in a generator to avoid re-evaluation.

    Spark inlines a regular column's expression into every filter on that column, including the null
    checks that it infers from joins. It does not inline generator output.
    """
    return f"explode_outer(array({expr})) AS {alias}"


def get_srid(df: DataFrame, column: str) -> int:
    """Return the EPSG code from a geometry column's metadata, defaulting to WGS84."""
    return df.schema[column].metadata.get("srid", WGS84_SRID)


def transform_coordinates(
    df: DataFrame, conversion: Conversion, *coord_pairs: tuple[str, str]
) -> DataFrame:
    """Convert pairs of coordinate columns, keeping their names and moving them to the end of the schema."""
    coord_cols = [name for pair in coord_pairs for name in pair]
    other_cols = [f"`{column}`" for column in df.columns if column not in coord_cols]
    for step in conversion:
        exprs = (template.format(x=x, y=y) for x, y in coord_pairs for template in step)
        df = df.selectExpr(
            *other_cols, *(f"{expr} AS {name}" for expr, name in zip(exprs, coord_cols))
        )
    # Use a generator to stop Spark from inlining the expressions into filters; see ``evaluate_once``.
    return df.selectExpr(
        *other_cols, f"inline_outer(array(struct({', '.join(coord_cols)})))"
    )


def project_points(df: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Add projected ``x`` and ``y`` in metres, dropping rows with a null ``lat`` or ``lon``."""
    non_null_df = df.filter("lat IS NOT NULL AND lon IS NOT NULL")
    return transform_coordinates(
        non_null_df.selectExpr("*", "lon AS x", "lat AS y"),
        projection.from_degrees,
        ("x", "y"),
    )


def unproject_points(df: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Add ``lon`` and ``lat`` computed from ``x`` and ``y``, propagating nulls."""
    return transform_coordinates(
        df.selectExpr("*", "x AS lon", "y AS lat"),
        projection.to_degrees,
        ("lon", "lat"),
    )


def project_shapes(df: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Project ``shape`` to metres and store the SRID in the column metadata."""
    shape_expr = evaluate_once(convert_shape("shape", projection.from_degrees), "shape")
    columns = [
        shape_expr if column == "shape" else f"`{column}`" for column in df.columns
    ]
    return df.selectExpr(*columns).withMetadata("shape", {"srid": projection.srid})


def unproject_rings(df: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Convert ``ring`` to WGS84 degrees and store the SRID in the column metadata."""
    ring_expr = F.expr(
        convert_ring("ring", [*projection.to_degrees, _ROUND_DEGREES_EXPRS])
    )
    return df.withColumn("ring", ring_expr).withMetadata("ring", {"srid": WGS84_SRID})


def with_point(df: DataFrame, point_col: str = "point") -> DataFrame:
    """Add a WGS84 point column built from ``lat`` and ``lon``. The point is null if either is null."""
    point_expr = F.expr(
        f"IF(lat IS NOT NULL AND lon IS NOT NULL, {point('lon', 'lat')}, NULL)"
    )
    return df.select("*", point_expr.alias(point_col, metadata={"srid": WGS84_SRID}))


def select_lat_lon(
    df: DataFrame, key: str, projection: TransverseMercator, point_col: str = "point"
) -> DataFrame:
    """Select ``key``, ``lat`` and ``lon``, falling back to ``point_col`` if either coordinate column is missing."""
    if key not in df.columns:
        raise ValueError(f"id column {key} is not among {df.columns}")
    if {"lat", "lon"} <= set(df.columns):
        return df.select(key, "lat", "lon")
    if point_col not in df.columns:
        raise ValueError(
            f"need both lat and lon, or a point column {point_col}; got {df.columns}"
        )
    srid = get_srid(df, point_col)
    if srid == WGS84_SRID:
        return df.select(
            key, F.col(point_col)["y"].alias("lat"), F.col(point_col)["x"].alias("lon")
        )
    if srid == projection.srid:
        return unproject_points(
            df.select(key, f"{point_col}.x", f"{point_col}.y"), projection
        ).select(key, "lat", "lon")
    raise ValueError(
        f"{point_col} is in EPSG:{srid}; expected EPSG:{WGS84_SRID} or EPSG:{projection.srid}"
    )
