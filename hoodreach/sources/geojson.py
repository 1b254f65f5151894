"""Map output as GeoJSON features (RFC 7946), newline-delimited so that tasks can write and read in parallel."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.sources.stores import replacing


def feature(shape: Column, properties: Mapping[str, Column]) -> Column:
    """Serialize a WGS84 shape as a GeoJSON MultiPolygon feature. A null shape or property is written as null."""

    def to_positions(ring: Column) -> Column:
        return F.transform(ring, lambda vertex: F.array(vertex["x"], vertex["y"]))

    coordinates = F.transform(
        shape, lambda polygon: F.transform(polygon, to_positions)
    ).alias("coordinates")
    geometry = F.when(
        shape.isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), coordinates)
    )
    props = F.struct(*(value.alias(name) for name, value in properties.items()))
    feature_struct = F.struct(
        F.lit("Feature").alias("type"),
        props.alias("properties"),
        geometry.alias("geometry"),
    )
    return F.to_json(feature_struct, {"ignoreNullFields": "false"})


def write_features(features: DataFrame, path: str) -> None:
    """Write the ``feature`` column as a folder of UTF-8 text files, replacing any previous version."""
    with replacing(features.sparkSession, path) as staging_path:
        features.select("feature").write.text(
            staging_path, compression="none", lineSep="\n"
        )
