"""Census block geometry jobs."""

from pyspark.sql import DataFrame, SparkSession

from hoodreach.functions import shapes
from hoodreach.operators.coordinates import project_shapes, unproject_points
from hoodreach.operators.edges import measure_shapes
from hoodreach.operators.ordering import number_rows, slice_rows
from hoodreach.operators.validity import clean_shapes, repair_shapes
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import resolve_output_folder
from hoodreach.sources.stores import store


def block_centroids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each block's area centroid, used as its routing origin, or null if the block has no area."""
    blocks = measure_shapes(
        Inputs(spark, data_dir).spread("census_blocks"), settings.plane
    )
    return unproject_points(blocks, settings.plane).select("dbuid", "lat", "lon")


def project_block_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the blocks projected to metres, with the CRS in the column metadata, and return their bounding boxes."""
    blocks = project_shapes(
        Inputs(spark, data_dir).spread("census_blocks"), settings.plane
    )
    stored = store(blocks, f"{resolve_output_folder(spark, out_dir)}/projected_blocks")
    bounds = (
        f"array_{bound}(vertices.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    vertices = stored.selectExpr("dbuid", f"{shapes.vertices('shape')} AS vertices")
    return vertices.selectExpr(
        "dbuid", "zeroifnull(array_size(vertices)) AS n_vertices", *bounds
    )


def clean_block_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each block's rings, normalize their winding order and flag self-intersections."""
    return clean_shapes(Inputs(spark, data_dir).spread("census_blocks"), "dbuid")


def repair_block_shapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a valid shape for every block, and return each block's polygon count and area."""
    repaired = repair_shapes(
        Inputs(spark, data_dir).spread("census_blocks"), "dbuid", settings.plane
    )
    stored = store(repaired, f"{resolve_output_folder(spark, out_dir)}/repaired_blocks")
    with_counts = stored.selectExpr("*", "zeroifnull(array_size(shape)) AS n_polygons")
    return measure_shapes(with_counts, settings.plane).select(
        "dbuid", "n_polygons", "area_m2"
    )


def numbered_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the blocks from 1 in ID order, the order used by trial runs and batches."""
    return number_rows(
        Inputs(spark, data_dir)["census_blocks"].select("dbuid"), ["dbuid"], "row_id"
    )


def block_range(
    spark: SparkSession, data_dir: str, first: int = 101, last: int | None = None
) -> DataFrame:
    """Return rows ``first`` to ``last`` of ``numbered_blocks``; defaults to the blocks remaining after a trial run."""
    return slice_rows(
        Inputs(spark, data_dir)["census_blocks"].select("dbuid"), ["dbuid"], first, last
    )


NUMBERED_BLOCKS_SQL = (
    "SELECT row_number() OVER (ORDER BY dbuid) AS row_id, dbuid FROM census_blocks"
)

BLOCK_RANGE_SQL = f"{NUMBERED_BLOCKS_SQL} QUALIFY row_id >= 101"
