"""Facility counts and rates for each neighbourhood and its surrounding buffer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.containment import join_points_to_regions
from hoodreach.operators.indicators import count_nearby_facilities, rate_per_residents
from hoodreach.operators.reshape import unpivot_columns
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings


def _count_by_category(
    inputs: Inputs, areas: DataFrame, count_column: str, radius_m: float
) -> DataFrame:
    points = inputs.points(inputs.reported, "mh_id", "category")
    nearby = join_points_to_regions(
        points, inputs.cover(inputs.city_hoods, "areas", radius_m)
    )
    counts = count_nearby_facilities(nearby, {count_column: radius_m}, by=["category"])
    zero_filled = (
        inputs.per_category(areas)
        .join(counts, ["category", "area"], "left")
        .fillna({count_column: 0})
    )
    return zero_filled.withColumnRenamed("area", "hood_id")


def count_per_hood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the facilities inside each area by category.

    A facility on a shared boundary counts in both neighbourhoods, but only once for the city.
    """
    inputs = Inputs(spark, data_dir, settings)
    return _count_by_category(inputs, inputs.report_areas, "num_region", 0)


def rate_per_1000(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute facilities in or within ``buffer_m`` of each area per 1,000 of its published population, by category."""
    inputs = Inputs(spark, data_dir, settings)
    counts = _count_by_category(
        inputs, inputs.report_populations, "n_nearby", settings.buffer_m
    )
    rate = rate_per_residents("n_nearby", "total_pop").alias("rate")
    return counts.select("category", "hood_id", "n_nearby", "total_pop", rate)


def buffer_sensitivity(
    spark: SparkSession,
    data_dir: str,
    buffers_m: Sequence[int] = (0, 50, 100, 250, 500, 1000),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute counts and rates of all facilities for each buffer, using one spatial join at the largest distance."""
    inputs = Inputs(spark, data_dir, settings)
    buffer_columns = {buffer_m: f"within_{buffer_m}" for buffer_m in buffers_m}
    nearby = join_points_to_regions(
        inputs.pins, inputs.cover(inputs.city_hoods, "areas", max(buffers_m))
    )
    counts = count_nearby_facilities(
        nearby, {column: buffer_m for buffer_m, column in buffer_columns.items()}
    )
    return unpivot_columns(
        inputs.report_populations.join(counts, "area", "left"),
        buffer_columns,
        "buffer_m",
        "n",
    ).select(
        "buffer_m",
        F.col("area").alias("hood_id"),
        F.zeroifnull("n").alias("n_nearby"),
        rate_per_residents("n", "total_pop").alias("rate"),
    )
