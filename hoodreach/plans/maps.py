"""Jobs that map access metrics by neighbourhood and on a regular grid."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.borders import simplify_shapes
from hoodreach.operators.edges import extract_boundary_edges
from hoodreach.operators.gridding import compute_cell_shares
from hoodreach.operators.validity import repair_shapes
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.report import (
    build_report,
    get_published_variables,
    load_register_inputs,
)
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources import geojson
from hoodreach.sources.scratch import resolve_output_folder, scratch_table


def publish_report_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
    tolerance_m: float = 20.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the neighbourhoods of ``settings.city`` with their report values as a lightweight GeoJSON map.

    Returns one ``feature`` per neighbourhood. Borders are simplified to within ``tolerance_m``, keeping shared
    borders aligned (``simplify_shapes``). Features are written one per line to the ``access_map_<run_date>``
    folder, with ``run_date`` defaulting to today. Only an existing map for the same date is overwritten.
    """
    inputs, facilities, walks = load_register_inputs(spark, data_dir, settings)
    values = build_report(inputs, facilities, walks).groupBy("hood_id")
    values = values.agg(
        F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias(
            "values"
        )
    )
    shapes = simplify_shapes(
        inputs.spread("hoods", inputs.city_hoods),
        "hood_id",
        tolerance_m,
        settings.plane,
    )
    hoods = inputs.city_hoods.select("hood_id", "hood_name")

    properties = {name: F.col(name) for name in hoods.columns}
    properties |= {
        variable: F.col("values")[variable]
        for variable in get_published_variables(settings)
    }
    joined = hoods.join(shapes, "hood_id", "left").join(values, "hood_id", "left")
    features = scratch_table(
        joined.select(
            *hoods.columns, geojson.feature(F.col("shape"), properties).alias("feature")
        )
    )
    geojson.write_features(
        features,
        f"{resolve_output_folder(spark, out_dir)}/access_map_{run_date or date.today():%Y-%m-%d}",
    )
    return features


def access_grid(
    spark: SparkSession,
    data_dir: str,
    cell_m: float = 500.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate population and walking access on a square grid, avoiding bias from neighbourhood sizes and borders.

    The population of every inhabited block, in any city, is distributed uniformly over its repaired shape. Each cell
    has the total ``pop``, the ``covered_pop`` with a facility within ``walk_minutes``, the ``routed_pop`` for whom
    the router returned a distance, and ``nearest_m``, the routed population's mean distance to the nearest facility.
    """
    inputs = Inputs(spark, data_dir, settings)
    inputs.check("census_blocks", "block_pop", "router_results")
    blocks = repair_shapes(inputs.spread("census_blocks"), "dbuid", settings.plane)
    shares = compute_cell_shares(
        extract_boundary_edges(blocks, ["dbuid"], settings.plane), ["dbuid"], cell_m
    )
    walks_by_block = (
        inputs["router_results"].dropna(subset=["dbuid", "mh_id"]).groupBy("dbuid")
    )
    min_costs = walks_by_block.agg(
        F.min("distance_m").alias("distance_m"), F.min("time_s").alias("time_s")
    )
    routed_pop_expr = "sum(IF(distance_m IS NULL, 0D, pop * share))"
    return (
        shares.join(inputs["block_pop"].filter("pop > 0"), "dbuid")
        .join(min_costs, "dbuid", "left")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.expr("sum(pop * share) AS pop"),
            F.expr(
                f"sum(IF(time_s <= {settings.walk_seconds}, pop * share, 0D)) AS covered_pop"
            ),
            F.expr(f"{routed_pop_expr} AS routed_pop"),
            F.expr(
                f"try_divide(sum(pop * share * distance_m), {routed_pop_expr}) AS nearest_m"
            ),
        )
    )
