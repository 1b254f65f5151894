"""Jobs that locate residents with no facility in walking range and plan outreach to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.functions import shapes
from hoodreach.operators.components import with_components
from hoodreach.operators.indicators import find_unserved_blocks
from hoodreach.operators.siting import select_sites_greedily, cluster_weighted_zones
from hoodreach.operators.skew import with_group_totals
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import checkpoint

# Fifteen minutes at 4.5 km/h.
WALKING_RANGE_M = 1125.0


def _get_unserved_blocks(inputs: Inputs) -> DataFrame:
    return find_unserved_blocks(
        inputs["block_pop"], inputs["router_results"], inputs.settings.walk_seconds
    )


def service_deserts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each unserved block with its service desert, a connected component identified by its lowest block id.

    Blocks that share a vertex are each linked to the one with the lowest id, rather than pairwise.
    """
    inputs = Inputs(spark, data_dir, settings)
    unserved = checkpoint(_get_unserved_blocks(inputs))
    vertices = inputs["census_blocks"].join(unserved, "dbuid", "semi")
    vertices = vertices.selectExpr("dbuid", f"inline({shapes.vertices('shape')})")
    adjacency = with_group_totals(
        vertices, ["x", "y"], F.min("dbuid").alias("lowest")
    ).select("dbuid", "lowest")
    aggs = (
        F.min("dbuid").alias("desert_id"),
        F.count("*").alias("desert_blocks"),
        F.sum("pop").alias("desert_pop"),
    )
    return with_components(unserved, "dbuid", adjacency, *aggs).drop("pop")


def choose_new_sites(
    spark: SparkSession,
    data_dir: str,
    n_sites: int = 10,
    range_m: float = WALKING_RANGE_M,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select sites greedily, each time picking the unserved block that newly covers most people within ``range_m``."""
    inputs = Inputs(spark, data_dir, settings)
    return select_sites_greedily(
        _get_unserved_blocks(inputs).join(inputs.centroids, "dbuid"), n_sites, range_m
    )


def cluster_unserved_residents(
    spark: SparkSession, data_dir: str, n_zones: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the unserved blocks into compact outreach zones with population-weighted centres."""
    inputs = Inputs(spark, data_dir, settings)
    clustered = cluster_weighted_zones(
        _get_unserved_blocks(inputs).join(inputs.centroids, "dbuid"), n_zones
    )
    return clustered.select("dbuid", "pop", "x", "y", "zone", "centre_x", "centre_y")
