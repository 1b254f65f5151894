"""Facility catchment metrics: the population each facility serves and the population that depends on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.indicators import filter_walks_by_time
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.skew import skew_join
from hoodreach.plans.inputs import SHARED_VIEWS_SQL, Inputs
from hoodreach.settings import DEFAULTS, Settings


def _get_block_populations(inputs: Inputs) -> DataFrame:
    return inputs["block_pop"].selectExpr("dbuid", "zeroifnull(pop) AS pop")


def _get_reachable_pairs(inputs: Inputs) -> DataFrame:
    """Return the distinct block-facility pairs within ``walk_minutes``, with each block's ``pop``."""
    walks = filter_walks_by_time(inputs["router_results"], inputs.settings.walk_seconds)
    return (
        walks.select("dbuid", "mh_id")
        .distinct()
        .join(_get_block_populations(inputs), "dbuid")
    )


def facility_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign blocks to their nearest registered facility and aggregate block count, population and mean distance."""
    inputs = Inputs(spark, data_dir)
    facility_ids = inputs["facilities"].select("mh_id")
    routed = (
        inputs["router_results"]
        .select("dbuid", "mh_id", "distance_m")
        .dropna()
        .join(facility_ids, "mh_id", "semi")
    )
    catchments = (
        top_per_group(routed, ["dbuid"], ["distance_m", "mh_id"])
        .join(_get_block_populations(inputs), "dbuid")
        .groupBy("mh_id")
        .agg(
            F.count("*").alias("n_blocks"),
            F.sum("pop").alias("catchment_pop"),
            F.expr(
                "try_divide(sum(double(pop) * distance_m), sum(pop)) AS mean_distance_m"
            ),
        )
    )
    return facility_ids.join(catchments, "mh_id", "left").fillna(
        0, ["n_blocks", "catchment_pop"]
    )


def facility_closure_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the residents who can reach each facility, and those with no reachable alternative in its category."""
    inputs = Inputs(spark, data_dir, settings)
    group_keys = ["category", "mh_id"]
    reachable_pairs = inputs.with_category(_get_reachable_pairs(inputs))
    single_facility_blocks = (
        reachable_pairs.groupBy("category", "dbuid", "pop")
        .agg(F.min("mh_id").alias("mh_id"), F.count("*").alias("choices"))
        .filter("choices = 1")
    )
    return (
        inputs.reported.selectExpr(*group_keys, "0L AS reached", "0L AS dependent")
        .union(reachable_pairs.selectExpr(*group_keys, "pop", "0L"))
        .union(single_facility_blocks.selectExpr(*group_keys, "0L", "pop"))
        .groupBy(*group_keys)
        .agg(
            F.sum("reached").alias("reached_pop"),
            F.sum("dependent").alias("dependent_pop"),
        )
    )


def shared_supply_access(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each block's reachable facilities per 1,000 residents, dividing each facility among all who can reach it.

    This is the two-step floating catchment area method (Luo and Wang, 2003).
    """
    inputs = Inputs(spark, data_dir, settings)
    reachable_pairs = _get_reachable_pairs(inputs)
    demand = (
        reachable_pairs.groupBy("mh_id")
        .agg(F.sum("pop").alias("demand"))
        .join(inputs["facilities"], "mh_id", "semi")
    )
    supply = (
        skew_join(reachable_pairs, demand, ["mh_id"])
        .groupBy("dbuid")
        .agg(
            F.count("*").alias("n_reached"),
            F.expr("sum(IF(demand > 0, 1000D / demand, 0D)) AS per_1000"),
        )
    )
    return inputs["block_pop"].select("dbuid").join(supply, "dbuid", "left").fillna(0)


FACILITY_CATCHMENTS_SQL = f"""{SHARED_VIEWS_SQL},
nearest AS (
    SELECT * FROM pairs JOIN block_pop USING (dbuid) SEMI JOIN facilities USING (mh_id)
    QUALIFY row_number() OVER (PARTITION BY dbuid ORDER BY distance_m, mh_id) = 1)
SELECT mh_id, count(dbuid) AS n_blocks, coalesce(sum(pop), 0)::BIGINT AS catchment_pop,
       sum(pop * distance_m) / nullif(catchment_pop, 0) AS mean_distance_m
FROM facilities LEFT JOIN nearest USING (mh_id) GROUP BY mh_id
"""

FACILITY_CLOSURE_IMPACT_SQL = f"""{SHARED_VIEWS_SQL},
visitors AS (
    SELECT category, mh_id, pop, count(*) OVER (PARTITION BY category, dbuid) AS choices
    FROM reaches JOIN reported USING (mh_id) JOIN block_pop USING (dbuid))
SELECT category, mh_id, coalesce(sum(pop), 0)::BIGINT AS reached_pop,
       coalesce(sum(pop) FILTER (choices = 1), 0)::BIGINT AS dependent_pop
FROM reported LEFT JOIN visitors USING (category, mh_id) GROUP BY ALL
"""

SHARED_SUPPLY_ACCESS_SQL = f"""{SHARED_VIEWS_SQL},
shares AS (
    SELECT dbuid, mh_id, 1000 / nullif(sum(pop) OVER (PARTITION BY mh_id), 0) AS share
    FROM reaches JOIN block_pop USING (dbuid) SEMI JOIN facilities USING (mh_id))
SELECT dbuid, count(mh_id) AS n_reached, coalesce(sum(share), 0) AS per_1000
FROM block_pop LEFT JOIN shares USING (dbuid) GROUP BY ALL
"""
