"""Metrics for residents' access to facilities, computed from router results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import indicators
from hoodreach.operators.indicators import (
    distance_name,
    min_distance_per_pair,
    rate_per_residents,
)
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.reshape import unpivot_columns
from hoodreach.plans.inputs import SHARED_VIEWS_SQL, Inputs
from hoodreach.settings import CITY_ID, DEFAULTS, Settings

_DEFAULT_KS = (1, 3, 5, 10)


def nearest_facilities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each block's ``k`` nearest facilities by walking distance, across all categories."""
    nearest = indicators.nearest_per_block(
        min_distance_per_pair(Inputs(spark, data_dir)["router_results"]), k
    )
    return nearest.select("dbuid", "nearness", "mh_id", "distance_m")


def distances_for_each_k(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = _DEFAULT_KS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the population-weighted mean km to the k nearest facilities, one row per area and one column per k."""
    inputs = Inputs(spark, data_dir, settings)
    distances = indicators.compute_weighted_distances(
        min_distance_per_pair(inputs["router_results"]), inputs.residents, ks
    )
    wide_df = inputs.report_areas.join(distances, "area", "left").fillna(
        {"routed_pop": 0}
    )
    return wide_df.withColumnRenamed("area", "hood_id")


def weighted_nearest_distance(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = _DEFAULT_KS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the population-weighted mean km to the k nearest facilities, one row per area and k."""
    wide_df = distances_for_each_k(spark, data_dir, ks, settings).drop("routed_pop")
    return unpivot_columns(wide_df, {k: distance_name(k) for k in ks}, "k", "dist_km")


def category_scoped_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean distances using only each category's facilities, unlike the report, which uses all facilities."""
    inputs = Inputs(spark, data_dir, settings)
    join_keys = ["category", "area"]
    pairs = inputs.with_category(min_distance_per_pair(inputs["router_results"]))
    distances = indicators.compute_weighted_distances(
        pairs, inputs.residents, settings.nearest, by=["category"]
    )
    wide_df = inputs.per_category(inputs.report_areas).join(
        distances, join_keys, "left"
    )
    ks_by_category = F.create_map(
        *(
            F.lit(value)
            for c in settings.categories
            for value in (c.name, list(c.nearest))
        )
    )
    return (
        unpivot_columns(
            wide_df, {k: distance_name(k) for k in settings.nearest}, "k", "dist_km"
        )
        .filter(F.array_contains(ks_by_category[F.col("category")], F.col("k")))
        .selectExpr(
            "category",
            "k",
            "area AS hood_id",
            "zeroifnull(routed_pop) AS routed_pop",
            "dist_km",
        )
    )


def pct_within_15_mins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each area's percentage of residents within ``walk_minutes`` of a facility; unrouted blocks are unserved."""
    inputs = Inputs(spark, data_dir, settings)
    served = indicators.filter_walks_by_time(
        inputs["router_results"], settings.walk_seconds
    )
    blocks = inputs.residents.join(
        served.selectExpr("dbuid", "true AS is_served").distinct(), "dbuid", "left"
    )
    return (
        blocks.selectExpr(
            "explode(areas) AS hood_id",
            "pop AS linked",
            "IF(is_served, pop, 0) AS covered",
        )
        .union(inputs.report_areas.selectExpr("area", "0", "0"))
        .groupBy("hood_id")
        .agg(F.sum("linked").alias("linked_pop"), F.sum("covered").alias("covered_pop"))
        .withColumn("pct", rate_per_residents("covered_pop", "linked_pop", 100))
    )


def _compute_category_coverage(
    inputs: Inputs, areas: DataFrame, time_limits_s: dict[str, int]
) -> DataFrame:
    walks = inputs.with_category(inputs["router_results"])
    covered = indicators.sum_covered_populations(
        walks, inputs.residents, time_limits_s, by=["category"]
    )
    category_areas = inputs.per_category(
        areas.join(indicators.sum_linked_populations(inputs.residents), "area", "left")
    )
    return category_areas.join(covered, ["category", "area"], "left").fillna(
        0, list(time_limits_s)
    )


def coverage_by_minutes(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (5, 10, 15, 20, 30),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the population covered for each area, category and walking time limit."""
    inputs = Inputs(spark, data_dir, settings)
    column_names = {limit: f"within_{limit}" for limit in minutes}
    wide_df = _compute_category_coverage(
        inputs,
        inputs.report_areas,
        {name: 60 * limit for limit, name in column_names.items()},
    )
    pct = rate_per_residents("covered_pop", "linked_pop", 100).alias("pct")
    long_df = unpivot_columns(wide_df, column_names, "minutes", "covered_pop")
    return long_df.select(
        "category", "minutes", F.col("area").alias("hood_id"), "covered_pop", pct
    )


def underserved_hoods(
    spark: SparkSession, data_dir: str, top: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each category's ``top`` residential neighbourhoods by population not served within ``walk_minutes``."""
    inputs = Inputs(spark, data_dir, settings)
    residential = inputs.city_hoods.filter(
        ~F.col("hood_id").isin(list(settings.masked_hoods))
    )
    areas = residential.selectExpr("hood_id AS area", "hood_name")
    unserved = _compute_category_coverage(
        inputs, areas, {"covered_pop": settings.walk_seconds}
    ).selectExpr(
        "category",
        "area AS hood_id",
        "hood_name",
        "linked_pop - covered_pop AS unserved_pop",
    )
    order_by = [F.desc("unserved_pop"), "hood_id"]
    ranked = top_per_group(
        unserved.filter("unserved_pop > 0"), ["category"], order_by, top, place="place"
    )
    return ranked.select("category", "place", "hood_id", "hood_name", "unserved_pop")


def access_inequality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median, 90th percentile and Gini coefficient of walking distance to the nearest facility."""
    inputs = Inputs(spark, data_dir, settings)
    routed = inputs["router_results"].filter(
        "mh_id IS NOT NULL AND distance_m IS NOT NULL"
    )
    nearest = routed.groupBy("dbuid").agg(F.min("distance_m").alias("distance_m"))
    distribution = indicators.compute_distance_distribution(
        nearest.join(inputs.residents, "dbuid"), percentiles=(50, 90)
    )
    return distribution.withColumnRenamed("area", "hood_id")


NEAREST_FACILITIES_SQL = f"""{SHARED_VIEWS_SQL}
SELECT dbuid, (row_number() OVER (PARTITION BY dbuid ORDER BY distance_m, mh_id))::INT AS nearness, mh_id, distance_m
FROM pairs QUALIFY nearness <= 10
"""

DISTANCES_FOR_EACH_K_SQL = f"""{SHARED_VIEWS_SQL},
blocks AS (SELECT dbuid, list(distance_m / 1000 ORDER BY distance_m) AS km FROM pairs GROUP BY ALL)
SELECT area AS hood_id, coalesce(sum(pop), 0)::BIGINT AS routed_pop,
       {", ".join(f"sum(pop * list_avg(km[:{k}])) / nullif(routed_pop, 0) AS {distance_name(k)}" for k in _DEFAULT_KS)}
FROM report_areas LEFT JOIN (SELECT * FROM residents JOIN blocks USING (dbuid)) USING (area)
GROUP BY area
"""

WEIGHTED_NEAREST_DISTANCE_SQL = f"""{SHARED_VIEWS_SQL},
blocks AS (SELECT dbuid, list(distance_m ORDER BY distance_m) AS distances FROM pairs GROUP BY ALL)
SELECT area AS hood_id, k, sum(pop * list_avg(distances[:k])) / nullif(sum(pop), 0) / 1000 AS dist_km
FROM (SELECT area, unnest({list(_DEFAULT_KS)}) AS k FROM report_areas)
LEFT JOIN (SELECT * FROM residents JOIN blocks USING (dbuid)) USING (area)
GROUP BY ALL
"""

CATEGORY_SCOPED_DISTANCES_SQL = f"""{SHARED_VIEWS_SQL},
wanted(category, k) AS (VALUES {", ".join(repr((c.name, k)) for c in DEFAULTS.categories for k in c.nearest)}),
blocks AS (
    SELECT category, dbuid, list(distance_m ORDER BY distance_m) AS distances
    FROM pairs JOIN reported USING (mh_id) GROUP BY ALL)
SELECT category, k, area AS hood_id, coalesce(sum(pop), 0)::BIGINT AS routed_pop,
       sum(pop * list_avg(distances[:k])) / nullif(sum(pop), 0) / 1000 AS dist_km
FROM (SELECT * FROM wanted, report_areas)
LEFT JOIN (SELECT * FROM residents JOIN blocks USING (dbuid)) USING (category, area)
GROUP BY ALL
"""

PCT_WITHIN_15_MINS_SQL = f"""{SHARED_VIEWS_SQL}
SELECT area AS hood_id, coalesce(sum(pop), 0)::BIGINT AS linked_pop,
       coalesce(sum(pop) FILTER (dbuid IN (SELECT dbuid FROM reaches)), 0)::BIGINT AS covered_pop,
       100 * covered_pop / nullif(linked_pop, 0) AS pct
FROM report_areas LEFT JOIN residents USING (area) GROUP BY area
"""

COVERAGE_BY_MINUTES_SQL = f"""{SHARED_VIEWS_SQL},
quickest AS (SELECT category, dbuid, min(time_s) AS time_s FROM router_results JOIN reported USING (mh_id) GROUP BY ALL)
SELECT category, minutes, area AS hood_id,
       coalesce(sum(pop) FILTER (time_s <= 60 * minutes), 0)::BIGINT AS covered_pop,
       100 * covered_pop / nullif(sum(pop), 0) AS pct
FROM (SELECT *, unnest([5, 10, 15, 20, 30]) AS minutes FROM categories, report_areas)
LEFT JOIN residents USING (area) LEFT JOIN quickest USING (category, dbuid)
GROUP BY category, minutes, area
"""

UNDERSERVED_HOODS_SQL = f"""{SHARED_VIEWS_SQL},
gaps AS (
    SELECT category, area AS hood_id, sum(pop)::BIGINT AS unserved_pop
    FROM (SELECT * FROM categories, residents WHERE area NOT IN {(CITY_ID, *DEFAULTS.masked_hoods)})
    ANTI JOIN (SELECT * FROM reaches JOIN reported USING (mh_id)) USING (category, dbuid)
    GROUP BY ALL HAVING unserved_pop > 0)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY unserved_pop DESC, hood_id))::INT AS place,
       hood_id, hood_name, unserved_pop
FROM gaps JOIN hoods USING (hood_id) QUALIFY place <= 10
"""

ACCESS_INEQUALITY_SQL = f"""{SHARED_VIEWS_SQL},
blocks AS (
    SELECT area, pop, distance_m, sum(pop) OVER (PARTITION BY area) AS everyone,
           sum(pop) OVER steps AS up_to, lead(distance_m) OVER steps - distance_m AS gap
    FROM residents JOIN (SELECT dbuid, min(distance_m) AS distance_m FROM pairs GROUP BY ALL) USING (dbuid)
    WHERE pop > 0 WINDOW steps AS (PARTITION BY area ORDER BY distance_m, dbuid))
SELECT area AS hood_id, sum(pop)::BIGINT AS routed_pop,
       min(distance_m) FILTER (2 * up_to >= everyone) AS p50_m,
       min(distance_m) FILTER (10 * up_to >= 9 * everyone) AS p90_m,
       coalesce(sum(gap * up_to * (everyone - up_to)), 0) / nullif(sum(pop) * sum(pop * distance_m), 0) AS gini
FROM blocks GROUP BY area
"""
