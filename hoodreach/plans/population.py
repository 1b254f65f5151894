"""Population jobs: validate the census tables and link blocks to neighbourhoods."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.containment import join_points_to_regions
from hoodreach.operators.ordering import stratified_sample
from hoodreach.plans.inputs import DAUID_EXPR, Inputs
from hoodreach.settings import CITY_ID, DEFAULTS, Settings
from hoodreach.sources.scratch import checkpoint, resolve_output_folder
from hoodreach.sources.stores import store

# Census table -> (referenced table in which every row should have a match, join key expression).
_REFERENTIAL_CHECKS = {
    "hoods": ("hood_pop", "hood_id"),
    "hood_pop": ("hoods", "hood_id"),
    "census_blocks": ("block_pop", "dbuid"),
    "block_pop": ("area_links", DAUID_EXPR),
    "area_links": ("hoods", "hood_id"),
}


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five census tables' schemas and count rows with nulls or no match in the referenced table."""
    inputs = Inputs(spark, data_dir)
    inputs.check(*_REFERENTIAL_CHECKS)

    def count_quality_issues(name: str, ref_table: str, key_expr: str) -> DataFrame:
        df = inputs.with_extras(name)
        flagged = df.selectExpr(
            key_expr,
            f"{' OR '.join(f'`{column}` IS NULL' for column in df.columns)} AS has_null",
        )
        join_key = flagged.columns[0]
        return flagged.join(
            inputs[ref_table].selectExpr(join_key, "true AS found"), join_key, "left"
        ).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count_if(has_null) AS n_incomplete",
            "count_if(found IS NULL) AS n_unmatched",
        )

    return reduce(
        DataFrame.union,
        (
            count_quality_issues(name, *check)
            for name, check in _REFERENTIAL_CHECKS.items()
        ),
    )


def population_with_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the neighbourhood populations plus a grand total, which is null if any population is null."""
    populations = Inputs(spark, data_dir)["hood_pop"].select("hood_id", "total_pop")
    total = populations.selectExpr(
        f"'{CITY_ID}' AS hood_id",
        "IF(count(total_pop) = count(*), zeroifnull(sum(total_pop)), NULL) AS total_pop",
    )
    return store(
        total.unionByName(populations),
        f"{resolve_output_folder(spark, out_dir)}/populations",
    )


def block_hood_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked block with its census area, neighbourhood, city and population."""
    inputs = Inputs(spark, data_dir)
    with_city = inputs.linked_blocks.join(inputs["hoods"], "hood_id", "left")
    return with_city.select("dbuid", "dauid", "hood_id", "city", "pop")


def reconcile_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's published population with the total of its linked blocks.

    Rates use the former and distances the latter. Blocks with no neighbourhood are grouped under ``unlinked``.
    """
    inputs = Inputs(spark, data_dir)
    published = (
        inputs["hoods"].select("hood_id").join(inputs["hood_pop"], "hood_id", "left")
    )
    links = inputs["area_links"].join(inputs["hoods"], "hood_id", "semi")
    blocks = (
        inputs["block_pop"].selectExpr("*", DAUID_EXPR).join(links, "dauid", "left")
    )
    return (
        blocks.unionByName(published, allowMissingColumns=True)
        .unionByName(
            spark.sql("SELECT string(NULL) AS hood_id"), allowMissingColumns=True
        )
        .groupBy("hood_id")
        .agg(
            F.count("dbuid").alias("n_blocks"),
            F.zeroifnull(F.sum("pop")).alias("linked_pop"),
            F.max("total_pop").alias("total_pop"),
        )
        .fillna({"hood_id": "unlinked"})
        .withColumn("difference", F.expr("linked_pop - total_pop"))
    )


def rebuild_area_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Link each census area to the neighbourhood with most of its population, and compare with the official link.

    The derived links are written to ``derived_area_links``, with the same schema as ``area_links``.
    """
    inputs = Inputs(spark, data_dir, settings)
    block_hoods = join_points_to_regions(
        inputs.centroids, inputs.cover(inputs["hoods"], "hood_id")
    )
    derived = checkpoint(
        block_hoods.join(inputs["block_pop"], "dbuid", "left")
        .groupBy(F.expr(DAUID_EXPR), "hood_id")
        .agg(F.zeroifnull(F.sum("pop")).alias("pop"), F.count("*").alias("blocks"))
        .groupBy("dauid")
        .agg(
            F.expr("int(count(*)) AS n_hoods"),
            F.expr("min(struct(-pop, -blocks, hood_id, pop)) AS best"),
        )
        .selectExpr("dauid", "n_hoods", "best.hood_id", "best.pop AS pop_inside")
    )
    store(
        derived.select("dauid", "hood_id"),
        f"{resolve_output_folder(spark, out_dir)}/derived_area_links",
    )
    official = inputs["area_links"].withColumnRenamed("hood_id", "official_hood_id")
    return derived.join(official, "dauid", "left").withColumn(
        "agrees", F.expr("hood_id <=> official_hood_id")
    )


def sample_trial_blocks(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a random sample of inhabited blocks, stratified by neighbourhood, with sampling weights."""
    inhabited = (
        Inputs(spark, data_dir)
        .linked_blocks.filter("pop > 0")
        .select("dbuid", "hood_id", "pop")
    )
    return stratified_sample(inhabited, ["hood_id"], "dbuid", fraction, seed)


LOAD_INPUTS_SQL = """
WITH checks(table_name, has_null, is_matched) AS (
    SELECT 'hoods', hood_name IS NULL OR city IS NULL OR shape IS NULL, hood_id IN (SELECT hood_id FROM hood_pop)
    FROM hoods UNION ALL
    SELECT 'hood_pop', hood_name IS NULL OR total_pop IS NULL, hood_id IN (SELECT hood_id FROM hoods)
    FROM hood_pop UNION ALL
    SELECT 'census_blocks', shape IS NULL, dbuid IN (SELECT dbuid FROM block_pop) FROM census_blocks UNION ALL
    SELECT 'block_pop', pop IS NULL, left(dbuid, 8) IN (SELECT dauid FROM area_links) FROM block_pop UNION ALL
    SELECT 'area_links', hood_id IS NULL, hood_id IN (SELECT hood_id FROM hoods) FROM area_links)
SELECT table_name, count(has_null) AS n_rows, count(*) FILTER (has_null) AS n_incomplete,
       count(has_null) FILTER (is_matched IS NOT TRUE) AS n_unmatched
FROM (SELECT unnest(['hoods', 'hood_pop', 'census_blocks', 'block_pop', 'area_links']) AS table_name)
LEFT JOIN checks USING (table_name) GROUP BY ALL
"""

POPULATION_WITH_TOTAL_SQL = f"""
SELECT hood_id, total_pop FROM hood_pop UNION ALL
SELECT '{CITY_ID}', CASE WHEN count(*) = count(total_pop) THEN coalesce(sum(total_pop), 0)::BIGINT END FROM hood_pop
"""

BLOCK_HOOD_LINK_SQL = """
SELECT dbuid, dauid, hood_id, city, pop
FROM block_pop JOIN area_links ON dauid = left(dbuid, 8) LEFT JOIN hoods USING (hood_id)
WHERE hood_id IS NOT NULL
"""

RECONCILE_POPULATIONS_SQL = """
WITH blocks AS (
    SELECT dbuid, pop, coalesce(hoods.hood_id, 'unlinked') AS hood_id
    FROM block_pop LEFT JOIN area_links ON dauid = left(dbuid, 8) LEFT JOIN hoods USING (hood_id))
SELECT hood_id, count(dbuid) AS n_blocks, coalesce(sum(pop), 0)::BIGINT AS linked_pop, total_pop,
       linked_pop - total_pop AS difference
FROM (SELECT hood_id FROM hoods UNION ALL SELECT 'unlinked')
LEFT JOIN blocks USING (hood_id) LEFT JOIN hood_pop USING (hood_id) GROUP BY hood_id, total_pop
"""
