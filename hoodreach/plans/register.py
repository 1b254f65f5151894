"""Facility register queries: categorisation, map layers and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.coordinates import with_point
from hoodreach.operators.duplicates import find_duplicate_groups
from hoodreach.operators.models import classify_texts
from hoodreach.operators.ordering import (
    number_in_ranges,
    number_rows,
    compute_range_bounds,
)
from hoodreach.operators.skew import skew_join
from hoodreach.operators.study_area import filter_within_area
from hoodreach.plans.inputs import SHARED_VIEWS_SQL, Inputs
from hoodreach.settings import DEFAULTS, MH_SERVICES, Settings
from hoodreach.sources.scratch import resolve_output_folder
from hoodreach.sources.stores import store

# Hold out one in every N labelled facilities to evaluate the predictions.
_HOLDOUT_MODULUS = 5


def _get_listings(inputs: Inputs) -> DataFrame:
    listings = inputs["facilities"].join(inputs.lookup, "facility_type", "left")
    return listings.select("mh_id", "facility_type", "category")


def category_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join facilities to the category lookup on facility type and number the rows from 1."""
    inputs = Inputs(spark, data_dir)
    inputs.check("facilities", "facility_types")
    bounds = compute_range_bounds(inputs["facilities"], "mh_id")
    return number_in_ranges(
        _get_listings(inputs), ["mh_id", "category"], "row_id", bounds
    )


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``category_join`` rows per category, including the null category."""
    return (
        _get_listings(Inputs(spark, data_dir))
        .groupBy("category")
        .agg(F.count("*").alias("n"))
    )


def category_facilities(
    spark: SparkSession, data_dir: str, category: str = MH_SERVICES.name
) -> DataFrame:
    """Return one row per facility in the given category."""
    facilities = Inputs(spark, data_dir).categorised.filter(
        F.col("category") == category
    )
    return facilities.select(
        "mh_id", "facility_name", "facility_type", "address", "lat", "lon"
    )


def facility_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility with a WGS84 ``point``, which is null if either coordinate is missing."""
    return with_point(
        Inputs(spark, data_dir)["facilities"].select("mh_id", "lat", "lon")
    )


def category_count_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count facilities listed, located and in the study area per category, to show where a refresh drops rows."""
    inputs = Inputs(spark, data_dir, settings)
    facilities = inputs["facilities"].select("mh_id", "facility_type", "lat", "lon")
    stage_flags = facilities.selectExpr(
        "facility_type",
        "1 AS n_listed",
        "int(lat IS NOT NULL AND lon IS NOT NULL) AS n_located",
        "0 AS n_in_study_area",
    ).union(
        filter_within_area(facilities, inputs.study_area, settings.plane).selectExpr(
            "facility_type", "0", "0", "1"
        )
    )
    sum_exprs = [F.sum(stage).alias(stage) for stage in stage_flags.columns[1:]]
    counts_by_type = stage_flags.groupBy("facility_type").agg(*sum_exprs)
    return (
        counts_by_type.join(inputs.lookup, "facility_type", "left")
        .groupBy("category")
        .agg(*sum_exprs)
    )


def category_point_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one map layer per category, with its distinct WGS84 points and the facility count at each."""
    located = with_point(Inputs(spark, data_dir).categorised).filter(
        "point IS NOT NULL"
    )
    points = located.groupBy("category", "point").agg(
        F.count("*").alias("n_facilities")
    )
    numbered = number_rows(points, ["point"], "point_no", within=["category"])
    # Directory names cannot contain arbitrary characters and are case-insensitive on some file systems,
    # so keep the category as a data column and append a short hash to avoid partition name collisions.
    layer = F.expr(
        "left(regexp_replace(category, '[^A-Za-z0-9]+', '_'), 60) || '-' || left(md5(category), 8)"
    )
    stored = store(
        numbered.withColumn("layer", layer),
        f"{resolve_output_folder(spark, out_dir)}/point_layers",
        ["layer"],
    )
    return stored.select("category", "point_no", "point.x", "point.y", "n_facilities")


def duplicate_facilities(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 150.0,
    max_edits: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group likely duplicate facilities by spatial proximity and fuzzy name matching."""
    inputs = Inputs(spark, data_dir, settings)
    points = inputs.points(inputs["facilities"], "mh_id", "facility_name")
    return find_duplicate_groups(points, "mh_id", "facility_name", radius_m, max_edits)


def predict_facility_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every facility from its name and description.

    Facilities whose type maps to exactly one category form the labelled data. Most are used for
    training; the ``test`` split is held out to evaluate the predictions.
    """
    inputs = Inputs(spark, data_dir)
    type_labels = inputs.lookup.groupBy("facility_type").agg(
        F.expr(
            "IF(min(category) = max(category), min(category), NULL) AS known_category"
        )
    )
    split_expr = f"""
        CASE WHEN known_category IS NULL THEN 'unlabelled'
             WHEN mh_id % {_HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split"""
    text_columns = ["facility_name", "blurb"]
    examples = skew_join(
        inputs.spread("facilities"), type_labels, ["facility_type"], "left"
    )
    examples = examples.selectExpr("mh_id", split_expr, "known_category", *text_columns)
    predictions = classify_texts(
        examples, text_columns, "known_category", is_training=F.col("split") == "train"
    )
    return predictions.withColumnRenamed("prediction", "predicted_category")


CATEGORY_JOIN_SQL = """
SELECT row_number() OVER (ORDER BY mh_id, category) AS row_id, mh_id, facility_type, category
FROM facilities LEFT JOIN (SELECT * FROM facility_types WHERE category IS NOT NULL) USING (facility_type)
"""

COUNT_BY_CATEGORY_SQL = (
    f"SELECT category, count(*) AS n FROM ({CATEGORY_JOIN_SQL}) GROUP BY ALL"
)

CATEGORY_FACILITIES_SQL = f"""
SELECT mh_id, facility_name, facility_type, address, lat, lon FROM facilities
WHERE facility_type IN (SELECT facility_type FROM facility_types WHERE category = '{MH_SERVICES.name}')
"""

CATEGORY_POINT_LAYERS_SQL = f"""{SHARED_VIEWS_SQL}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY lon, lat) AS point_no,
       lon AS x, lat AS y, count(*) AS n_facilities
FROM categorised JOIN facilities USING (mh_id) WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY category, lon, lat
"""
