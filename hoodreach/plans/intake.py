"""Ingestion jobs for the workbooks that agencies submit."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import deliveries
from hoodreach.operators.containment import join_points_to_regions
from hoodreach.operators.geocoding import geocode
from hoodreach.operators.indicators import count_nearby_facilities
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources import files, workbooks
from hoodreach.sources.editions import VersionedFolder
from hoodreach.sources.scratch import (
    write_with_metrics,
    resolve_output_folder,
    scratch_table,
)
from hoodreach.sources.stores import stage, store
from hoodreach.sources.workbook_folder import read_folder

log = logging.getLogger(__name__)


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: int = 1,
    loose_files: bool = False,
) -> DataFrame:
    """Return the facility rows of all readable workbooks, including superseded ones, with workbook and row number.

    With ``loose_files``, ``data_dir`` holds XLSX files instead of the workbooks table. Unreadable
    files are logged and recorded, with the reason, in the ``unreadable_workbooks`` table.
    """
    raw_workbooks = (
        read_folder(spark, data_dir)
        if loose_files
        else Inputs(spark, data_dir).spread("workbooks")
    )
    decoded = scratch_table(workbooks.decode(raw_workbooks, [sheet]))
    unreadable = decoded.filter("problem IS NOT NULL").drop(f"sheet_{sheet}")
    path = f"{resolve_output_folder(spark, out_dir)}/unreadable_workbooks"
    _, has_unreadable = write_with_metrics(
        partial(store, path=path), unreadable, "count(*) > 0"
    )
    if has_unreadable:
        log.warning("some workbooks could not be read; see %s", path)
    return workbooks.extract_facility_rows(decoded, sheet)


def category_lookup_scan(
    spark: SparkSession, data_dir: str, sheet: int = 2
) -> DataFrame:
    """Return the complete rows of every readable workbook's type-to-category lookup."""
    raw_workbooks = (
        Inputs(spark, data_dir).spread("workbooks").select("workbook_id", "xlsx")
    )
    return workbooks.extract_lookup_rows(
        workbooks.decode(raw_workbooks, [sheet]), sheet
    )


def workbook_intake_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a log of whether each workbook is invalid, an unchanged resend or an update, and which one is current."""
    parsed_workbooks = Inputs(spark, data_dir).deliveries
    out_dir = resolve_output_folder(spark, out_dir)
    store(
        deliveries.get_rejected_workbooks(parsed_workbooks),
        f"{out_dir}/rejected_workbooks",
    )
    return store(deliveries.intake_log(parsed_workbooks), f"{out_dir}/intake_log")


def ingest_facilities(inputs: Inputs, out_dir: str) -> DataFrame:
    """Quarantine invalid workbooks under ``out_dir`` and return the current facilities from the valid ones."""
    store(
        deliveries.get_rejected_workbooks(inputs.deliveries),
        f"{out_dir}/rejected_workbooks",
    )
    return deliveries.get_current_facilities(inputs.deliveries, inputs.locate)


def prepare_facilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the agencies' current facilities, categorised by each agency's lookup, assigned ids and geocoded.

    The stored table also has a WGS84 ``point``. Facilities that fail geocoding are kept as unmatched.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = resolve_output_folder(spark, out_dir)
    return store(ingest_facilities(inputs, out_dir), f"{out_dir}/facilities").drop(
        "point"
    )


def all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the register with the agencies' current listings, tagged by ``source``, for review before merging."""
    inputs = Inputs(spark, data_dir)
    register_rows = inputs["facilities"].selectExpr(
        "'register' AS source", *deliveries.LISTING_COLUMNS, "mh_id"
    )
    workbook_rows = deliveries.latest(inputs.deliveries).selectExpr(
        "'workbook' AS source", "workbook_id", "inline(listed)"
    )
    return register_rows.unionByName(workbook_rows, allowMissingColumns=True)


def unsettled_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility types in current listings that are missing from, or duplicated in, their workbook's lookup.

    Missing types are silently dropped from every count, and duplicated types are silently overcounted.
    """
    listings = deliveries.categorised(
        deliveries.latest(Inputs(spark, data_dir).deliveries)
    )
    return (
        listings.groupBy("facility_type", "workbook_id", "source_row")
        .agg(F.count("category").alias("entries"))
        .filter("entries != 1")
        .groupBy("facility_type")
        .agg(
            F.count_distinct("workbook_id").alias("n_agencies"),
            F.expr("count_if(entries = 0) AS n_uncategorised"),
            F.expr("count_if(entries > 1) AS n_repeated"),
        )
    )


def merge_facility_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the agencies' current listings into the register and write it, preserving every existing id.

    The first merge starts from the ``facilities`` table. Later merges into the same ``out_dir`` start from
    the latest version committed under ``register_editions``. Only committed versions are published as
    ``register``, so an issued id always refers to the same facility, even if a run is interrupted. A no-op
    merge leaves both untouched. Listings without a name or an address are written to the
    ``rejected_listings`` table.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    path = f"{out_dir}/register"
    versions = VersionedFolder(spark, f"{out_dir}/register_editions")
    if versions.last:
        register = versions.read()
    else:
        register = (
            spark.read.parquet(path)
            if files.exists(spark, path)
            else inputs.with_extras("facilities")
        )
    merged, rejected = deliveries.merge_into_register(register, inputs.deliveries)
    store(rejected, f"{out_dir}/rejected_listings")
    if not versions.last or not merged.filter("action != 'unchanged'").isEmpty():
        versions.commit(merged)
        merged = versions.read()
    stage(spark, path, versions.last, versions.read)
    return merged.select("mh_id", *deliveries.LISTING_COLUMNS, "action")


def facility_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validity intervals of each facility's listed type and address.

    Workbooks are ordered by send time, not arrival time, so a late-arriving one corrects the adjacent intervals.
    """
    history = deliveries.build_listing_history(Inputs(spark, data_dir).deliveries)
    return store(history, f"{resolve_output_folder(spark, out_dir)}/facility_history")


def refresh_count_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare facility counts per area and category between the agencies' first and latest workbooks."""
    inputs = Inputs(spark, data_dir, settings)
    flag_cols = ("is_first", "is_latest")
    listings = deliveries.categorised(
        deliveries.get_first_and_latest_workbooks(inputs.deliveries), carry=flag_cols
    )
    listings = listings.filter(F.col("category").isin(settings.category_names))
    geocoded = geocode(
        listings.withColumn(
            "mh_id", F.struct("workbook_id", "source_row", "lookup_row")
        ),
        inputs.addresses,
    )
    matched = join_points_to_regions(
        inputs.points(geocoded, "mh_id", "category", *flag_cols),
        inputs.cover(inputs.city_hoods, "areas"),
    )
    return (
        count_nearby_facilities(matched, {"n": 0}, by=["category", *flag_cols])
        .unionByName(inputs.per_category(inputs.report_areas), allowMissingColumns=True)
        .groupBy("category", F.col("area").alias("hood_id"))
        .agg(
            F.expr("sum(IF(is_first, n, 0)) AS n_before"),
            F.expr("sum(IF(is_latest, n, 0)) AS n_after"),
        )
        .withColumn("difference", F.expr("n_after - n_before"))
    )
