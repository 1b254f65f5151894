"""End-to-end refresh pipeline, from agency workbooks to the published report."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.functions.numbers import round_half_even
from hoodreach.operators.routing import SearchConfig
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.intake import ingest_facilities
from hoodreach.plans.report import (
    GEOGRAPHY_TABLES,
    build_report,
    get_published_variables,
    publishes_coverage,
)
from hoodreach.plans.walking import (
    ROUTING_TABLES,
    build_category_search,
    routing_fingerprint,
    walks_to,
    run_while_storing_network,
)
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.report_csv import write_report
from hoodreach.sources.scratch import resolve_output_folder, scratch_table
from hoodreach.sources.stores import stage


def build_report_search(settings: Settings) -> SearchConfig:
    """Return the cheapest search configuration that still produces an exact report.

    Mean distances need only each block's k nearest facilities. Coverage depends on time, and the
    quickest walk may not be among the shortest, so publishing it requires routing all pairs.
    """
    if publishes_coverage(settings):
        return SearchConfig()
    if settings.own_category_walks:
        return build_category_search(settings)
    return SearchConfig(k=max(settings.nearest, default=1))


def _build_report_in_stages(
    inputs: Inputs, out_dir: str, nearest_only: bool = False
) -> DataFrame:
    """Materialise the facilities, walks and report in order, reusing stages whose input fingerprint is unchanged."""
    spark, settings = inputs.spark, inputs.settings
    inputs.check(
        *inputs.workbook_tables, "gazetteer", *ROUTING_TABLES, *GEOGRAPHY_TABLES
    )

    options = (
        settings.tidy_addresses,
        settings.freeform_geocoding,
        settings.other_columns,
        settings.all_cells,
    )
    ingest_fingerprint = inputs.fingerprint(["workbooks", "gazetteer"], *options)
    run_ingest = partial(
        stage,
        spark,
        f"{out_dir}/facilities",
        ingest_fingerprint,
        lambda: ingest_facilities(inputs, out_dir),
    )
    facilities = run_while_storing_network(inputs, out_dir, run_ingest)

    walks_table, search = (
        ("nearest_facility_walks", build_report_search(settings))
        if nearest_only
        else ("facility_walks", SearchConfig())
    )
    walks_fingerprint = routing_fingerprint(inputs, ingest_fingerprint, search)
    walks = stage(
        spark,
        f"{out_dir}/{walks_table}",
        walks_fingerprint,
        lambda: walks_to(inputs, facilities, "mh_id", search, out_dir),
    )

    report_fingerprint = inputs.fingerprint(
        GEOGRAPHY_TABLES, walks_fingerprint, settings
    )
    compute_report = partial(
        build_report, inputs, facilities, walks, pairs_are_unique=True
    )
    return stage(spark, f"{out_dir}/access_report", report_fingerprint, compute_report)


def refresh_access_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str | None = None,
    run_date: date | None = None,
    nearest_only: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Geocode the current workbooks' facilities, route the blocks to them, and publish the report for ``run_date``.

    Writes the tables ``rejected_workbooks``, ``facilities``, ``facility_walks`` (every reachable pair) and
    ``access_report``, plus the dated CSV file, to ``out_dir``. With ``nearest_only``, only the walks
    that the report uses are routed, and stored as ``nearest_facility_walks``; the report is the same.

    Tables already built from the same inputs are reused, so an interrupted run resumes, and a second
    city or a new census total needs no rerouting. New workbooks are routed on the stored ``walk_network``
    from the stored ``block_origins``.
    """
    settings = replace(settings, city=city or settings.city)
    out_dir = resolve_output_folder(spark, out_dir)
    report = _build_report_in_stages(
        Inputs(spark, data_dir, settings), out_dir, nearest_only
    )
    write_report(report, get_published_variables(settings), out_dir, run_date)
    return report


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    workbook_folder: str | None = None,
    out_dir: str | None = None,
    city: str | None = None,
    run_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the refresh on raw inputs: individual XLSX files, uncleaned addresses and invalid block geometries.

    ``workbook_folder`` defaults to the folder in the settings, then to ``<data_dir>/workbooks``; see
    ``sources.workbook_folder`` for its layout. Facilities are geocoded as for the facility directory and stored
    with all their cells, and blocks are routed from the centroids of their repaired shapes. The output
    tables, CSV file and stage reuse are the same as in ``refresh_access_report``. A rerun detects
    added, changed or removed files by path, size and modification time.
    """
    folder = str(workbook_folder or settings.workbook_folder or f"{data_dir}/workbooks")
    settings = replace(
        settings,
        workbook_folder=folder,
        tidy_addresses=True,
        all_cells=True,
        repair_blocks=True,
    )
    return refresh_access_report(
        spark, data_dir, out_dir, city, run_date, settings=settings
    )


def report_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the report values a refresh would change: ``before`` from the register, ``after`` from the workbooks.

    Nothing is published, but the stages are stored, so a refresh into the same ``out_dir`` reuses them.
    """
    inputs, out_dir = Inputs(spark, data_dir, settings), resolve_output_folder(
        spark, out_dir
    )
    after, before = run_concurrently(
        spark,
        lambda: _build_report_in_stages(inputs, out_dir),
        lambda: scratch_table(
            build_report(inputs, inputs.reported, inputs["router_results"])
        ),
    )
    before = before.withColumnRenamed("value", "before")
    after = after.withColumnRenamed("value", "after")
    changed = before.join(after, ["variable", "hood_id"]).filter("NOT before <=> after")
    return changed.withColumn("difference", round_half_even(F.expr("after - before")))
