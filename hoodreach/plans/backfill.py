"""Backfill month-end snapshots of the access report."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodreach.functions.numbers import round_half_even
from hoodreach.operators import deliveries
from hoodreach.operators.ordering import number_rows
from hoodreach.operators.routing import SearchConfig, shortest_walks
from hoodreach.operators.skew import skew_join
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.refresh import build_report_search
from hoodreach.plans.report import (
    GEOGRAPHY_TABLES,
    build_report,
    get_published_variables,
)
from hoodreach.plans.walking import (
    ROUTING_TABLES,
    snap_to_stored_network,
    run_while_storing_network,
)
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.report_csv import write_report
from hoodreach.sources.scratch import (
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
)
from hoodreach.sources.stores import empty_dataframe, store

_SERIES_SCHEMA = (
    "report_date date, variable string, hood_id string, value double, difference double"
)
_MAX_CONCURRENT_FILES = 12


def _explode_report_dates(listings: DataFrame) -> DataFrame:
    return listings.withColumn("report_date", F.explode("report_dates")).drop(
        "report_dates"
    )


def _get_listings_as_of(inputs: Inputs, dates: Sequence[date]) -> DataFrame:
    """Return geocoded facilities from workbooks current on any of ``dates``, with the matching ``report_dates``."""
    listings = deliveries.categorised(
        deliveries.get_workbooks_as_of(inputs.deliveries, dates),
        carry=("report_dates",),
    )
    geocoded = inputs.locate(listings).filter("matched")
    numbered = number_rows(
        geocoded, ["workbook_id", "source_row", "lookup_row"], "mh_id"
    )
    return scratch_table(
        numbered.select("mh_id", "category", "report_dates", "lat", "lon")
    )


def _compute_walks_by_date(
    inputs: Inputs, listings: DataFrame, dates: Sequence[date], out_dir: str
) -> DataFrame:
    """Compute the walks for every ``report_date`` in a single shortest-path search.

    When only the k nearest facilities are needed, each date is a separate search layer. The row count then
    scales with blocks times dates, rather than blocks times all addresses ever listed.
    """
    points = inputs.points(listings, "mh_id", "category", "report_dates")
    network, origins, destinations = snap_to_stored_network(inputs, points, out_dir)
    report_search = build_report_search(inputs.settings)
    if report_search.k is None:
        walks = shortest_walks(network, origins, destinations, "mh_id")
        return skew_join(
            walks,
            _explode_report_dates(destinations).select("mh_id", "report_date"),
            ["mh_id"],
        )
    layered = _explode_report_dates(destinations).withColumn(
        "layer", F.concat_ws(" ", "report_date", report_search.per or F.lit(""))
    )
    search = SearchConfig(
        per="layer",
        k={
            f"{day} {layer}": k
            for day in dates
            for layer, k in report_search.k_of.items()
        },
    )
    walks = shortest_walks(network, origins, layered, "mh_id", search)
    return walks.withColumn(
        "report_date", F.substring_index("layer", " ", 1).cast("date")
    )


def backfill_access_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and publish a month-end report for every month in which a valid workbook was sent.

    Each snapshot matches a refresh that uses only the workbooks sent by that date. Month boundaries are in
    UTC, and the other tables apply to all dates. ``difference`` is the change from the previous report
    date. All dates are computed together and written to ``access_reports``, with one CSV file per date.

    Workbooks take effect at their send time, so a rerun after a late arrival corrects every affected
    date. A rerun overwrites the table and reuses the stored network and snapped block locations.
    """
    inputs, out_dir = Inputs(spark, data_dir, settings), resolve_output_folder(
        spark, out_dir
    )
    inputs.check(
        *inputs.workbook_tables, "gazetteer", *ROUTING_TABLES, *GEOGRAPHY_TABLES
    )
    store(
        deliveries.get_rejected_workbooks(inputs.deliveries),
        f"{out_dir}/rejected_workbooks",
    )
    path = f"{out_dir}/access_reports"
    dates = deliveries.collect_month_ends(inputs.deliveries)
    if not dates:
        return store(empty_dataframe(spark, _SERIES_SCHEMA), path)

    listings = run_while_storing_network(
        inputs, out_dir, partial(_get_listings_as_of, inputs, dates)
    )
    walks = _compute_walks_by_date(inputs, listings, dates, out_dir).withColumnRenamed(
        "length_m", "distance_m"
    )
    dated_listings = _explode_report_dates(listings)
    is_ranked = "nearness" in walks.columns
    reports = build_report(
        inputs,
        dated_listings,
        walks,
        pairs_are_unique=True,
        dates=dates,
        pairs_are_ranked=is_ranked,
    )
    previous_value = F.lag("value").over(
        Window.partitionBy("variable", "hood_id").orderBy("report_date")
    )
    series = store(
        reports.withColumn(
            "difference", round_half_even(F.col("value") - previous_value)
        ),
        path,
        ["report_date"],
    )
    delete_scratch_tables(listings)

    def publish_report(day: date) -> None:
        write_report(
            series.filter(F.col("report_date") == day),
            get_published_variables(settings),
            out_dir,
            day,
        )

    for batch in batched(dates, _MAX_CONCURRENT_FILES):
        run_concurrently(spark, *(partial(publish_report, day) for day in batch))
    return series
