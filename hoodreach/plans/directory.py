"""Build the public facility directory from the agencies' current listings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import deliveries
from hoodreach.operators.containment import join_points_to_regions
from hoodreach.operators.geocoding import geocode_untidy
from hoodreach.operators.skew import skew_join
from hoodreach.plans.inputs import Inputs
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import (
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
)
from hoodreach.sources.stores import store


def _assign_hoods(inputs: Inputs, geocoded: DataFrame) -> DataFrame:
    """Map each distinct ``address_id`` in a neighbourhood to its ``hood_id``, the lexicographic minimum on a boundary."""
    addresses = inputs.points(
        geocoded.select("address_id", "lat", "lon").distinct(), "address_id"
    )
    matches = join_points_to_regions(
        addresses, inputs.cover(inputs["hoods"], "hood_id")
    )
    return matches.groupBy("address_id").agg(F.min("hood_id").alias("hood_id"))


def facility_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every row of the agencies' current listings with its cells, coordinates and neighbourhood.

    ``categories`` holds the sorted, distinct categories for the row's type from the workbook's own lookup.
    ``cells`` holds every non-empty cell under a header, in column order, including unknown and duplicate
    headers. ``located_by`` records the match level needed to geocode the address (see ``geocode_untidy``).
    Rows that cannot be geocoded or fall outside every neighbourhood are retained.

    Workbooks are read from their input table or from ``settings.workbook_folder``. Invalid ones are listed
    in ``rejected_workbooks``, and the agency's latest valid workbook is used instead.
    """
    inputs = Inputs(spark, data_dir, replace(settings, all_cells=True))
    out_dir = resolve_output_folder(spark, out_dir)
    inputs.check(*inputs.workbook_tables, "gazetteer", "hoods")
    store(
        deliveries.get_rejected_workbooks(inputs.deliveries),
        f"{out_dir}/rejected_workbooks",
    )
    listings = deliveries.with_category_lists(deliveries.latest(inputs.deliveries))
    geocoded = scratch_table(geocode_untidy(listings, inputs.addresses))
    columns = [
        "workbook_id",
        "source_row",
        "agency",
        "categories",
        "cells",
        "located_by",
        "address_id",
        "lat",
        "lon",
    ]
    directory = skew_join(
        geocoded, _assign_hoods(inputs, geocoded), ["address_id"], "left"
    ).select(*columns, "hood_id")
    stored = store(directory, f"{out_dir}/facility_directory")
    delete_scratch_tables(geocoded)
    return stored
