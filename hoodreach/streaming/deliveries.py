"""Update facility counts incrementally as agency workbooks arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import deliveries
from hoodreach.operators.containment import join_points_to_regions
from hoodreach.operators.geocoding import geocode
from hoodreach.operators.skew import repartition_for_fan_out
from hoodreach.plans.inputs import Inputs
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import checkpoint, resolve_output_folder, scratch_table
from hoodreach.sources.table_log import LoggedTable, TableLog
from hoodreach.sources.tables import stream_table
from hoodreach.sources.workbooks import parse_deliveries
from hoodreach.streaming.runner import FILES_PER_BATCH, drain_into

REJECTED = LoggedTable(
    "rejected_workbooks",
    "workbook_id bigint, agency string, file_name string, sent_at timestamp, status string, problem string",
    key=("workbook_id",),
)

# A workbook's rows replace all existing rows for its agency. Each workbook also writes a marker row
# with a null ``source_row``, so that an empty facility list still replaces the previous one.
FACILITY_LISTS = LoggedTable(
    "facilities",
    """agency string, sent_at timestamp, workbook_id bigint, source_row int, lookup_row int, facility_name string,
    facility_type string, address string, category string, lat double, lon double, matched boolean""",
    key=("agency",),
)

COUNTS = LoggedTable(
    "counts",
    "hood_id string, category string, n_facilities bigint",
    key=("hood_id", "category"),
    keep="n_facilities > 0",
)


def open_refresh_log(spark: SparkSession, out_dir: str) -> TableLog:
    """Open the table log that ``stream_workbook_refresh`` maintains under ``out_dir``."""
    return TableLog(
        spark, f"{out_dir}/workbook_refresh", REJECTED, FACILITY_LISTS, COUNTS
    )


def read_streamed_facilities(log: TableLog) -> DataFrame:
    """Read the stream's current facilities, assigning ids the same way as ``prepare_facilities``."""
    return deliveries.assign_facility_ids(
        log.read(FACILITY_LISTS).filter("source_row IS NOT NULL")
    )


def stream_workbook_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain facility counts per neighbourhood and category.

    A valid workbook replaces its agency's facilities unless a newer one has already been processed.
    Counts are updated by subtracting the old facilities and adding the new ones, which avoids repeating
    the spatial join for other agencies. Gazetteer join keys and neighbourhood tiles are computed once
    and reused across batches.
    """
    inputs = Inputs(spark, data_dir, settings)
    log = open_refresh_log(spark, resolve_output_folder(spark, out_dir))
    hoods = inputs.cover(inputs["hoods"], "hood_id")
    tiles_df, addresses_df = run_concurrently(
        spark,
        lambda: scratch_table(hoods.tiles),
        lambda: scratch_table(inputs.addresses),
    )
    hoods = replace(hoods, tiles=tiles_df)

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        parsed_df = parse_deliveries(repartition_for_fan_out(batch_df, "workbook_id"))
        log.write(
            REJECTED, version, deliveries.get_rejected_workbooks(parsed_df).distinct()
        )

        stored_df = log.read(FACILITY_LISTS, matching=parsed_df)
        last_seen_df = stored_df.filter("source_row IS NULL").select(
            "agency", F.struct(*deliveries.SENT_ORDER).alias("seen")
        )
        newer_df = deliveries.latest(parsed_df).join(last_seen_df, "agency", "left")
        newer_df = checkpoint(
            newer_df.filter("seen IS NULL OR (sent_at, workbook_id) > seen")
        )
        geocoded_df = geocode(
            deliveries.categorised(newer_df, carry=("agency", "sent_at")), addresses_df
        )
        markers_df = newer_df.select("agency", *deliveries.SENT_ORDER)
        added_df = log.write(
            FACILITY_LISTS,
            version,
            geocoded_df.unionByName(markers_df, allowMissingColumns=True),
        )

        removed_df = stored_df.join(newer_df, "agency", "semi")
        deltas_df = (
            added_df.selectExpr("*", "1 AS change")
            .unionByName(removed_df.selectExpr("*", "-1 AS change"))
            .groupBy("category", "lat", "lon")
            .agg(F.sum("change").alias("n_facilities"))
            .filter("category IS NOT NULL AND n_facilities != 0")
        )
        hood_deltas_df = join_points_to_regions(
            inputs.points(deltas_df, "category", "n_facilities"), hoods
        )
        log.write(
            COUNTS,
            version,
            log.added_to(COUNTS, hood_deltas_df.select(*COUNTS.key, "n_facilities")),
        )

    drain_into(
        stream_table(spark, data_dir, "workbooks", files_per_batch), log, merge_batch
    )
    return log.read(COUNTS)
