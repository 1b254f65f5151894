"""Current listings, intake log, listing history and register upserts, derived from agency workbooks.

Each workbook is a full snapshot of its agency's listings. ``deliveries`` is the output of
``sources.workbooks.parse_deliveries``.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions.text import normalize_text_key
from hoodreach.functions.times import utc_day
from hoodreach.operators.coordinates import with_point
from hoodreach.operators.ordering import number_rows, top_per_group
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import checkpoint

SENT_ORDER = ["sent_at", "workbook_id"]
LISTING_COLUMNS = ["facility_name", "facility_type", "address"]


def get_rejected_workbooks(deliveries: DataFrame) -> DataFrame:
    """Return the invalid workbooks, with the ``status`` and ``problem`` to report to their agency."""
    invalid = deliveries.filter("fault IS NOT NULL")
    return invalid.selectExpr(
        "workbook_id", "agency", "file_name", "sent_at", "fault AS status", "problem"
    )


def latest(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid workbook for each agency."""
    return top_per_group(
        deliveries.filter("fault IS NULL"),
        ["agency"],
        [F.desc(column) for column in SENT_ORDER],
    )


def get_first_and_latest_workbooks(deliveries: DataFrame) -> DataFrame:
    """Return each agency's first and latest valid workbooks, flagged ``is_first`` and ``is_latest``.

    If an agency has only one, it appears once with both flags set.
    """
    valid = deliveries.filter("fault IS NULL")
    sort_key = F.struct(*SENT_ORDER)
    bounds = valid.groupBy("agency").agg(
        F.min(sort_key)["workbook_id"].alias("a"),
        F.max(sort_key)["workbook_id"].alias("z"),
    )
    flags = bounds.selectExpr(
        "*", "explode(array_distinct(array(a, z))) AS workbook_id"
    )
    flags = flags.selectExpr(
        "workbook_id", "workbook_id = a AS is_first", "workbook_id = z AS is_latest"
    )
    return valid.join(flags, "workbook_id")


def _with_month_end(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter("fault IS NULL").withColumn(
        "_month_end", F.last_day(utc_day("sent_at"))
    )


def collect_month_ends(deliveries: DataFrame) -> list[date]:
    """Return the last day of every UTC month in which a valid workbook was sent, in ascending order."""
    return sorted(
        day
        for (day,) in _with_month_end(deliveries)
        .select("_month_end")
        .distinct()
        .collect()
    )


def get_workbooks_as_of(deliveries: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Return each agency's latest valid workbook per month, with the ``report_dates`` on which it was current.

    The report dates are taken from ``month_ends``. Only a month's last workbook can be current at a
    month end, so each agency's window partition has at most one row per month.
    """
    newest_first = [F.desc(column) for column in SENT_ORDER]
    monthly_latest = top_per_group(
        _with_month_end(deliveries), ["agency", "_month_end"], newest_first
    )
    superseded_at = F.lead("_month_end").over(
        Window.partitionBy("agency").orderBy("_month_end")
    )
    valid_from = F.col("_month_end")
    valid_to = F.col("_replaced")
    report_dates = F.filter(
        F.lit(list(month_ends)),
        lambda day: (day >= valid_from) & (valid_to.isNull() | (day < valid_to)),
    )
    return monthly_latest.withColumn("_replaced", superseded_at).select(
        *deliveries.columns, report_dates.alias("report_dates")
    )


def with_category_lists(deliveries: DataFrame) -> DataFrame:
    """Return one row per listed facility, with its agency and the sorted, distinct ``categories`` of its type."""
    listings = deliveries.selectExpr("workbook_id", "agency", "inline(listed)")
    entries = deliveries.selectExpr("workbook_id", "inline(lookup)").groupBy(
        "workbook_id", "facility_type"
    )
    lookup = entries.agg(F.sort_array(F.collect_set("category")).alias("categories"))
    joined = skew_join(listings, lookup, ["workbook_id", "facility_type"], "left")
    return joined.withColumn("categories", F.coalesce("categories", F.array()))


def categorised(deliveries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Join each listed facility to its own workbook's category lookup by type, returning one row per match.

    An unmatched facility appears once, with a null ``category`` and ``lookup_row``.
    """
    listings = deliveries.selectExpr("workbook_id", *carry, "inline(listed)")
    lookup = deliveries.selectExpr(
        "workbook_id", "inline(lookup) AS (lookup_row, facility_type, category)"
    )
    return listings.join(lookup, ["workbook_id", "facility_type"], "left")


def assign_facility_ids(geocoded: DataFrame) -> DataFrame:
    """Build the facility table from geocoded rows, with an ``mh_id`` that is deterministic for the same workbooks."""
    numbered = number_rows(
        geocoded, ["workbook_id", "source_row", "lookup_row"], "mh_id"
    )
    columns = [
        "mh_id",
        "workbook_id",
        "source_row",
        *LISTING_COLUMNS,
        "category",
        "lat",
        "lon",
        "matched",
    ]
    optional_columns = (
        c
        for c in ("located_by", "precision", "other_columns", "cells")
        if c in geocoded.columns
    )
    return with_point(numbered.select(*columns, *optional_columns))


def get_current_facilities(
    deliveries: DataFrame, geocoder: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Categorise, geocode and assign ids to the facilities in each agency's latest valid workbook."""
    return assign_facility_ids(geocoder(categorised(latest(deliveries))))


def _with_sequence_number(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Number each agency's valid workbooks so that consecutive ones can be joined.

    ``_turn`` is the sequence number and ``_turns`` is the agency's count of valid workbooks.
    """
    valid = deliveries.filter("fault IS NULL").selectExpr(
        "agency", *SENT_ORDER, *columns
    )
    return number_rows(
        valid, SENT_ORDER, "_turn", within=["agency"], group_size="_turns"
    )


def intake_log(deliveries: DataFrame) -> DataFrame:
    """Return each workbook's ``status``: its fault, or whether it differs from the agency's previous valid one."""
    valid = _with_sequence_number(
        deliveries, "digest", "bigint(size(listed)) AS n_rows"
    )
    previous = valid.selectExpr("agency", "_turn + 1 AS _turn", "digest AS _previous")
    accepted = valid.join(previous, ["agency", "_turn"], "left").selectExpr(
        "workbook_id",
        "agency",
        "IF(digest = _previous, 'unchanged', 'changed') AS status",
        "n_rows",
        "_turn = _turns AS is_current",
    )
    invalid = get_rejected_workbooks(deliveries).selectExpr(
        "workbook_id", "agency", "status", "false AS is_current"
    )
    return accepted.unionByName(invalid, allowMissingColumns=True)


def build_listing_history(deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each agency's listings.

    There is one row per run of consecutive workbooks that list a name with the same type and address.
    Every listing emits +1 at its own sequence number and -1 at the next. Within a run these sum to
    zero, so only actual changes reach the window function.
    """
    workbooks = _with_sequence_number(deliveries)
    listings = deliveries.filter("fault IS NULL").selectExpr(
        "workbook_id", "inline(listed)"
    )
    deduplicated = top_per_group(
        listings.filter("facility_name IS NOT NULL"),
        ["workbook_id", "facility_name"],
        [F.desc("source_row")],
    )
    changes = (
        deduplicated.join(workbooks, "workbook_id")
        .selectExpr(
            "agency",
            *LISTING_COLUMNS,
            "stack(2, _turn, 1, _turn + 1, -1) AS (_turn, _change)",
        )
        .groupBy("agency", *LISTING_COLUMNS, "_turn")
        .agg(F.sum("_change").alias("_change"))
        .filter("_change != 0")
        .join(workbooks, ["agency", "_turn"], "left")
    )
    valid_to = F.lead("sent_at").over(
        Window.partitionBy("agency", *LISTING_COLUMNS).orderBy("_turn")
    )
    return (
        changes.withColumn("valid_to", valid_to)
        .filter("_change > 0")
        .selectExpr(
            "agency",
            "facility_name",
            "workbook_id AS from_workbook_id",
            "facility_type",
            "address",
            "sent_at AS valid_from",
            "valid_to",
        )
    )


def merge_into_register(
    register: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the current listings, returning the merged register and the rows rejected for an incomplete key.

    The merge key is the normalized name and address. Existing facilities keep their id and take the
    latest type; new ones get the next available ids. ``action`` records the outcome for each row.
    """
    key_exprs = {
        "_name_key": normalize_text_key("facility_name"),
        "_address_key": normalize_text_key("address"),
    }
    keys = list(key_exprs)
    incoming = checkpoint(
        latest(deliveries)
        .selectExpr(*SENT_ORDER, "inline(listed)")
        .withColumns(key_exprs)
    )
    reason = "CASE WHEN nvl(_name_key, '') = '' THEN 'no_name' WHEN nvl(_address_key, '') = '' THEN 'no_address' END"
    rejected = (
        incoming.filter(f"{reason} IS NOT NULL")
        .selectExpr("*", f"{reason} AS reason")
        .drop(*keys)
    )
    newest_first = [F.desc(column) for column in (*SENT_ORDER, "source_row")]
    deduplicated = top_per_group(
        incoming.filter(f"{reason} IS NULL"), keys, newest_first
    )

    register = register.drop("action")
    target = register.withColumns(key_exprs)
    updates = deduplicated.selectExpr(*keys, "struct(facility_type) AS _news")
    is_updated = "_news IS NOT NULL AND NOT _news.facility_type <=> facility_type"
    existing = skew_join(target, updates, keys, "left").withColumns(
        {
            "facility_type": F.expr(
                f"IF({is_updated}, _news.facility_type, facility_type)"
            ),
            "action": F.expr(f"IF({is_updated}, 'updated', 'unchanged')"),
        }
    )
    max_id = register.agg(F.max("mh_id")).first()[0] or 0
    new_facilities = deduplicated.join(target.select(*keys).distinct(), keys, "anti")
    inserted = number_rows(
        new_facilities, ["workbook_id", "source_row"], "_no"
    ).selectExpr(f"_no + {max_id} AS mh_id", *LISTING_COLUMNS, "'inserted' AS action")
    return (
        existing.select(*register.columns, "action").unionByName(
            inserted, allowMissingColumns=True
        ),
        rejected,
    )
