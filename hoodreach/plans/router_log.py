"""Load, upsert and validate the results logged by an external router."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodreach.functions.literals import double
from hoodreach.functions.segments import length
from hoodreach.functions.times import utc_day, utc_midnight
from hoodreach.operators.indicators import min_distance_per_pair
from hoodreach.operators.models import fit_circuity, predict_distance
from hoodreach.operators.skew import repartition_for_sort
from hoodreach.plans.inputs import DAUID_EXPR, SHARED_VIEWS_SQL, Inputs
from hoodreach.session import run_concurrently
from hoodreach.settings import CITY_ID, DEFAULTS, Settings
from hoodreach.sources import files
from hoodreach.sources.scratch import checkpoint, resolve_output_folder
from hoodreach.sources.stores import read_or_empty, store_partitions
from hoodreach.sources.table_log import LoggedTable, TableLog
from hoodreach.sources.tables import declared_schema

# The latest result for each block-facility pair. Ties are broken by shortest distance, then shortest time.
CURRENT_ANSWERS = LoggedTable(
    "current",
    declared_schema("router_results"),
    key=("dbuid", "mh_id"),
    prefer=("routed_at DESC", "distance_m ASC NULLS LAST", "time_s ASC NULLS LAST"),
)

# Each day's row count and checksum at merge time. A mismatch indicates late-arriving results.
MERGED_DAYS = LoggedTable(
    "merged_days", "routed_day date, n_rows bigint, digest decimal(38,0)"
)

_STATUS_EXPR = """
    CASE WHEN dbuid IS NULL THEN 'no_origin'
         WHEN mh_id IS NULL THEN 'no_destination'
         WHEN distance_m IS NULL AND time_s IS NULL THEN 'no_route'
         ELSE 'accepted' END"""

# Hold out blocks whose ID ends in this digit to evaluate the distance model.
_HOLDOUT_PREDICATE = "endswith(dbuid, '3')"


def collect_routed_days(results: DataFrame) -> list[date]:
    """Collect the distinct UTC dates in ``results``, sorted. Only one row per day reaches the driver."""
    return sorted(
        row.day
        for row in results.select(utc_day("routed_at").alias("day"))
        .distinct()
        .collect()
    )


def _filter_date_range(
    results: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    routed_at = F.col("routed_at")
    return results.filter(
        (routed_at >= utc_midnight(start_date))
        & (routed_at < utc_midnight(end_date + timedelta(days=1)))
    )


def _overwrite_day_partitions(df: DataFrame, path: str, days: list[date]) -> DataFrame:
    """Overwrite the partitions for ``days`` with ``df``, clearing any it has no rows for, and read them back."""
    existing_partitions = set(files.list_names(df.sparkSession, path))
    reloaded_days = {day for day in days if f"routed_day={day}" in existing_partitions}
    store_partitions(
        df,
        path,
        "routed_day",
        now_empty=reloaded_days - set(collect_routed_days(df)) if reloaded_days else (),
    )
    return read_or_empty(df.sparkSession, path, df.schema.toDDL()).filter(
        F.col("routed_day").isin(days)
    )


def answers_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the router results, excluding invalid rows with a null origin block."""
    return Inputs(spark, data_dir)["router_results"].filter("dbuid IS NOT NULL")


def load_router_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write valid results to ``router_accepted`` and invalid ones, with a status, to ``router_quarantine``.

    Both tables are partitioned by UTC day. Whether loading one ``day`` or all, only the days present
    in the input are overwritten. Returns the stored row counts for those days, by day and status.
    """
    results = Inputs(spark, data_dir)["router_results"]
    out_dir = resolve_output_folder(spark, out_dir)
    results = _filter_date_range(results, day, day) if day else results
    days = collect_routed_days(results)
    with_status = results.withColumns(
        {"status": F.expr(_STATUS_EXPR), "routed_day": utc_day("routed_at")}
    )
    accepted = _overwrite_day_partitions(
        with_status.filter("status = 'accepted'").drop("status"),
        f"{out_dir}/router_accepted",
        days,
    )
    quarantined = _overwrite_day_partitions(
        with_status.filter("status != 'accepted'"), f"{out_dir}/router_quarantine", days
    )
    stored = accepted.withColumn("status", F.lit("accepted")).unionByName(quarantined)
    return stored.groupBy("routed_day", "status").agg(F.count("*").alias("n_rows"))


def _compute_daily_totals(results: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*results.columns, F.isnull("distance_m")).cast(
        "decimal(28,0)"
    )
    by_day = results.groupBy(utc_day("routed_at").alias("routed_day"))
    return by_day.agg(F.count("*").alias("n_rows"), F.sum(row_hash).alias("digest"))


def open_answer_log(spark: SparkSession, folder: str, **options: int) -> TableLog:
    """Open the table log that holds the current router results and tracks the merged days."""
    return TableLog(spark, folder, CURRENT_ANSWERS, MERGED_DAYS, **options)


def upsert_answers(log: TableLog, results: DataFrame) -> None:
    """Upsert the latest result per pair in one commit. Merges are idempotent and order-independent."""
    results = results.dropna(subset=CURRENT_ANSWERS.key)
    window_spec = (
        f"PARTITION BY dbuid, mh_id ORDER BY {', '.join(CURRENT_ANSWERS.prefer)}"
    )
    repartitioned = repartition_for_sort(results, CURRENT_ANSWERS.key)
    latest = repartitioned.withColumn(
        "place", F.expr(f"row_number() OVER ({window_spec})")
    ).filter("place = 1")
    version = log.next_version()
    run_concurrently(
        results.sparkSession,
        lambda: log.write(CURRENT_ANSWERS, version, latest),
        lambda: log.write(MERGED_DAYS, version, _compute_daily_totals(results)),
    )
    log.commit(version)


def upsert_router_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    merge_from: date = date(2024, 3, 14),
) -> DataFrame:
    """Incrementally update the table of the latest result per block-facility pair.

    Only UTC days with unmerged results, including late arrivals, are merged. Days before ``merge_from``
    share one commit; the rest get one commit each. The cost of a commit scales with the rows for its
    days, not the table size. Nothing is written if there are no new results.
    """
    results = Inputs(spark, data_dir)["router_results"].dropna(
        subset=CURRENT_ANSWERS.key
    )
    log = open_answer_log(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_answers"
    )
    unmerged_days = [
        row.routed_day
        for row in _compute_daily_totals(results)
        .subtract(log.read(MERGED_DAYS))
        .collect()
    ]
    incremental_days = sorted(
        day for day in unmerged_days if day is not None and day >= merge_from
    )
    if backfill_days := set(unmerged_days) - set(incremental_days):
        is_backfill = utc_day("routed_at").isin(backfill_days - {None}) | (
            F.isnull("routed_at") & F.lit(None in backfill_days)
        )
        upsert_answers(log, results.filter(is_backfill))
    for day in incremental_days:
        upsert_answers(log, _filter_date_range(results, day, day))
    return log.read(CURRENT_ANSWERS)


def routing_gaps(spark: SparkSession, data_dir: str, needed: int = 10) -> DataFrame:
    """Return blocks with fewer than ``needed`` routed facilities, and the reason each needs rerouting."""
    inputs = Inputs(spark, data_dir)
    results = inputs["router_results"].filter("dbuid IS NOT NULL")
    routed_counts = results.groupBy("dbuid").agg(
        F.expr("count(DISTINCT IF(distance_m IS NULL, NULL, mh_id)) AS n")
    )
    gaps = (
        inputs["census_blocks"]
        .select("dbuid")
        .join(routed_counts, "dbuid", "left")
        .filter(f"zeroifnull(n) < {int(needed)}")
    )
    return gaps.join(inputs["block_pop"], "dbuid", "left").selectExpr(
        "dbuid",
        "CASE WHEN n IS NULL THEN 'never_routed' WHEN n = 0 THEN 'no_route' ELSE 'too_few' END AS status",
        "int(zeroifnull(n)) AS n_routed",
        "pop",
    )


def _build_trips(inputs: Inputs) -> DataFrame:
    """Return each routed pair with the offset ``dx``, ``dy`` from the block centroid to the facility location."""
    pairs = min_distance_per_pair(inputs["router_results"]).join(
        inputs.centroids, "dbuid"
    )
    with_coordinates = pairs.join(inputs.pins.toDF("mh_id", "pin_x", "pin_y"), "mh_id")
    return with_coordinates.selectExpr(
        "dbuid", "mh_id", "distance_m", "pin_x - x AS dx", "pin_y - y AS dy"
    )


def route_detour_audit(
    spark: SparkSession,
    data_dir: str,
    tolerance_m: float = 100.0,
    max_detour_ratio: float = 3.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return pairs with implausible walking distances.

    A pair is flagged if its walk falls short of the straight-line distance, or exceeds
    ``max_detour_ratio`` times that distance, by more than ``tolerance_m``.
    """
    trips = _build_trips(Inputs(spark, data_dir, settings))
    finding_expr = f"""
        CASE WHEN distance_m < straight_m - {double(tolerance_m)} THEN 'too_short'
             WHEN distance_m > {double(max_detour_ratio)} * straight_m + {double(tolerance_m)} THEN 'detour' END"""
    distances = trips.selectExpr(
        "dbuid", "mh_id", "distance_m", f"{length('dx', 'dy')} AS straight_m"
    )
    return distances.withColumn("finding", F.expr(finding_expr)).filter(
        "finding IS NOT NULL"
    )


def predict_walk_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a walking distance model on coordinates alone and return predictions for the held-out blocks."""
    trips = checkpoint(
        _build_trips(Inputs(spark, data_dir, settings)).filter("distance_m > 0")
    )
    circuity = fit_circuity(trips.filter(f"NOT {_HOLDOUT_PREDICATE}"))
    return predict_distance(trips.filter(_HOLDOUT_PREDICATE), circuity).drop("dx", "dy")


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of all routed distances per area, within 0.1% rank error."""
    inputs = Inputs(spark, data_dir, settings)
    links = inputs["area_links"].join(inputs.city_hoods, "hood_id", "semi")
    walks = (
        inputs["router_results"]
        .selectExpr(DAUID_EXPR, "distance_m")
        .dropna()
        .join(links, "dauid")
    )
    agg_exprs = F.count("*").alias("n_rows"), F.percentile_approx(
        "distance_m", [0.5, 0.9, 0.99], 1000
    ).alias("q")
    area_stats = (
        walks.groupBy("hood_id")
        .agg(*agg_exprs)
        .union(walks.select(F.lit(CITY_ID), *agg_exprs).filter("n_rows > 0"))
    )
    return area_stats.selectExpr(
        "hood_id", "n_rows", "q[0] AS p50_m", "q[1] AS p90_m", "q[2] AS p99_m"
    )


def approx_routed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routed pairs per UTC day, and cumulative distinct pairs and blocks.

    Uses HyperLogLog sketches with about 1% error. Only one sketch per day and task is shuffled,
    and the cumulative union runs over one row per day.
    """
    routed = Inputs(spark, data_dir)["router_results"].dropna(
        subset=["dbuid", "mh_id", "distance_m"]
    )
    daily_sketches = routed.groupBy(utc_day("routed_at").alias("routed_day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("dbuid", "mh_id"), 14).alias("pairs"),
        F.hll_sketch_agg(F.xxhash64("dbuid"), 14).alias("blocks"),
    )
    running_window = Window.orderBy("routed_day")
    return daily_sketches.select(
        "routed_day",
        "n_rows",
        F.hll_sketch_estimate("pairs").alias("pairs_that_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(c).over(running_window)).alias(
                f"{c}_to_date"
            )
            for c in ("pairs", "blocks")
        ),
    )


ANSWERS_WITH_ORIGIN_SQL = """
SELECT dbuid, mh_id, distance_m, time_s, routed_at AT TIME ZONE 'UTC' AS routed_at
FROM router_results WHERE dbuid IS NOT NULL
"""

LOAD_ROUTER_RESULTS_SQL = """
SELECT (routed_at AT TIME ZONE 'UTC')::DATE AS routed_day,
       CASE WHEN dbuid IS NULL THEN 'no_origin' WHEN mh_id IS NULL THEN 'no_destination'
            WHEN coalesce(distance_m, time_s) IS NULL THEN 'no_route' ELSE 'accepted' END AS status,
       count(*) AS n_rows
FROM router_results GROUP BY ALL
"""

UPSERT_ROUTER_RESULTS_SQL = f"""
SELECT DISTINCT ON (dbuid, mh_id) * FROM ({ANSWERS_WITH_ORIGIN_SQL}) WHERE mh_id IS NOT NULL
ORDER BY routed_at DESC, distance_m NULLS LAST, time_s NULLS LAST
"""

ROUTING_GAPS_SQL = f"""{SHARED_VIEWS_SQL},
blocks AS (SELECT dbuid, count(mh_id)::INT AS n_routed FROM census_blocks LEFT JOIN pairs USING (dbuid) GROUP BY ALL)
SELECT dbuid,
       CASE WHEN n_routed > 0 THEN 'too_few'
            WHEN dbuid IN (SELECT dbuid FROM router_results) THEN 'no_route' ELSE 'never_routed' END AS status,
       n_routed, pop
FROM blocks LEFT JOIN block_pop USING (dbuid) WHERE n_routed < 10
"""
