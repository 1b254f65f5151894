"""Streaming jobs that update their output incrementally as router results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.functions.times import utc_day, utc_hour
from hoodreach.operators.indicators import (
    nearest_per_block,
    rate_per_residents,
    filter_walks_by_time,
)
from hoodreach.plans.inputs import SHARED_VIEWS_SQL, Inputs
from hoodreach.plans.router_log import ANSWERS_WITH_ORIGIN_SQL, collect_routed_days
from hoodreach.settings import CITY_ID, DEFAULTS, Settings
from hoodreach.sources import files
from hoodreach.sources.scratch import checkpoint, resolve_output_folder, scratch_table
from hoodreach.sources.stores import read_or_empty
from hoodreach.sources.table_log import LoggedTable, TableLog
from hoodreach.sources.tables import declared_schema, stream_table
from hoodreach.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    drain_into,
)

NEAREST = LoggedTable(
    "blocks",
    """dbuid string, nearest_mh_id bigint, nearest_m bigint, n_used int, mean_m double,
    nearest array<struct<distance_m:bigint,mh_id:bigint>>""",
    key=("dbuid",),
)

# Blocks that share an id prefix are geographically close, and a router processes them together.
_DISTRICT_SQL = "pmod(hash(substring(dbuid, 1, 5)), 4096) AS district"

COVERED_BLOCKS = LoggedTable(
    "covered_blocks",
    "category string, dbuid string, hood_id string, pop bigint, district int",
    partition_by=("district",),
)
COVERAGE = LoggedTable(
    "coverage",
    "category string, hood_id string, covered_blocks bigint, covered_pop bigint, pct double",
    key=("category", "hood_id"),
)

HOUR_BLOCKS = LoggedTable("hour_blocks", "hour_epoch bigint, dbuid string")
HOURS = LoggedTable(
    "hours",
    "hour_start timestamp, n_rows bigint, n_blocks bigint, n_no_origin bigint, n_no_distance bigint",
    key=("hour_start",),
)


def stream_router_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate router results that have a block id and append them to a table partitioned by UTC day.

    Late data is always accepted. Duplicates share a timestamp, so each batch is anti-joined against
    only the day partitions it touches. The anti-join also makes batch replays idempotent.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/landed_answers"
    path = f"{folder}/answers"
    schema = f"{declared_schema('router_results')}, routed_day date"

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        new_df = batch_df.distinct()
        if files.exists(spark, path):
            stored_df = read_or_empty(spark, path, schema).filter(
                F.col("routed_day").isin(collect_routed_days(batch_df))
            )
            new_df = new_df.join(
                stored_df,
                [
                    new_df[column].eqNullSafe(stored_df[column])
                    for column in batch_df.columns
                ],
                "anti",
            )
        output_df = new_df.withColumn("routed_day", utc_day("routed_at"))
        output_df.write.mode("append").partitionBy("routed_day").parquet(path)

    process_available_batches(
        stream_table(spark, data_dir, "router_results", files_per_batch).filter(
            "dbuid IS NOT NULL"
        ),
        folder,
        append_new_rows,
    )
    return read_or_empty(spark, path, schema).drop("routed_day")


def stream_nearest_facilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each block's nearest facility and its mean distance to the nearest ``k``.

    Only the nearest ``k`` are kept in state. A block-facility pair's distance can only decrease, so an
    evicted pair can re-enter only through a new router result, which includes its distance.
    """
    log = TableLog(
        spark, f"{resolve_output_folder(spark, out_dir)}/nearest_facilities", NEAREST
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        candidates_df = batch_df.select("dbuid", "mh_id", "distance_m").dropna()
        stored_df = log.read(NEAREST, matching=candidates_df).selectExpr(
            "dbuid", "inline(nearest)"
        )
        pairs_df = (
            candidates_df.unionByName(
                stored_df.withColumn("known_m", F.col("distance_m")),
                allowMissingColumns=True,
            )
            .groupBy("dbuid", "mh_id")
            .agg(
                F.min("distance_m").alias("distance_m"),
                F.min("known_m").alias("known_m"),
            )
        )
        blocks_df = (
            nearest_per_block(pairs_df, k)
            .groupBy("dbuid")
            .agg(
                F.sort_array(F.collect_list(F.struct("distance_m", "mh_id"))).alias(
                    "nearest"
                ),
                F.avg("distance_m").alias("mean_m"),
                F.expr("every(distance_m <=> known_m) AS is_unchanged"),
            )
            .selectExpr(
                "*",
                "nearest[0].mh_id AS nearest_mh_id",
                "nearest[0].distance_m AS nearest_m",
            )
            .withColumn("n_used", F.size("nearest"))
        )
        log.write(NEAREST, version, blocks_df.filter("NOT is_unchanged"))

    drain_into(
        stream_table(spark, data_dir, "router_results", files_per_batch),
        log,
        merge_batch,
    )
    return log.read(NEAREST).drop("nearest")


def stream_hood_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each neighbourhood's percentage of residents within ``walk_minutes`` of each category.

    Coverage is monotonic: a covered block stays covered. Each batch reads only the district partitions
    it touches, and adds only newly covered blocks to the totals.
    """
    inputs = Inputs(spark, data_dir, settings)
    log = TableLog(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/coverage_by_hood",
        COVERED_BLOCKS,
        COVERAGE,
    )
    residents_df = scratch_table(inputs.residents.drop("areas"))
    linked_pop_df = scratch_table(
        residents_df.groupBy("hood_id").agg(F.sum("pop").alias("linked_pop"))
    )
    categories_df = scratch_table(inputs.reported.select("mh_id", "category"))

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        within_limit_df = filter_walks_by_time(batch_df, settings.walk_seconds)
        districts = [
            row.district
            for row in within_limit_df.selectExpr(_DISTRICT_SQL).distinct().collect()
        ]
        already_covered_df = log.read(COVERED_BLOCKS).filter(
            F.col("district").isin(districts)
        )
        batch_covered_df = (
            within_limit_df.join(categories_df, "mh_id")
            .selectExpr("category", "dbuid", _DISTRICT_SQL)
            .distinct()
        )
        newly_covered_df = batch_covered_df.join(
            already_covered_df, ["category", "dbuid"], "anti"
        ).join(residents_df, "dbuid")
        newly_covered_df = log.write(
            COVERED_BLOCKS, version, newly_covered_df.hint("rebalance", "district")
        )
        increments_df = newly_covered_df.selectExpr(
            *COVERAGE.key, "1L AS covered_blocks", "pop AS covered_pop"
        )
        totals_df = log.added_to(COVERAGE, increments_df).join(linked_pop_df, "hood_id")
        log.write(
            COVERAGE,
            version,
            totals_df.withColumn(
                "pct", rate_per_residents("covered_pop", "linked_pop", 100)
            ),
        )

    drain_into(
        stream_table(spark, data_dir, "router_results", files_per_batch),
        log,
        merge_batch,
    )
    return log.read(COVERAGE)


def stream_routing_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain counts of results, distinct blocks and failures per UTC hour, counting late data by event time."""
    log = TableLog(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/routing_progress",
        HOUR_BLOCKS,
        HOURS,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        counts_df = checkpoint(
            batch_df.groupBy(
                F.unix_seconds(utc_hour("routed_at")).alias("hour_epoch"), "dbuid"
            ).agg(
                F.count("*").alias("n_rows"),
                F.expr("count_if(distance_m IS NULL) AS n_no_distance"),
            )
        )
        # Hours are stored as epoch seconds so that Parquet min/max statistics can skip files for earlier hours.
        seen_blocks_df = log.read(HOUR_BLOCKS).filter(
            F.col("hour_epoch") >= F.lit(counts_df.agg(F.min("hour_epoch")).first()[0])
        )
        new_blocks_df = counts_df.filter("dbuid IS NOT NULL").join(
            seen_blocks_df, ["hour_epoch", "dbuid"], "anti"
        )
        hour_start_sql = "timestamp_seconds(hour_epoch) AS hour_start"
        increments_df = counts_df.selectExpr(
            hour_start_sql,
            "n_rows",
            "0L AS n_blocks",
            "IF(dbuid IS NULL, n_rows, 0) AS n_no_origin",
            "n_no_distance",
        ).union(
            log.write(HOUR_BLOCKS, version, new_blocks_df).selectExpr(
                hour_start_sql, "0L", "1L", "0L", "0L"
            )
        )
        log.write(HOURS, version, log.added_to(HOURS, increments_df))

    drain_into(
        stream_table(spark, data_dir, "router_results", files_per_batch),
        log,
        merge_batch,
    )
    return log.read(HOURS)


DISTINCT_ANSWERS_SQL = f"SELECT DISTINCT * FROM ({ANSWERS_WITH_ORIGIN_SQL})"

NEAREST_THREE_SQL = f"""{SHARED_VIEWS_SQL}
SELECT dbuid, first(mh_id ORDER BY distance_m, mh_id) AS nearest_mh_id, min(distance_m) AS nearest_m,
       count(*)::INT AS n_used, avg(distance_m) AS mean_m
FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY dbuid ORDER BY distance_m, mh_id) <= 3)
GROUP BY dbuid
"""

HOOD_COVERAGE_SQL = f"""{SHARED_VIEWS_SQL},
covered AS (SELECT DISTINCT category, dbuid FROM reaches JOIN reported USING (mh_id)),
blocks AS (SELECT *, sum(pop) OVER (PARTITION BY area) AS linked_pop FROM residents WHERE area != '{CITY_ID}')
SELECT category, area AS hood_id, count(*) AS covered_blocks, sum(pop)::BIGINT AS covered_pop,
       100 * covered_pop / nullif(linked_pop, 0) AS pct
FROM covered JOIN blocks USING (dbuid) GROUP BY category, area, linked_pop
"""

ROUTING_PROGRESS_SQL = """
SELECT date_trunc('hour', routed_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_rows,
       count(DISTINCT dbuid) AS n_blocks, count(*) - count(dbuid) AS n_no_origin,
       count(*) - count(distance_m) AS n_no_distance
FROM router_results GROUP BY ALL
"""
