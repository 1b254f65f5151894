"""Write web pages to WARC files with deduplicated payloads, and read them back.

Tasks open the files directly, so the folder must be on a file system that PyArrow supports: HDFS,
S3, GCS, Azure or a shared mount.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoodreach.llm.warc_records import SUFFIX, read_archives, write_archives
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.skew import skew_join
from hoodreach.sources import files
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

MAX_ARCHIVE_BYTES = 256 * 2**20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"

_RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, record_id string, record_type string, page_id bigint, "
    "url string, captured_at timestamp, payload_digest string, payload_bytes bigint, refers_to_record string"
)


def _prepare_captures(
    pages: DataFrame, time_column: str | None, crawl_time: datetime
) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    capture_time = (
        F.unix_seconds(F.col(time_column).cast("timestamp"))
        if time_column
        else F.lit(None).cast("bigint")
    )
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce(
            F.nullif(F.col("url").cast("string"), F.lit("")), F.lit(UNKNOWN_URL)
        ).alias("url"),
        F.coalesce(capture_time, F.lit(int(crawl_time.timestamp()))).alias("seconds"),
        F.sha1(payload).alias("digest"),
        F.length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )


def _deduplicate_by_digest(captures: DataFrame) -> DataFrame:
    return top_per_group(
        captures, ["digest"], [F.asc_nulls_last("page_id"), "seconds", "url"]
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    time_column: str | None = None,
    crawl_time: datetime = UNKNOWN_TIME,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id (nulls
    last) becomes a response record. The others, including exact duplicates of it, become revisit records.
    A null ``html`` is written as an empty payload, and a null or empty URL as ``UNKNOWN_URL``. Whitespace
    and non-ASCII characters in a URL are percent-encoded. Timestamps come from ``time_column``,
    falling back to ``crawl_time``. An empty table produces a folder with no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    captures = _prepare_captures(pages, time_column, crawl_time)
    is_dedup_eligible = (
        F.col("payload_bytes") >= min_revisit_bytes
        if min_revisit_bytes > 0
        else F.lit(True)
    )
    headers = scratch_table(captures.where(is_dedup_eligible).drop("payload"))
    originals = _deduplicate_by_digest(headers)
    revisit_targets = originals.select(
        "digest", F.struct("url", "seconds").alias("original")
    )
    records = (
        _deduplicate_by_digest(captures.where(is_dedup_eligible))
        .withColumn("is_original", F.lit(True))
        .unionByName(captures.where(~is_dedup_eligible), allowMissingColumns=True)
        .unionByName(
            skew_join(headers.exceptAll(originals), revisit_targets, ["digest"]),
            allowMissingColumns=True,
        )
        .sortWithinPartitions("url", "seconds", "page_id", "digest")
    )
    files.touch(spark, f"{folder}/_STARTED")
    write_partition = partial(
        write_archives,
        folder=files.qualify_path(spark, folder),
        archive_bytes=archive_bytes,
    )
    written_archives = scratch_table(
        records.mapInArrow(write_partition, "archive string")
    )
    files.touch(spark, f"{folder}/_SUCCESS")
    delete_scratch_tables(headers, written_archives)


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record from the folder's ``.warc.gz`` files, one file per task.

    Every stored payload is verified against its digest, and a corrupt archive fails the job. So does
    incomplete output from ``write_warc``. ``payload_bytes`` and ``payload`` are null for revisit records.
    """
    if files.exists(spark, f"{folder}/_STARTED") and not files.exists(
        spark, f"{folder}/_SUCCESS"
    ):
        raise FileNotFoundError(f"the archives in {folder} are incomplete")
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payloads)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
        .select("path")
    )
    read_partition = partial(read_archives, schema=to_arrow_schema(schema))
    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, taking the response's ``payload_bytes`` and its page id as ``refers_to``.

    Both are null if the response is missing from ``records``. The input is scanned more than once.
    """
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = skew_join(
        revisits,
        targets.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
