"""Write job output tables and reuse them while their inputs are unchanged."""

import hashlib
import logging
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoodreach.sources import files

log = logging.getLogger(__name__)


def _claim_table_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as owned by this library. Raise ``FileExistsError`` if it exists without an ownership marker."""
    parent, name = posixpath.split(path.rstrip("/"))
    marker = posixpath.join(parent, f"_{name}.hoodreach")
    if not files.exists(spark, marker):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by hoodreach and will not be replaced"
            )
        files.touch(spark, marker)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to ``path``. Its contents replace ``path`` if the context exits without error."""
    parent, name = posixpath.split(path.rstrip("/"))
    _claim_table_path(spark, path)
    with files.staging_folder(spark, parent or ".") as staging:
        yield f"{staging}/table"
        if files.exists(spark, path):
            archive_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
            files.rename(
                spark, path, posixpath.join(parent, "_superseded", archive_name)
            )
        files.rename(spark, f"{staging}/table", path)


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's output table, replacing any previous version, and return the stored table.

    The table is written to a staging path and then swapped in, so a failed write leaves the previous version
    readable, and ``rows`` may be derived from it. The previous version is archived under ``_superseded``.
    A crash during the swap can leave ``path`` missing, so use ``VersionedFolder`` for data that cannot be recomputed.
    """
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*[f"`{column}`" for column in rows.columns])
    )


def store_partitions(
    rows: DataFrame, path: str, column: str, now_empty: Iterable[date] = ()
) -> None:
    """Overwrite the ``column`` partitions present in ``rows``, truncate those in ``now_empty`` and keep the rest."""
    _claim_table_path(rows.sparkSession, path)
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).parquet(path)
    for value in now_empty:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{column}={value}"
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    nulls = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).selectExpr(*nulls).limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def fingerprint(spark: SparkSession, paths: Sequence[str], *parameters: object) -> str:
    """Hash ``parameters`` and the metadata of the files under ``paths`` to detect changes. No file is opened."""
    listing = files.read_binary_files(spark, list(paths))
    file_hashes = listing.selectExpr("xxhash64(path, length, modificationTime) AS mark")
    file_hashes = file_hashes.union(
        files.list_input_files(listing).selectExpr("xxhash64(path)")
    )
    hash_summary = file_hashes.selectExpr("count(*)", "bit_xor(mark)").first()
    return hashlib.sha256(repr((*hash_summary, *parameters)).encode()).hexdigest()[:16]


def stage_folder(
    spark: SparkSession, path: str, inputs: str, write_fn: Callable[[str], None]
) -> None:
    """Rebuild the folder ``path`` with ``write_fn``, unless it has a success marker for the fingerprint ``inputs``.

    The marker is written last and inside the folder, so it is never present in a partially written
    folder or in one that has since been replaced.
    """
    marker = f"{path}/_finished-{inputs}"
    if files.exists(spark, marker):
        log.info("reusing %s", path)
        return
    log.info("computing %s", path)
    with replacing(spark, path) as staging_path:
        write_fn(staging_path)
    files.touch(spark, marker)


def stage(
    spark: SparkSession, path: str, inputs: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing it first unless it has a success marker for the fingerprint ``inputs``."""
    stage_folder(
        spark, path, inputs, lambda staging_path: compute().write.parquet(staging_path)
    )
    return spark.read.parquet(path)
