"""Intermediate results, stored in the shared checkpoint folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoodreach.sources import files
from hoodreach.sources.stores import empty_dataframe

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Parquet first checks the page size after 100 rows, which is too late for multi-megabyte rows.
_SCRATCH_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_lock = threading.Lock()
_session_folders: WeakKeyDictionary = WeakKeyDictionary()
_table_folders: WeakKeyDictionary = WeakKeyDictionary()
_active_scopes: WeakKeyDictionary = WeakKeyDictionary()
_previous_cleanup_settings: WeakKeyDictionary = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="hoodreach-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new path under the checkpoint folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in this context as soon as the write completes.

    Otherwise they accumulate on executor disks until garbage collection triggers their cleanup.
    """
    with _lock:
        if not _active_scopes.get(spark):
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _active_scopes[spark] = _active_scopes.get(spark, 0) + 1
    try:
        yield
    finally:
        with _lock:
            _active_scopes[spark] -= 1
            if not _active_scopes[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings[spark])


def _scratch_folder(spark: SparkSession) -> files.ManagedFolder:
    with _lock:
        if spark.sparkContext not in _session_folders:
            folder = files.ManagedFolder(
                spark, get_checkpoint_folder(spark), "scratch-"
            )
            folder.remove_on_exit()
            _session_folders[spark.sparkContext] = folder.path
    return files.ManagedFolder(spark, _session_folders[spark.sparkContext])


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder. Its contents are deleted when the application exits."""
    return _scratch_folder(spark).path


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet, so that downstream plans get accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every join multiplies. The inflated estimate prevents
    small tables from being broadcast, and in a loop it grows until query planning itself stalls.
    """
    spark = rows.sparkSession
    folder = _scratch_folder(spark)
    with dropping_shuffle_files(spark):
        rows.write.options(**_SCRATCH_OPTIONS).parquet(folder.path)
    table = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def delete_scratch_tables(*tables: DataFrame) -> None:
    """Delete tables returned by ``scratch_table``, ignoring other DataFrames. Deleted tables must not be read again."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def write_with_metrics(write_fn: Callable, rows: DataFrame, *aggregates: str) -> tuple:
    """Return the result of ``write_fn(rows)`` followed by the SQL ``aggregates``, observed without an extra job.

    Retried tasks may be counted twice, so only use duplicate-insensitive aggregates (any, collect_set, max).
    """
    observation = Observation()
    metrics = {
        f"metric_{i}": F.expr(aggregate) for i, aggregate in enumerate(aggregates)
    }
    result = write_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, *map(observation.get.get, metrics)


class ZonedTable:
    """A scratch table partitioned by ``partition_col``, so that reads list and open only the requested zones.

    The column must have low cardinality, as the driver tracks its values. Exiting a ``with`` block deletes the table.
    """

    def __init__(self, spark: SparkSession, schema: str, partition_col: str) -> None:
        self._spark = spark
        self._schema = schema
        self._zone = partition_col
        self._folder = _scratch_folder(spark)
        self._filled = set()

    def __enter__(self) -> "ZonedTable":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def append(self, rows: DataFrame) -> None:
        def write(df: DataFrame) -> None:
            df.write.options(**_SCRATCH_OPTIONS).mode("append").partitionBy(
                self._zone
            ).parquet(self._folder.path)

        _, zones = write_with_metrics(
            write, rows.hint("rebalance", self._zone), f"collect_set({self._zone})"
        )
        self._filled.update(zones)

    def read(self, zones: Iterable[int]) -> DataFrame:
        paths = [
            f"{self._folder.path}/{self._zone}={zone}"
            for zone in sorted(self._filled.intersection(zones))
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
