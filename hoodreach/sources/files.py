"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark ignores files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 2

_listing_lock = threading.Lock()


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def iter_data_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each data file at or under ``path``. Files are listed lazily."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(_HIDDEN_PREFIXES):
            yield status.getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def read_binary_files(
    spark: SparkSession, paths: list[str], **options: str
) -> DataFrame:
    """Load ``paths`` recursively in ``binaryFile`` format, limiting listing and reading to a few tasks per core.

    By default Spark starts a task for each folder and then one for every 32 files, however small they are.
    """
    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **options
    )
    with _listing_lock:
        previous_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(n_tasks, int(previous_parallelism))
        )
        try:
            return reader.load(paths).coalesce(n_tasks)
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, previous_parallelism)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files that Spark lists but never reads."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    input_files = DataFrame(
        spark._jsparkSession.createDataset(file_uris, jvm.Encoders.STRING()).toDF(),
        spark,
    )
    return input_files.selectExpr("url_decode(replace(value, '+', '%2B')) AS path")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_into_place(spark: SparkSession, finished: str, target: str) -> None:
    """Rename a fully written file to ``target``, overwriting any existing file."""
    fs, source = _get_filesystem_and_path(spark, finished)
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(source, _get_filesystem_and_path(spark, target)[1], options)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if ``target`` already exists or the rename fails."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A randomly named temporary folder under ``parent``. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a new hidden staging folder under ``parent``, and remove only that folder on exit."""
    folder = ManagedFolder(spark, parent, "_staging-")
    try:
        yield folder.path
    finally:
        folder.remove()
