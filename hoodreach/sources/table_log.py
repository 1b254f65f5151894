"""Parquet tables updated through incremental, atomic commits.

Each commit writes only its changed rows, to a new directory per table, and then creates one marker
file. Readers load the committed directories and deduplicate by key (merge-on-read). A failure at any
point therefore leaves the last committed state readable, and write cost is proportional to the size
of the change. Periodic compaction writes a full snapshot to keep reads fast. Nothing is deleted here:
directories older than the latest snapshot are no longer read, and can be expired by the storage
retention policy.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoodreach.operators.skew import repartition_for_sort
from hoodreach.sources import files
from hoodreach.sources.stores import empty_dataframe, store

_CHANGES, _WHOLE = "changes", "whole"


@dataclass(frozen=True)
class LoggedTable:
    """Definition of a table managed by a ``TableLog``.

    Attributes:
        name: The table's directory name.
        schema: The table's schema, as DDL.
        key: Upsert key columns. If empty, the table is append-only.
        prefer: ORDER BY expressions that rank rows with the same key, taking precedence over recency.
        keep: A filter applied after deduplication. A row that fails it acts as a tombstone for its key.
        partition_by: Partition columns within each commit, to allow partition pruning.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    prefer: tuple[str, ...] = ()
    keep: str = "true"
    partition_by: tuple[str, ...] = ()


def _commit_name(version: int, whole: bool) -> str:
    return f"{version:010d}-{_WHOLE if whole else _CHANGES}"


class TableLog:
    """A commit log for tables that share a directory and are committed together.

    An instance sees the state at its creation plus its own commits. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *tables: LoggedTable,
        compact_every: int = 16,
    ) -> None:
        self.folder = folder
        self._spark = spark
        self._tables = tables
        self._compact_every = compact_every
        # The latest snapshot, if any, and the incremental commits after it.
        self._steps: list[str] = []
        for commit_name in files.list_names(spark, f"{folder}/_commits"):
            self._steps = (
                [commit_name]
                if commit_name.endswith(_WHOLE)
                else [*self._steps, commit_name]
            )

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new log."""
        return int(self._steps[-1].partition("-")[0]) + 1 if self._steps else 0

    def read(self, table: LoggedTable, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's committed rows, optionally restricted to the keys in ``matching``."""
        paths = [
            f"{self.folder}/{table.name}/{commit_name}" for commit_name in self._steps
        ]
        if not paths:
            return empty_dataframe(self._spark, table.schema)
        read_parquet = self._spark.read.schema(
            f"{table.schema}, _version bigint"
        ).parquet
        df = (
            reduce(DataFrame.unionByName, map(read_parquet, paths))
            if table.partition_by
            else read_parquet(*paths)
        )
        columns = df.drop("_version").columns
        if matching is not None:
            df = df.join(
                matching.select(*table.key).distinct(), list(table.key), "semi"
            )
        if table.key and len(paths) > 1:
            if matching is None:
                df = repartition_for_sort(df, table.key)
            window_spec = f"PARTITION BY {', '.join(table.key)} ORDER BY {', '.join([*table.prefer, '_version DESC'])}"
            df = df.withColumn("_rank", F.expr(f"rank() OVER ({window_spec})")).filter(
                "_rank = 1"
            )
        return df.filter(table.keep).select(*columns)

    def write(
        self, table: LoggedTable, version: int, df: DataFrame, whole: bool = False
    ) -> DataFrame:
        """Write a table's changed rows for an uncommitted version, or a full snapshot if ``whole`` is set."""
        commit_name = _commit_name(version, whole)
        if commit_name <= max(self._steps, default=""):
            raise ValueError(f"version {version} of {self.folder} is already committed")
        df = df.select(
            *StructType.fromDDL(table.schema).names,
            F.lit(version).cast("bigint").alias("_version"),
        )
        return store(
            df, f"{self.folder}/{table.name}/{commit_name}", table.partition_by
        ).drop("_version")

    def added_to(self, table: LoggedTable, increments: DataFrame) -> DataFrame:
        """Return updated totals for the keys in ``increments``, adding its non-key columns to the stored values."""
        stored_df = self.read(table, matching=increments).select(*increments.columns)
        sum_exprs = (
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in table.key
        )
        return increments.unionByName(stored_df).groupBy(*table.key).agg(*sum_exprs)

    def commit(self, version: int, whole: bool = False) -> None:
        """Make a version visible to readers. Call this only after writing every table for that version."""
        commit_name = _commit_name(version, whole)
        files.touch(self._spark, f"{self.folder}/_commits/{commit_name}")
        self._steps = [commit_name] if whole else [*self._steps, commit_name]
        if len(self._steps) > self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Write a full snapshot, so that each table can be read from a single plain Parquet directory."""
        if len(self._steps) > 1:
            version = self.next_version() - 1
            for table in self._tables:
                self.write(table, version, self.read(table), whole=True)
            self.commit(version, whole=True)
