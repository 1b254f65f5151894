"""Versioned table storage in which every committed version survives a job failure."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from hoodreach.sources import files


class VersionedFolder:
    """A table that writes each version to a new folder and commits it by creating an empty marker file.

    Committed versions are never renamed, replaced or deleted, so the latest one stays readable if a job
    fails at any point, even on storage that implements rename as a copy. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.last = max(files.list_names(spark, f"{folder}/_commits"), default=None)

    def read(self) -> DataFrame:
        """Read the version named by ``last``. Note that ``last`` is None until the first commit."""
        return self._spark.read.parquet(f"{self._folder}/{self.last}")

    def commit(self, df: DataFrame) -> None:
        version = int(self.last.partition("-")[0]) + 1 if self.last else 1
        version_name = f"{version:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{version_name}")
        files.touch(self._spark, f"{self._folder}/_commits/{version_name}")
        self.last = version_name
