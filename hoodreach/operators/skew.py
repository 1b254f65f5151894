"""Join and repartitioning helpers that balance work across tasks despite data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of narrow rows to sort per task: tens of megabytes.
SORTED_ROWS_PER_TASK = 500_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    after the join relies on its partitioning. A lookup just aggregated on the keys fails the first
    condition, and a downstream aggregation on them fails the second. Joining on a hash of the keys
    as well meets both, and costs nothing when the lookup turns out small enough to broadcast.
    """
    types = {field.name: field.dataType for field in rows.schema}
    key_hash = F.hash(*[F.col(key).cast(types[key]) for key in keys])
    joined = rows.withColumn("_spread", key_hash).join(
        lookup.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.drop("_spread")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but without forcing a group into a single task.

    The keys must not be null. ``rows`` is read twice.
    """
    return skew_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for a window over the keys, with enough partitions to keep each sort small. Triggers a count.

    Otherwise Spark sorts each whole input split to apply the group limit, which gains nothing when a key
    has few rows, and then sorts again with a partition count that does not scale with the row count.
    """
    n_rows = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if n_rows <= SORTED_ROWS_PER_TASK:
        return rows
    return rows.repartition(
        cores * math.ceil(n_rows / (cores * SORTED_ROWS_PER_TASK)), *keys
    )


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that explodes each row into hundreds.

    AQE sizes a stage by its input, and would otherwise run that work in very few tasks.
    """
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(*keys)
    )
