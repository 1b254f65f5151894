"""Ranking, numbering and sampling rows without sorting any group in a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.functions.literals import double
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import checkpoint


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, optionally with their 1-based rank in the column named by ``place``.

    Spark limits each group to ``k`` rows before the shuffle, so a skewed group stays small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn(place or "_rank", rank).filter(
        f"{place or '_rank'} <= {int(k)}"
    )
    return ranked if place else ranked.drop("_rank")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Prepend ``output_col`` with consecutive 1-based row numbers in the given order.

    With ``within``, each group is numbered separately; ``group_size`` names a column for its row
    count. Rows are range-partitioned and numbered locally, then offset by the row count of the
    preceding partitions. The only window runs over one row per group and partition.
    """
    sort_cols = [*within, *order_by]
    partitioned = checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_group": F.struct(*within) if within else F.lit(0),
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            "_group",
            "_range",
            (
                F.sum("_rows").over(group_window.orderBy("_range")) - F.col("_last")
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
    )
    size_cols = [F.col("_size").alias(group_size)] if group_size else []
    numbered = skew_join(partitioned, offsets, ["_group", "_range"])
    return numbered.select(
        F.expr("_serial + _shift").alias(output_col), *df.columns, *size_cols
    )


def compute_range_bounds(df: DataFrame, key: str) -> list[float]:
    """Return bounds that split the numeric column ``key`` into similarly sized ranges, one per shuffle partition."""
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / n_ranges for i in range(n_ranges)]
    return sorted(set(df.approxQuantile(key, probabilities, 0.25 / n_ranges)[1:]))


def _with_range_bucket(df: DataFrame, key: str, bounds: Sequence[float]) -> DataFrame:
    """Add ``_range``, the number of sorted bounds below the key, using a binary search in generated code."""
    bounds_array = F.expr(
        f"cast(array({', '.join(map(double, bounds))}) AS array<double>)"
    )
    df = df.withColumn("_range", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = F.col(key) > F.get(bounds_array, F.col("_range") + step - 1)
        df = df.withColumn(
            "_range", F.col("_range") + F.when(exceeds_bound, step).otherwise(0)
        )
    return df


def number_in_ranges(
    df: DataFrame, order_by: Sequence[str], output_col: str, bounds: Sequence[float]
) -> DataFrame:
    """Number rows like ``number_rows``, but lazily, given ``compute_range_bounds`` for the first sort column.

    ``df`` is scanned twice with no checkpoint, so it must be deterministic. One scan counts each range to build an
    offset row holding the total of the preceding ranges. The result does not depend on the bounds, but rows with
    the same value in the first sort column go to one task, so that column should be an id.
    """
    bucketed = _with_range_bucket(df, order_by[0], bounds)
    preceding = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_range")
        .count()
        .select("_range", F.sum("count").over(preceding).alias("_rows"))
    )
    records = bucketed.selectExpr("*", "1L AS _rows", "true AS _is_own")
    window = (
        Window.partitionBy("_range")
        .orderBy("_is_own", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = records.unionByName(offsets, allowMissingColumns=True).withColumn(
        output_col, F.sum("_rows").over(window)
    )
    return numbered.filter("_is_own").select(output_col, *df.columns)


def slice_rows(
    df: DataFrame, order_by: Sequence[Column | str], first: int, last: int | None = None
) -> DataFrame:
    """Rows ``first`` to ``last`` in the given order, counted from 1, with their ``row_id``."""
    sliced = number_rows(df, order_by, "row_id").filter(F.col("row_id") >= first)
    return sliced if last is None else sliced.filter(F.col("row_id") <= last)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ceil(N * fraction) of each stratum's N rows and add their sampling ``weight``.

    Rows are ordered by a hash of the seed and key, so the sample is unaffected by input order or task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, got {fraction}")
    ratio = Fraction(fraction).limit_denominator(10**6) or Fraction(
        1, round(1 / fraction)
    )
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), key)
    sample_size = f"((_stratum * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"
    return (
        number_rows(df, [row_hash, key], "_draw", within=strata, group_size="_stratum")
        .filter(f"_draw <= {sample_size}")
        .select(*df.columns, F.expr(f"_stratum / {sample_size}").alias("weight"))
    )
