"""Reshaping indicator tables into their published formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from hoodreach.functions.numbers import DECIMALS, round_half_even
from hoodreach.operators.ordering import number_rows

# Neighbourhoods per page of the wide report, chosen to fit any spreadsheet's column limit.
HOODS_PER_PAGE = 1000


def cross_join_values(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Cross join ``df`` with a small list of literal values, added as ``output_col``."""
    return df.withColumn(output_col, F.explode(F.lit(list(values))))


def unpivot_columns(
    df: DataFrame, columns: Mapping[int, str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into one row each, with the column's mapping key in ``label_col``."""
    pairs = ", ".join(f"{int(key)}, `{column}`" for key, column in columns.items())
    return df.selectExpr(
        "*", f"stack({len(columns)}, {pairs}) AS ({label_col}, {value_col})"
    ).drop(*columns.values())


def join_all(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join all the other indicator tables to the first one on ``key``."""
    return reduce(lambda left, right: left.join(right, key, "left"), dfs)


def round_float_columns(df: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """Round every fractional column using half-even rounding."""
    fractional_cols = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {name: round_half_even(f"`{name}`", decimals) for name in fractional_cols}
    )


def with_prefix(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Add ``prefix`` to every column name except ``key``."""
    return df.toDF(*(name if name == key else prefix + name for name in df.columns))


def to_long(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot all non-key columns into ``variable`` and ``value`` rows, keeping nulls."""
    value_cols = [name for name in df.columns if name not in keys]
    cast_df = df.withColumns(
        {name: F.col(f"`{name}`").cast("double") for name in value_cols}
    )
    return cast_df.unpivot(
        list(keys), [f"`{name}`" for name in value_cols], "variable", "value"
    )


def to_wide(
    report: DataFrame, first_hood: str, page_size: int = HOODS_PER_PAGE
) -> DataFrame:
    """Return one row per ``variable`` and ``page``, with parallel ``hood_ids`` and ``values`` arrays.

    Neighbourhoods are sorted by id with ``first_hood`` first, and pages are 1-based. Pagination bounds
    the row width, so any number of neighbourhoods is supported. ``report`` is scanned twice.
    """
    if page_size < 1:
        raise ValueError(f"a page needs at least one neighbourhood, got {page_size}")
    hoods = number_rows(
        report.select("hood_id").distinct(),
        [F.col("hood_id") != first_hood, "hood_id"],
        "_no",
    )
    page = F.expr(f"(_no - 1) div {int(page_size)} + 1 AS page")
    # Use a map so that a duplicate cell fails the job instead of misaligning the values after it.
    cells = F.expr(
        "map_from_entries(sort_array(collect_list(struct(_no, (hood_id, value) AS cell))).cell) AS cells"
    )
    pages = report.join(hoods, "hood_id").groupBy("variable", page).agg(cells)
    return pages.selectExpr(
        "variable", "page", "map_keys(cells) AS hood_ids", "map_values(cells) AS values"
    )


def mask_values(
    report: DataFrame, pattern: str, hood_ids: Sequence[str | int]
) -> DataFrame:
    """Set ``value`` to null for variables that match ``pattern`` in the listed neighbourhoods.

    No rows are dropped: ``masked`` flags the affected ones and ``raw_value`` holds the original value.
    """
    is_masked = F.col("variable").rlike(pattern) & F.col("hood_id").isin(
        [str(hood_id) for hood_id in hood_ids]
    )
    flagged = report.withColumnRenamed("value", "raw_value").withColumn(
        "masked", is_masked
    )
    return flagged.withColumn("value", F.expr("IF(masked, NULL, raw_value)"))


def exclude_variables(report: DataFrame, pattern: str) -> DataFrame:
    """Drop the rows whose variable contains a match for the regex ``pattern``."""
    return report.filter(~F.col("variable").rlike(pattern))
