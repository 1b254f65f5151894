"""Edit-distance similarity join that finds every match without comparing all pairs.

When a string is split into segments, e edits can change at most e of them; the rest appear intact in the
edited string, shifted by a few positions. Both sides therefore hash every way of omitting e segments,
and only strings with equal hashes are compared (based on Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.operators.skew import repartition_for_fan_out

# Omitting two of eight segments keeps three quarters of a string, so a shared suffix or street
# type alone does not produce a candidate pair.
_NUM_SEGMENTS = 8


def _explode_options_expr(options: Iterable[Iterable[int]], alias: str) -> str:
    arrays = ", ".join(f"array({', '.join(map(str, option))})" for option in options)
    return f"explode(array({arrays})) AS {alias}"


def _with_signatures(
    df: DataFrame,
    text_column: str,
    max_edits: int,
    length_deltas: Iterable[Sequence[int]],
) -> DataFrame:
    """Add a ``_signature`` for each combination of omitted segments and changes to their lengths."""
    gaps = (
        (-1, *omitted, _NUM_SEGMENTS)
        for omitted in combinations(range(_NUM_SEGMENTS), max_edits)
    )
    shifts = (accumulate(deltas, initial=0) for deltas in length_deltas)
    unedited_length = f"(_length - _shifts[{max_edits}])"
    substrings = []
    for run in range(max_edits + 1):
        start = f"((_gaps[{run}] + 1) * {unedited_length} div {_NUM_SEGMENTS})"
        end = f"(_gaps[{run + 1}] * {unedited_length} div {_NUM_SEGMENTS})"
        substrings.append(
            f"substring({text_column}, {start} + _shifts[{run}] + 1, {end} - {start})"
        )
    return (
        repartition_for_fan_out(df, *df.columns)
        .withColumn("_length", F.length(text_column))
        .selectExpr("*", _explode_options_expr(gaps, "_gaps"))
        .selectExpr("*", _explode_options_expr(shifts, "_shifts"))
        .selectExpr(
            *df.columns,
            f"xxhash64({unedited_length}, _gaps, {', '.join(substrings)}) AS _signature",
        )
    )


def edit_distance_expr(a: str, b: str, max_edits: int) -> str:
    """Return a SQL expression for the Levenshtein distance in code points; null if it exceeds ``max_edits``."""
    return f"nullif(levenshtein({a}, {b}, {int(max_edits)}), -1)"


def fuzzy_join(
    small_df: DataFrame,
    small_column: str,
    large_df: DataFrame,
    large_column: str,
    max_edits: int = 2,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct row pairs whose text columns are at most ``max_edits`` apart, with the distance as ``edits``.

    The inputs must share no column names except the equi-join keys in ``on``. ``small_df`` gets several times
    as many signatures per row as ``large_df``. Deduplicate the strings first: duplicates multiply the work.
    """
    if not 0 <= max_edits < _NUM_SEGMENTS:
        raise ValueError(
            f"max_edits must be from 0 to {_NUM_SEGMENTS - 1}, got {max_edits}"
        )
    candidate_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    length_deltas = [
        deltas for deltas in candidate_deltas if sum(map(abs, deltas)) <= max_edits
    ]
    # Force a sort-merge join: Spark's size estimates ignore the exploded signatures, so it could wrongly broadcast a side.
    return (
        _with_signatures(small_df, small_column, max_edits, length_deltas)
        .hint("merge")
        .join(
            _with_signatures(large_df, large_column, max_edits, [(0,) * max_edits]),
            [*on, "_signature"],
        )
        .drop("_signature")
        .withColumn(
            "edits", F.expr(edit_distance_expr(small_column, large_column, max_edits))
        )
        .filter("edits IS NOT NULL")
        .distinct()
    )
