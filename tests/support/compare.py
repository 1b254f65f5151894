"""Helpers for comparing results as multisets of rows."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_rows(result) -> list[tuple]:
    """Convert a DataFrame or iterable of rows to nested tuples, with timestamps in UTC."""
    return [
        _normalize_value(row)
        for row in (
            result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
        )
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order: floats within ``tolerance`` (absolute) or 1e-9 (relative), other values exactly."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def non_float_key(row):
        return repr([value for i, value in enumerate(row) if i not in float_indices])

    def sort_key(row):
        return non_float_key(row), [
            math.inf if row[i] is None else row[i] for i in sorted(float_indices)
        ]

    def values_match(i, a, b):
        return (
            a == b
            or i in float_indices
            and None not in (a, b)
            and math.isclose(a, b, abs_tol=tolerance)
        )

    unmatched_keys = sorted(
        set(map(non_float_key, actual)) ^ set(map(non_float_key, expected))
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}; on one side only: {unmatched_keys[:5]}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            sorted(actual, key=sort_key), sorted(expected, key=sort_key)
        )
        if not all(
            values_match(i, a, b)
            for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, as (actual, expected): {mismatches[:4]}"


def final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
