"""UTC date and hour expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(timestamp_col: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_micros}))"


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int({_floor_micros(timestamp_col, _DAY_MICROS)} div {_DAY_MICROS}))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_micros(timestamp_col, _HOUR_MICROS)})")


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a literal that supports Parquet predicate pushdown."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )
