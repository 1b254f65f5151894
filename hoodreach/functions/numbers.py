"""Rounding and formatting of published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 3


def round_half_even(value: Column | str, decimals: int = DECIMALS) -> Column:
    """Round half to even (banker's rounding).

    The low-order bits of a floating-point sum depend on task completion order. They are rounded off
    first, so that exact ties round deterministically.
    """
    return F.bround(F.round(value, decimals + 8), decimals)


def format_decimal(value: Column, decimals: int = DECIMALS) -> Column:
    """Format a number without exponent, grouping or trailing zeros, regardless of locale: 12, 0.05, 0."""
    return F.regexp_replace(
        value.cast(f"decimal(38,{decimals})").cast("string"),
        r"(\.\d*[1-9])0*$|\.0*$",
        "$1",
    )


def format_shortest_decimal(value: str) -> str:
    """Return SQL that formats a double as its shortest round-trip decimal, without exponent: 12, 0.5, 0.00001."""
    parts = f"split(string(abs({value})), '[.E]')"
    # A double has at most 324 decimal places, so padding both sides with that many zeros covers any exponent.
    padded = "concat(repeat('0', 324), _p[0], get(_p, 1), repeat('0', 324))"
    point_pos = "324 + length(_p[0])"
    with_point = (
        f"overlay({padded}, '.', {point_pos} + zeroifnull(int(get(_p, 2))) + 1, 0)"
    )
    trimmed = f"btrim(regexp_replace(btrim({with_point}, '0'), '^[.]', '0.'), '.')"
    return f"IF({value} IS NULL, NULL, concat(IF({value} < 0, '-', ''), transform(array({parts}), _p -> {trimmed})[0]))"
