"""Literals for Spark SQL expression strings."""


def double(value: float) -> str:
    """Return a full-precision double literal. Without the suffix Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def point(x: str, y: str) -> str:
    """Build a ``struct<x, y>``, the type of both points and ring vertices."""
    return f"named_struct('x', {x}, 'y', {y})"
