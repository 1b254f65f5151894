"""Square grid index that turns spatial searches into equi-joins."""

import math

CELL_COLUMNS = ["_col", "_row"]


def cell_size(min_size_m: float) -> float:
    """Round the size up to a power of two. Dividing by it is exact, so cell boundaries have no rounding error."""
    return 2.0 ** math.ceil(math.log2(max(min_size_m, 1.0)))


def cell_index_exprs(x: str, y: str, size: str) -> list[str]:
    """Return select expressions for the column and row index of the cell containing a point."""
    return [f"floor({x} / {size}) AS _col", f"floor({y} / {size}) AS _row"]


def cell_index_range(low: str, high: str, size: str) -> str:
    """Return the indices of the grid columns or rows that an interval intersects."""
    return f"sequence(floor(({low}) / {size}), floor(({high}) / {size}))"


def z_order(col: str, row: str) -> str:
    """Return a cell's Z-order (Morton) code, which largely preserves spatial locality."""

    def spread_bits(index: str) -> str:
        # Parsing binary digits as base four moves them to every second bit.
        return f"bigint(conv(bin({index} & 16777215), 4, 10))"

    return f"{spread_bits(col)} + 2 * {spread_bits(row)}"
