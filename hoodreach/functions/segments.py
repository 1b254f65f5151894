"""SQL expressions for planar points and line segments (edges).

An edge is passed as the prefix of its ``x1, y1, x2, y2``: ``"e."`` for a struct, ``""`` for top-level columns.
"""

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
EDGE_LENGTH = "sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
HAS_LENGTH = "x1 != x2 OR y1 != y2"

# A mistyped longitude or latitude can project to infinity; valid coordinates are under a million kilometres.
HAS_VALID_COORDS = "abs(x) < 1e9D AND abs(y) < 1e9D"


def length(dx: str, dy: str) -> str:
    """Return the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def side(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the edge's line, negative if right, 0 if on it."""
    return f"(({edge}x2 - {edge}x1) * ({y} - {edge}y1) - ({edge}y2 - {edge}y1) * ({x} - {edge}x1))"


def projection_fraction(edge: str, x: str, y: str) -> str:
    """Return the position of the point's projection onto the edge's line: 0 at its start, 1 at its end."""
    dx = f"({edge}x2 - {edge}x1)"
    dy = f"({edge}y2 - {edge}y1)"
    return f"((({x} - {edge}x1) * {dx} + ({y} - {edge}y1) * {dy}) / ({dx} * {dx} + {dy} * {dy}))"


def distance_to_edge(edge: str, x: str, y: str) -> str:
    """Return the shortest distance from the point to an edge of positive length."""
    return f"""
        CASE WHEN {projection_fraction(edge, x, y)} <= 0D THEN {length(f"{x} - {edge}x1", f"{y} - {edge}y1")}
             WHEN {projection_fraction(edge, x, y)} >= 1D THEN {length(f"{x} - {edge}x2", f"{y} - {edge}y2")}
             ELSE abs({side(edge, x, y)}) / {length(f"{edge}x2 - {edge}x1", f"{edge}y2 - {edge}y1")} END"""


def ray_crossing(edge: str, x: str, y: str) -> str:
    """Return 1 if the edge crosses the eastward ray from the point upwards, -1 if downwards, else 0.

    A vertex on the ray is treated as below it, so its two adjacent edges are not double-counted.
    """
    return f"""
        CASE WHEN ({edge}y1 > {y}) = ({edge}y2 > {y}) THEN 0
             WHEN {edge}y2 > {y} THEN int({side(edge, x, y)} > 0D)
             ELSE -int({side(edge, x, y)} < 0D) END"""


def edges_cross(edge_a: str, edge_b: str) -> str:
    """Check whether two edges intersect at a single point interior to both."""

    def straddles(edge: str, other: str) -> str:
        start_side = side(edge, f"{other}x1", f"{other}y1")
        end_side = side(edge, f"{other}x2", f"{other}y2")
        return f"signum({start_side}) * signum({end_side}) < 0D"

    return f"({straddles(edge_a, edge_b)} AND {straddles(edge_b, edge_a)})"
