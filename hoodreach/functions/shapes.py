"""SQL expressions for rings and shapes.

A ring is an array of vertices, open or closed. A polygon is an array of rings, shell first, and a
shape is an array of polygons. Coordinates are treated as planar. Arguments may be evaluated more than
once, so pass column or lambda variable names.
"""

from hoodreach.functions.literals import point

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def vertices(shape: str) -> str:
    """Flatten all stored vertices of a shape into one array."""
    return f"flatten(flatten({shape}))"


def _next_vertex(ring: str, index: str) -> str:
    return f"{ring}[({index} + 1) % size({ring})]"


def ring_edges(ring: str) -> str:
    """Return the ring's edges of positive length as ``struct<x1, y1, x2, y2>``, including the closing edge."""
    end_vertex = _next_vertex(ring, "_i")
    edge = f"named_struct('x1', _v.x, 'y1', _v.y, 'x2', {end_vertex}.x, 'y2', {end_vertex}.y)"
    return f"filter(transform({ring}, (_v, _i) -> {edge}), _e -> _e.x1 != _e.x2 OR _e.y1 != _e.y2)"


def shape_edges(shape: str) -> str:
    """Return the edges of all rings of a shape."""
    return f"flatten(transform(flatten({shape}), _ring -> {ring_edges('_ring')}))"


def signed_area(ring: str) -> str:
    """Compute the signed area with the shoelace formula, positive for a counter-clockwise ring.

    Coordinates are relative to the first vertex, since products of absolute coordinates would lose
    precision on small rings.
    """
    x = f"(_v.x - {ring}[0].x)"
    y = f"(_v.y - {ring}[0].y)"
    return f"""
        aggregate(
            {ring},
            named_struct('x', 0D, 'y', 0D, 'twice', 0D),
            (_s, _v) -> named_struct('x', {x}, 'y', {y}, 'twice', _s.twice + (_s.x * {y} - {x} * _s.y)),
            _s -> _s.twice / 2)"""


def _has_third_vertex(ring: str) -> str:
    """Check whether a ring without consecutive duplicates has at least three distinct vertices.

    Avoids ``array_distinct``, which takes quadratic time on point structs.
    """
    return f"exists({ring}, _v -> _v != {ring}[0] AND _v != {ring}[1])"


def normalize_shape(shape: str) -> str:
    """Close rings, remove consecutive duplicate vertices, and orient shells counter-clockwise and holes clockwise.

    Rings with fewer than three distinct vertices are dropped, as are polygons that lose their shell;
    the result may be empty. Each ring keeps its first vertex.
    """
    open_ring = f"filter(_ring, (_v, _i) -> _v != {_next_vertex('_ring', '_i')})"
    polygons = f"""
        filter(
            transform({shape}, _polygon -> transform(_polygon, _ring -> {open_ring})),
            _polygon -> {_has_third_vertex("get(_polygon, 0)")})"""
    closed_rings = f"""
        transform(
            filter(_polygon, (_ring, _r) -> _r = 0 OR {_has_third_vertex("_ring")}),
            _ring -> concat(_ring, slice(_ring, 1, 1)))"""
    oriented_ring = (
        f"IF(IF(_r = 0, 1, -1) * {signed_area('_ring')} < 0, reverse(_ring), _ring)"
    )
    return f"transform({polygons}, _polygon -> transform({closed_rings}, (_ring, _r) -> {oriented_ring}))"


def simple_ring_check(shape: str) -> str:
    """Build a linear-time validity check that accepts most shapes and never accepts an invalid one.

    A shape passes if it is a single ring that winds once around the centre of its bounding box without
    reversing direction. The result is the ring's edge count, negated if clockwise, or 0 if the check fails.
    """
    ring = f"{shape}[0][0]"
    x, y = (
        f"(array_min({ring}.{axis}) + array_max({ring}.{axis})) / 2" for axis in "xy"
    )
    turn_sign = (
        "signum((_s.at.x - _c.x) * (_v.y - _c.y) - (_v.x - _c.x) * (_s.at.y - _c.y))"
    )
    signed_edge_count = f"""
        aggregate(
            {ring},
            named_struct('at', try_element_at({ring}, -1), 'edges', 0D, 'turns', 0D, 'laps', 0),
            (_s, _v) -> IF(_v = _s.at, _s, named_struct(
                'at', _v,
                'edges', _s.edges + 1D,
                'turns', _s.turns + {turn_sign},
                'laps', _s.laps + int(_s.at.y <= _c.y AND _v.y > _c.y))),
            _s -> IF(_s.laps = 1 AND abs(_s.turns) = _s.edges, int(_s.turns), 0))"""
    is_single_ring = f"size({shape}) = 1 AND size(get({shape}, 0)) = 1"
    return f"IF({is_single_ring}, transform(array({point(x, y)}), _c -> {signed_edge_count})[0], 0)"


def normalize_simple_shape(shape: str, signed_edge_count: str) -> str:
    """Normalize a shape that passed ``simple_ring_check``.

    Most only need their orientation corrected; the rest fall back to ``normalize_shape``.
    """
    ring = f"{shape}[0][0]"
    is_well_formed = f"abs({signed_edge_count}) = size({ring}) - 1 AND {ring}[0] = element_at({ring}, -1)"
    return f"IF({is_well_formed}, IF({signed_edge_count} > 0, {shape}, array(array(reverse({ring})))), {normalize_shape(shape)})"
