"""Brute-force reference geometry that shares no algorithms with the library. Shapes are nested lists of (x, y)."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from tests.support.graphs import groups

_A = 6378137.0
_F = 1 / 298.257222101
_SCALE = 0.9999
_MERIDIAN = -76.5
_EASTING = 304800.0
_E2 = _F * (2 - _F)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def _isometric_latitude(latitude):
    return np.arctanh(np.sin(latitude)) - _E2**0.5 * np.arctanh(
        _E2**0.5 * np.sin(latitude)
    )


def project(points) -> np.ndarray:
    """Project (lon, lat) points to Transverse Mercator by evaluating the meridian arc at complex latitudes.

    The method is unstable far outside the zone, so those points get distant placeholder coordinates.
    """
    lon, lat = np.asarray(points, float).reshape(-1, 2).T
    outside = ~(abs(lon - _MERIDIAN) < 30) | ~(abs(lat) < 89)
    target = _isometric_latitude(
        np.radians(np.where(outside, 0, lat))
    ) + 1j * np.radians(np.where(outside, 0, lon - _MERIDIAN))
    phi = np.arctan(np.sinh(target))
    for _ in range(5):
        phi -= (
            (_isometric_latitude(phi) - target)
            * (1 - _E2 * np.sin(phi) ** 2)
            * np.cos(phi)
            / (1 - _E2)
        )
    arc = sum(
        w * (1 - _E2 * np.sin(phi * (t + 1) / 2) ** 2) ** -1.5
        for t, w in zip(_NODES, _WEIGHTS)
    )
    projected = _SCALE * _A * (1 - _E2) * arc * phi / 2
    x = np.where(outside, 1e7 + 1e5 * lon, _EASTING + projected.imag)
    y = np.where(outside, 1e5 * lat, projected.real)
    return np.column_stack([x, y])


def unproject(x: float, y: float) -> tuple[float, float]:
    """Invert the projection iteratively to get the (lon, lat) of a mid-latitude point."""
    estimate = np.array([_MERIDIAN, 45.0])
    for _ in range(20):
        estimate += ((x, y) - project(estimate)[0]) / (78_000, 111_000)
    return tuple(estimate.tolist())


def project_shape(shape):
    return [
        [[tuple(point) for point in project(ring).tolist()] for ring in polygon]
        for polygon in shape or []
    ]


def ring_edges(ring):
    return [(a, b) for a, b in pairwise([*ring, *ring[:1]]) if a != b]


def shape_edges(shape):
    return [
        edge for polygon in shape or [] for ring in polygon for edge in ring_edges(ring)
    ]


def _to_fractions(edges):
    return [tuple((Fraction(x), Fraction(y)) for x, y in edge) for edge in edges]


def moments(ring):
    """Return the ring's exact signed area and first moments (area times each centroid coordinate)."""
    terms = [
        (a[0] * b[1] - b[0] * a[1], a, b) for a, b in _to_fractions(ring_edges(ring))
    ]
    return sum(c for c, _, _ in terms) / 2, *(
        sum(c * (a[i] + b[i]) for c, a, b in terms) / 6 for i in (0, 1)
    )


def _shape_moments(shape):
    total = np.zeros(3, object)
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            ring_moments = np.array(moments(ring), object)
            total += (
                ring_moments
                * (1 if ring_index == 0 else -1)
                * ((ring_moments[0] > 0) - (ring_moments[0] < 0))
            )
    return total


def area(shape) -> float:
    return float(_shape_moments(shape)[0])


def centroid(shape):
    total_area, x, y = _shape_moments(shape)
    return (float(x / total_area), float(y / total_area)) if total_area > 0 else None


def total_length(edges) -> float:
    return float(sum(np.hypot(a[0] - b[0], a[1] - b[1]) for a, b in edges))


def outline(shapes):
    """Return the boundary edges, which occur exactly once across the shapes."""
    edge_counts = Counter(
        tuple(sorted(edge)) for shape in shapes for edge in shape_edges(shape)
    )
    return [edge for edge, count in edge_counts.items() if count == 1]


def distances(points, shape) -> np.ndarray:
    """Return each point's distance to the nearest edge, or 0 if a winding-angle test puts it inside the shape."""
    points = np.asarray(points, float).reshape(-1, 2) @ [1, 1j]
    min_distances = np.full(len(points), np.inf)
    for polygon in shape:
        inside_ring = []
        for ring in polygon:
            winding_angle = np.zeros(len(points))
            for start, end in ring_edges(ring):
                a = complex(*start) - points
                b = complex(*end) - points
                min_distances = np.minimum(
                    min_distances, abs(a + (b - a) * np.clip((-a / (b - a)).real, 0, 1))
                )
                winding_angle += np.angle(b * a.conjugate())
            inside_ring.append(abs(winding_angle) > np.pi)
        if inside_ring:
            min_distances[inside_ring[0] & ~np.any(inside_ring[1:], axis=0)] = 0
    return np.where(min_distances < 1e-7, 0, min_distances)


def _find_crossings(edges):
    """Yield the exact points at which two edges intersect in the interior of both."""
    bboxes = [
        (min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1]))
        for a, b in edges
    ]
    for (e, s), (f, t) in combinations(zip(edges, bboxes), 2):
        if (
            s[0] <= t[1]
            and t[0] <= s[1]
            and s[2] <= t[3]
            and t[2] <= s[3]
            and not set(e) & set(f)
        ):
            ((ax, ay), (bx, by)), ((cx, cy), (dx, dy)) = _to_fractions([e, f])
            if det := (bx - ax) * (dy - cy) - (by - ay) * (dx - cx):
                fraction_e = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / det
                fraction_f = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / det
                if 0 < fraction_e < 1 and 0 < fraction_f < 1:
                    yield ax + fraction_e * (bx - ax), ay + fraction_e * (by - ay)


def self_intersects(shape) -> bool:
    return any(True for _ in _find_crossings(shape_edges(shape)))


def clean_shape(shape):
    polygons = []
    for polygon in shape or []:
        if polygon and len(set(polygon[0])) >= 3:
            rings = [
                [a for a, _ in ring_edges(ring)] + [ring[0]]
                for ring in polygon
                if len(set(ring)) >= 3
            ]
            polygons.append(
                [
                    r[::-1] if moments(r)[0] * (-1 if i else 1) < 0 else r
                    for i, r in enumerate(rings)
                ]
            )
    return polygons or None


def measure_even_odd(shape) -> tuple[int, float]:
    """Return the connected component count and area under the even-odd rule, using exact vertical slabs."""
    edges = [sorted(edge) for edge in _to_fractions(shape_edges(shape))]
    slab_bounds = sorted(
        {x for edge in edges for x, _ in edge}
        | {x for x, _ in _find_crossings(shape_edges(shape))}
    )
    total_area, cells, links, previous = 0, [], [], []
    for left, right in pairwise(slab_bounds):
        edge_counts = Counter(
            tuple(
                a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]) for x in (left, right)
            )
            for a, b in edges
            if a[0] <= left and b[0] >= right
        )
        heights = sorted(
            endpoints for endpoints, count in edge_counts.items() if count % 2
        )
        current = [
            (len(cells) + i, *cell)
            for i, cell in enumerate(zip(heights[::2], heights[1::2]))
        ]
        for cell, low, high in current:
            cells.append(cell)
            total_area += float(
                (right - left) * (high[0] - low[0] + high[1] - low[1]) / 2
            )
            links += [
                (cell, other)
                for other, lo, hi in previous
                if min(hi[1], high[0]) > max(lo[1], low[0])
            ]
        previous = current
    return len(groups(cells, links)), float(total_area)


def assert_valid(shape) -> None:
    """Assert that rings are closed, simple, correctly oriented and non-crossing, with holes inside their shell."""
    for polygon in shape:
        for ring_index, ring in enumerate(polygon):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            assert (moments(ring)[0] > 0) == (ring_index == 0)
            assert not distances(ring, [polygon[:1]]).any() if ring_index else True
    edges = [tuple(sorted(edge)) for edge in shape_edges(shape)]
    assert len(set(edges)) == len(edges)
    assert not self_intersects(shape)
