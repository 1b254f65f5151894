"""Executor-side border simplification: select the vertices to keep, vectorised over many arcs.

The arcs are concatenated into one array of complex points. Each is split at its farthest vertices until
every shortcut is valid (Douglas and Peucker, 1973), and vertices that have become redundant are
then removed. A shortcut is valid if it stays within tolerance of the vertices that it replaces
and leaves every other vertex of the map on its original side (Saalfeld, 1999). Such shortcuts
cannot cross each other, even when different tasks choose them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Minimum distance from a shortcut to any other vertex, since a straight line in degrees curves slightly when projected.
CLEARANCE_M = 0.25


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[start, stop)`` into flat arrays of range indexes and values."""
    range_idx = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (stops - np.cumsum(stops - starts))[range_idx],
    )


def _gaps(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's distance to a segment, and whether it projects strictly between the endpoints."""
    fraction = ((points - start) / np.where(end == start, 1, end - start)).real
    return abs(points - start - fraction.clip(0, 1) * (end - start)), (fraction > 0) & (
        fraction < 1
    )


def _to_complex_points(structs: pa.Array) -> np.ndarray:
    return structs.field("x").to_numpy() + 1j * structs.field("y").to_numpy()


class _ArcBatch:
    """Flattened arrays of a batch's projected points (``metres``) and its ``nearby`` vertices, ordered by ``edge``."""

    def __init__(self, batch: pa.RecordBatch, tolerance_m: float) -> None:
        self.tolerance_m = tolerance_m
        self.points = _to_complex_points(batch["metres"].flatten())
        self.bounds = np.append(
            0, np.cumsum(batch["metres"].value_lengths().to_numpy())
        )
        nearby = batch["nearby"].flatten()
        arc_start = np.repeat(
            self.bounds[:-1], batch["nearby"].value_lengths().fill_null(0).to_numpy()
        )
        self.near_edge = arc_start + nearby.field("edge").to_numpy()
        idx_in_arc = nearby.field("own_place").to_numpy()
        self.near_place = np.where(idx_in_arc < 0, -1, arc_start + idx_in_arc)
        self.obstacles, self.near_obstacle = np.unique(
            _to_complex_points(nearby), return_inverse=True
        )

    def _obstructed(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the indexes of shortcuts that would put another vertex on the wrong side or within ``CLEARANCE_M``."""
        shortcut, nearby_idx = _expand_ranges(
            np.searchsorted(self.near_edge, first),
            np.searchsorted(self.near_edge, last),
        )
        is_external = (self.near_place[nearby_idx] < first[shortcut]) | (
            self.near_place[nearby_idx] > last[shortcut]
        )
        pairs = np.unique(
            (shortcut << 32 | self.near_obstacle[nearby_idx])[is_external]
        )
        shortcut = pairs >> 32
        obstacle = self.obstacles[pairs & 0xFFFFFFFF]
        start = self.points[first[shortcut]]
        end = self.points[last[shortcut]]
        distances, is_within_segment = _gaps(obstacle, start, end)

        pair_idx, vertex_idx = _expand_ranges(first[shortcut], last[shortcut] + 1)
        next_idx = np.where(
            vertex_idx == last[shortcut][pair_idx],
            first[shortcut][pair_idx],
            vertex_idx + 1,
        )
        v1 = self.points[vertex_idx] - obstacle[pair_idx]
        v2 = self.points[next_idx] - obstacle[pair_idx]
        crosses_ray = ((v1.imag > 0) != (v2.imag > 0)) & (
            ((v1.conj() * v2).imag > 0) == (v2.imag > 0)
        )
        is_enclosed = np.bincount(pair_idx[crosses_ray], minlength=len(pairs)) % 2 == 1
        return shortcut[
            (is_enclosed | is_within_segment & (distances < CLEARANCE_M))
            & (obstacle != start)
            & (obstacle != end)
        ]

    def judge(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each shortcut is valid and the index of its farthest vertex. Each must skip at least one vertex."""
        shortcut, vertex_idx = _expand_ranges(first + 1, last)
        distances, _ = _gaps(
            self.points[vertex_idx],
            self.points[first][shortcut],
            self.points[last][shortcut],
        )
        farthest = np.lexsort((distances, shortcut))[np.cumsum(last - first - 1) - 1]
        is_valid = distances[farthest] <= self.tolerance_m
        within_tolerance = np.flatnonzero(is_valid)
        is_valid[
            within_tolerance[
                self._obstructed(first[within_tolerance], last[within_tolerance])
            ]
        ] = False
        return is_valid, vertex_idx[farthest]


def _split(arcs: _ArcBatch, min_interior_vertices: np.ndarray) -> np.ndarray:
    """Split arcs until every shortcut is valid and each arc has enough vertices, and return the retained indexes."""
    first = arcs.bounds[:-1]
    last = arcs.bounds[1:] - 1
    n_required = min_interior_vertices
    retained = [first, last]
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        n_required = n_required[has_interior]
        is_valid, farthest = arcs.judge(first, last)
        split = ~is_valid | (n_required > 0)
        retained.append(farthest[split])
        first = np.append(first[split], retained[-1])
        last = np.append(retained[-1], last[split])
        n_required = n_required[split] - 1
        n_required = np.tile(n_required, 2)
    return np.sort(np.concatenate(retained))


def _simplify_arcs(
    arcs: _ArcBatch, retained: np.ndarray, min_interior_vertices: np.ndarray
) -> np.ndarray:
    """Remove all redundant vertices, alternating odd and even positions so that neighbours are never removed together."""
    iteration = n_unchanged = 0
    while n_unchanged < 2:
        arc = np.searchsorted(arcs.bounds, retained, side="right") - 1
        candidates = np.arange(1 + iteration % 2, len(retained) - 1, 2)
        candidates = candidates[arc[candidates - 1] == arc[candidates + 1]]
        to_drop = candidates[
            arcs.judge(retained[candidates - 1], retained[candidates + 1])[0]
        ]
        max_drops = np.bincount(arc) - 2 - min_interior_vertices
        to_drop = to_drop[
            np.arange(len(to_drop)) - np.searchsorted(arc[to_drop], arc[to_drop])
            < max_drops[arc[to_drop]]
        ]
        retained = np.delete(retained, to_drop)
        iteration = iteration + 1
        n_unchanged = 0 if to_drop.size else n_unchanged + 1
    return retained


def thin_arcs(
    batches: Iterator[pa.RecordBatch], tolerance_m: float
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``arc_id``, ``arc``, ``metres``, ``least_inner`` and ``nearby`` to ``arc_id`` and the simplified ``arc``."""
    for batch in batches:
        arcs = _ArcBatch(batch, tolerance_m)
        min_interior_vertices = batch["least_inner"].to_numpy()
        retained = _simplify_arcs(
            arcs, _split(arcs, min_interior_vertices), min_interior_vertices
        )
        simplified = pa.ListArray.from_arrays(
            np.searchsorted(retained, arcs.bounds),
            batch["arc"].flatten().take(retained),
        )
        yield pa.record_batch({"arc_id": batch["arc_id"], "arc": simplified})
