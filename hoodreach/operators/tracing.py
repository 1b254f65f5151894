"""Executor-side ring assembly: chain the corners of many tiles into runs using vectorised list ranking.

A corner joins two edges, ``a`` and ``b``, and has two traversals: traversal ``2 * i`` enters corner ``i``
through ``a``, and traversal ``2 * i + 1`` through ``b``. Traversals form linked lists and cycles, and pointer
jumping (Wyllie, 1979) ranks them all at once in O(log n) steps, where n is the length of the longest.
"""

import numpy as np
import pyarrow as pa

_VERTEX_TYPE = "struct<x:double,y:double>"
RUNS_TYPE = (
    f"array<struct<a:bigint,b:bigint,is_fork:boolean,vertices:array<{_VERTEX_TYPE}>>>"
)


def _find_successors(
    tile: np.ndarray, entry_edge: np.ndarray, is_fork: np.ndarray
) -> np.ndarray:
    """Return each traversal's successor within its tile, or the traversal itself if it has none. Forks are never linked."""
    traversals = np.flatnonzero(~is_fork)
    traversals = traversals[np.lexsort((entry_edge[traversals], tile[traversals]))]
    left, right = traversals[:-1], traversals[1:]
    shares_edge = (entry_edge[left] == entry_edge[right]) & (tile[left] == tile[right])
    successors = np.arange(len(entry_edge))
    successors[left[shares_edge] ^ 1], successors[right[shares_edge] ^ 1] = (
        right[shares_edge],
        left[shares_edge],
    )
    return successors


def _break_cycles(successors: np.ndarray, n_jumps: int) -> np.ndarray:
    """Return a copy of ``successors`` with each cycle broken at edge ``a`` of its first corner, in both directions."""
    traversals = np.arange(len(successors))
    pointers, min_reached = successors, traversals
    for _ in range(n_jumps):
        pointers, min_reached = pointers[pointers], np.minimum(
            min_reached, min_reached[pointers]
        )
    reverse_tails = np.flatnonzero(
        (successors[pointers] != pointers)
        & (min_reached == traversals)
        & (traversals % 2 == 1)
    )
    tails = np.concatenate((reverse_tails, successors[reverse_tails] ^ 1))
    acyclic = successors.copy()
    acyclic[tails] = tails
    return acyclic


def _rank_lists(successors: np.ndarray, n_jumps: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tail of each traversal's list and the number of steps to reach it."""
    steps = (successors != np.arange(len(successors))).astype(np.int64)
    for _ in range(n_jumps):
        successors, steps = successors[successors], steps + steps[successors]
    return successors, steps


def chain_corners(tiles: pa.Array) -> pa.Array:
    """Chain each tile's ``(a, b, is_fork, x, y)`` corners into runs of vertices between two edges. Each fork is its own run."""
    a, b, is_fork, x, y = (
        field.to_numpy(zero_copy_only=False) for field in tiles.flatten().flatten()
    )
    sizes = tiles.value_lengths().to_numpy()
    tile = np.repeat(np.arange(len(tiles)), 2 * sizes)
    entry_edge = np.column_stack((a, b)).ravel()
    n_jumps = int(sizes.max(initial=0)).bit_length()
    tails, steps = _rank_lists(
        _break_cycles(
            _find_successors(tile, entry_edge, np.repeat(is_fork, 2)), n_jumps
        ),
        n_jumps,
    )

    # Every run appears once per direction, with different tails. Keep the direction with the lower tail.
    traversals = np.flatnonzero(tails < tails[np.arange(len(tails)) ^ 1])
    traversals = traversals[np.lexsort((-steps[traversals], tails[traversals]))]
    offsets = np.append(0, np.flatnonzero(steps[traversals] == 0) + 1)
    run_heads = traversals[offsets[:-1]]
    run_tails = traversals[offsets[1:] - 1]
    vertices = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays(
            [x[traversals // 2], y[traversals // 2]], ["x", "y"]
        ),
    )
    fields = {
        "a": entry_edge[run_heads],
        "b": entry_edge[run_tails ^ 1],
        "is_fork": is_fork[run_heads // 2],
        "vertices": vertices,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(tile[run_heads], np.arange(len(tiles) + 1)), runs
    )
