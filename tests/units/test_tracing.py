from random import Random

import pyarrow as pa

from hoodreach.operators.tracing import chain_corners

CORNER = pa.struct(
    {
        "a": pa.int64(),
        "b": pa.int64(),
        "is_fork": pa.bool_(),
        "x": pa.float64(),
        "y": pa.float64(),
    }
)


def test_chain_corners_orders_paths_and_cycles_of_varying_length():
    """Corner ``y`` of chain ``x`` joins edges ``y`` and ``y + 1``. Odd ``x`` is a cycle. Tiles share edge IDs."""
    rng = Random(8)
    lengths = [n for n in (3, 4, 5, 8, 31, 32, 33, 700) for _ in range(2)] + [1]
    corners = []
    for x, n in enumerate(lengths):
        for y in range(n):
            edges = [1000 * x + y, 1000 * x + ((y + 1) % n if x % 2 else y + 1)]
            corners.append((*rng.sample(edges, 2), False, x, y))
    forked_corners = [(1, 2, False, 0, 0), (2, 3, True, 0, 1), (3, 1, False, 0, 2)]
    tiles = [rng.sample(corners, len(corners)), [], corners, forked_corners]
    shuffled_runs, empty_runs, ordered_runs, forked_runs = chain_corners(
        pa.array(tiles, pa.list_(CORNER))
    ).to_pylist()

    assert empty_runs == []
    assert sorted((run["is_fork"], len(run["vertices"])) for run in forked_runs) == [
        (False, 2),
        (True, 1),
    ]
    assert len(shuffled_runs) == len(ordered_runs) == len(lengths)
    for run in shuffled_runs + ordered_runs:
        x, ys = int(run["vertices"][0]["x"]), [
            vertex["y"] for vertex in run["vertices"]
        ]
        n = lengths[x]
        assert any(ys == [(ys[0] + step * i) % n for i in range(n)] for step in (1, -1))
        if x % 2:
            assert run["a"] == run["b"]
        else:
            assert (run["a"] % 1000, ys[0], run["b"] % 1000) in [
                (0, 0, n),
                (n, n - 1, 0),
            ]
