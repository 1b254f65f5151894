"""The per-task routing step: shortest paths within one size-bounded subgraph.

``routing`` assigns each task its input. This module relaxes the subgraph's edges for many
destinations at once, using vectorized operations on a node-by-destination cost matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# These bound a task's memory: the cost matrix width, origins per output batch, and edges relaxed per batch.
_COLUMNS = 512
_ORIGINS = 2048
_OFFERS = 2**19

# Delta-stepping bucket width, as a multiple of the median edge cost.
_EDGES_PER_BUCKET = 2


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _max_walk_cost(dst: np.ndarray, cost: np.ndarray) -> int:
    """Return an upper bound on the cost of any simple path. The edges must be sorted by ``dst``."""
    return sum(
        np.maximum.reduceat(cost, np.flatnonzero(np.diff(dst, prepend=-1))).tolist()
    )


class _EdgeRelaxer:
    """Propagates costs backwards along the edges of a graph with zero-indexed nodes.

    Cost and tie-break are packed as ``cost * unit + tiebreak``, so that one comparison orders by both.
    The lowest costs are relaxed first, in buckets of width ``stride`` (Meyer and Sanders, "Delta-stepping", 2003),
    so few need correcting. Costs above a node's ``ceiling`` are pruned. With ``k``, the ceiling is lowered once the
    node has been expanded for k destinations: one outside its top k is outside the top k on every path through it.
    """

    def __init__(
        self,
        n_nodes: int,
        edges: list,
        seed_costs: list,
        k: int | None,
        limit: int | None,
    ) -> None:
        src, dst, cost, tiebreak = np.stack(edges)[:, np.argsort(edges[1])]
        self.k = k or 0
        self.unit = int(seed_costs[1].max()) + _max_walk_cost(dst, tiebreak) + 1
        self.unreached = (
            int(seed_costs[0].max()) + _max_walk_cost(dst, cost) + 1
        ) * self.unit
        self.integer = np.int64 if self.unreached < 2**62 else object
        cutoff = (
            self.unreached
            if limit is None
            else min(self.unreached, (limit + 1) * self.unit)
        )
        self.ceiling = np.full(n_nodes, cutoff - 1, self.integer)
        self.stride = int(_EDGES_PER_BUCKET * np.median(cost)) + 1 if cost.size else 1
        self.first_edge = np.searchsorted(dst, np.arange(n_nodes + 1))
        self.step, self.weight = src - dst, self.packed(cost, tiebreak)

    def packed(self, cost: np.ndarray, tiebreak: np.ndarray) -> np.ndarray:
        return cost.astype(self.integer) * self.unit + tiebreak

    def _relax(
        self, dist: np.ndarray, indices: np.ndarray, fanout: np.ndarray
    ) -> np.ndarray:
        """Relax ``fanout`` edges from each flat index into ``dist`` and return the indices whose cost improved."""
        costs, width = dist.reshape(-1), dist.shape[1]
        edge = np.arange(fanout.sum()) + np.repeat(
            self.first_edge[indices // width] - np.cumsum(fanout) + fanout, fanout
        )
        target = np.repeat(indices, fanout) + self.step[edge] * width
        new_cost = np.repeat(costs[indices], fanout) + self.weight[edge]
        improved = np.flatnonzero(new_cost < costs[target])
        np.minimum.at(costs, target[improved], new_cost[improved])
        return target[improved]

    def settle(
        self, node: np.ndarray, column: np.ndarray, cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run delta-stepping from the given seeds and return the cost matrix and a mask of the expanded entries.

        Every entry within the limit and among its node's k lowest is expanded and exact.
        """
        n_nodes = len(self.ceiling)
        width = int(column.max()) + 1
        dist = np.full((n_nodes, width), self.unreached, self.integer)
        costs = dist.reshape(-1)
        degree = np.diff(self.first_edge)
        np.minimum.at(costs, node * width + column, cost)
        frontier = _distinct(node * width + column)
        n_expanded = np.zeros(n_nodes, int)
        is_expanded = np.zeros(costs.size, bool)
        while frontier.size:
            cost = costs[frontier]
            bucket_max = (
                min(
                    (int(cost.min()) // self.unit + self.stride) * self.unit,
                    self.unreached,
                )
                - 1
            )
            in_bucket = cost <= bucket_max
            within_ceiling = cost <= self.ceiling[frontier // width]
            active = frontier[in_bucket & within_ceiling]
            frontier = frontier[within_ceiling & ~in_bucket]
            node = active // width
            if self.k:
                np.add.at(n_expanded, node[~is_expanded[active]], 1)
                saturated = node[n_expanded[node] >= self.k]
                self.ceiling[saturated] = np.minimum(
                    self.ceiling[saturated], bucket_max
                )
            is_expanded[active], fanout = True, degree[node]
            batches = [(active, fanout)]
            if fanout.sum() > _OFFERS:
                splits = np.searchsorted(
                    np.cumsum(fanout), np.arange(_OFFERS, fanout.sum(), _OFFERS)
                )
                batches = zip(np.split(active, splits), np.split(fanout, splits))
            frontier = _distinct(
                np.concatenate(
                    [frontier, *(self._relax(dist, *batch) for batch in batches)]
                )
            )
        return dist, is_expanded.reshape(dist.shape)


def _top_k_per_origin(
    paths: np.ndarray, id_rank: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each origin's k cheapest (origin, destination, cost, tie-break) columns and their 1-based ranks."""
    # Downcast the sort keys, since NumPy sorts small integer dtypes in linear time.
    keys = id_rank[paths[1]], paths[2], paths[0]
    order = np.lexsort(
        [key.astype(np.min_scalar_type(key.max(initial=0))) for key in keys]
    )
    origin = paths[0, order]
    n_paths = np.bincount(origin)
    rank = np.arange(1, len(origin) + 1) - (np.cumsum(n_paths) - n_paths)[origin]
    return paths.take(order[rank <= k], axis=1), rank[rank <= k].astype(np.int32)


def _search_subgraph(
    edges: pa.StructArray,
    seeds: pa.StructArray,
    origins: pa.StructArray,
    k: int | None,
    limit: int | None,
) -> Iterator[list[pa.Array]]:
    src, dst, *edge_costs = (column.to_numpy() for column in edges.flatten())
    seed_node, *seed_costs = (column.to_numpy() for column in seeds.flatten()[1:])
    origin_node, *origin_columns = origins.flatten()
    destinations = seeds.flatten()[0].dictionary_encode()

    id_arrays = [src, dst, seed_node, origin_node.to_numpy()]
    nodes, node_indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
    src, dst, seed_node, origin_node = np.split(
        node_indices, np.cumsum([len(ids) for ids in id_arrays[:-1]])
    )
    relaxer = _EdgeRelaxer(len(nodes), [src, dst, *edge_costs], seed_costs, k, limit)
    seed_cost = relaxer.packed(*seed_costs)

    if len(destinations.dictionary) == len(seeds) and not seed_cost.any():
        # Destinations at the same node have identical costs, so they share a matrix column.
        seed_column = destination_column = np.unique(seed_node, return_inverse=True)[1]
    else:
        seed_column = destinations.indices.to_numpy()
        destination_column = np.arange(len(destinations.dictionary))

    last_block = seed_column.max() // _COLUMNS
    running_top_k = {}
    id_rank = pc.rank(destinations.dictionary).to_numpy() if k else None
    for block in range(last_block + 1):
        in_block = seed_column // _COLUMNS == block
        dist, is_expanded = relaxer.settle(
            seed_node[in_block], seed_column[in_block] % _COLUMNS, seed_cost[in_block]
        )
        block_destinations = np.flatnonzero(destination_column // _COLUMNS == block)
        for start in range(0, len(origin_node), _ORIGINS):
            rows = origin_node[start : start + _ORIGINS]
            columns = destination_column[block_destinations] % _COLUMNS
            origin, destination = np.divmod(
                np.flatnonzero(is_expanded[rows].take(columns, axis=1)), len(columns)
            )
            packed = dist.take(rows[origin] * dist.shape[1] + columns[destination])
            totals = (
                part.astype(np.int64, copy=False)
                for part in (packed // relaxer.unit, packed % relaxer.unit)
            )
            paths = [origin + start, block_destinations[destination], *totals]
            if k:
                paths = (
                    np.hstack([running_top_k.pop(start), paths])
                    if block
                    else np.array(paths)
                )
                running_top_k[start], rank = _top_k_per_origin(paths, id_rank, k)
                if block < last_block:
                    continue
                paths = [*running_top_k[start], rank]
            yield [
                *(column.take(paths[0]) for column in origin_columns),
                destinations.dictionary.take(paths[1]),
                *map(pa.array, paths[2:]),
            ]


def search_pieces(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    k_of: dict[str, int],
    limit: int | None,
) -> Iterator[pa.RecordBatch]:
    """Map rows of ``layer``, ``edges``, ``seeds`` and ``origins`` to one row per reachable origin-destination pair.

    Layers in ``k_of`` yield only each origin's k cheapest destinations and their ranks, breaking ties by lowest id.
    """
    for batch in batches:
        for layer, *lists in zip(*batch.columns):
            for columns in _search_subgraph(
                *(items.values for items in lists), k_of.get(layer.as_py()), limit
            ):
                yield pa.record_batch(
                    [pa.repeat(layer, len(columns[0])), *columns], names=names
                )


def _compute_shortcuts(
    edges: list[np.ndarray], boundary_nodes: np.ndarray
) -> list[np.ndarray]:
    """Return the shortest paths between boundary nodes as edges, omitting those implied by two cheaper ones."""
    nodes, node_indices = np.unique(np.concatenate(edges[:2]), return_inverse=True)
    (src, dst), boundary_nodes = np.split(node_indices, 2), np.searchsorted(
        nodes, np.sort(boundary_nodes)
    )
    entries = np.flatnonzero(np.isin(boundary_nodes, src))
    # Reverse the edges so that costs propagate forwards from the subgraph's entry nodes.
    relaxer = _EdgeRelaxer(
        len(nodes), [dst, src, *edges[2:]], np.zeros((2, 1), np.int64), None, None
    )
    min_costs = np.empty((len(entries), len(boundary_nodes)), relaxer.integer)
    for start in range(0, len(entries), _COLUMNS):
        sources = boundary_nodes[entries[start : start + _COLUMNS]]
        dist, _ = relaxer.settle(
            sources, np.arange(len(sources)), np.zeros_like(sources)
        )
        min_costs[start : start + _COLUMNS] = dist[boundary_nodes].T

    is_needed = (min_costs < relaxer.unreached) & (
        boundary_nodes[entries, None] != boundary_nodes
    )
    # Keep all zero-cost paths: in a cycle, they could otherwise eliminate each other as redundant.
    leg_costs = np.where(min_costs > 0, min_costs, relaxer.unreached)
    for row, via in enumerate(entries):
        is_needed &= leg_costs[:, via, None] + leg_costs[row] != min_costs
    row, column = np.nonzero(is_needed)
    packed = min_costs[row, column]
    return [
        nodes[boundary_nodes[entries[row]]],
        nodes[boundary_nodes[column]],
        packed // relaxer.unit,
        packed % relaxer.unit,
    ]


def shortcut_pieces(
    batches: Iterator[pa.RecordBatch], most_gates: int, most_per_edge: int
) -> Iterator[pa.RecordBatch]:
    """Map rows of the two subgraph keys, ``edges`` and ``gates`` to edges that preserve costs between boundary nodes."""
    names = ["_component", "_chunk", "src", "dst", "cost", "tiebreak"]
    for batch in batches:
        for *keys, edge_list, boundary in zip(*batch.columns):
            edges = [column.to_numpy() for column in edge_list.values.flatten()]
            shortcuts = (
                _compute_shortcuts(edges, boundary.values.to_numpy())
                if len(boundary) <= most_gates
                else edges
            )
            output = (
                shortcuts
                if len(shortcuts[0]) <= most_per_edge * len(edge_list)
                else edges
            )
            columns = [
                *(pa.repeat(key, len(output[0])) for key in keys),
                *(pa.array(col, pa.int64()) for col in output),
            ]
            yield pa.record_batch(columns, names=names)
