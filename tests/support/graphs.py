"""Reference graph and string algorithms used to verify the distributed implementations."""

import heapq
from collections import defaultdict


def groups(nodes, edges) -> list[set]:
    """Return the connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(nodes)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def index_incoming_edges(edges) -> dict:
    """Index (src, dst, cost, tiebreak) edges by dst."""
    index = defaultdict(list)
    for src, dst, cost, tiebreak in edges:
        index[dst].append((src, cost, tiebreak))
    return index


def costs_to(target, incoming_edges) -> dict:
    """Return the minimum (cost, tiebreak) from every node that can reach the target, using Dijkstra's algorithm."""
    settled, heap = {}, [(0, 0, target)]
    while heap:
        cost, tiebreak, node = heapq.heappop(heap)
        if node not in settled:
            settled[node] = (cost, tiebreak)
            for src, edge_cost, edge_tiebreak in incoming_edges.get(node, ()):
                if src not in settled:
                    heapq.heappush(
                        heap, (cost + edge_cost, tiebreak + edge_tiebreak, src)
                    )
    return settled


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def greedy_cover(coverage, pop, n_sites) -> list[tuple]:
    """Return (rank, site, gain, total) per greedy pick; ``coverage`` maps each site to (block, distance) pairs."""
    covered, rows = set(), []
    while len(rows) < n_sites and len(covered) < len(coverage):
        gains = {
            site: sum(pop[block] for block, _ in blocks if block not in covered)
            for site, blocks in coverage.items()
        }
        best_site = max(sorted(gains), key=gains.get)
        covered.update(block for block, _ in coverage[best_site])
        rows.append(
            (
                len(rows) + 1,
                best_site,
                gains[best_site],
                sum(pop[block] for block in covered),
            )
        )
    return rows
