"""Overlay graphs, which preserve the shortest-path costs between a partitioned network's boundary nodes.

Each subgraph of a split component is replaced by shortcuts between its boundary nodes (Delling, Goldberg,
Pajor and Werneck, "Customizable Route Planning", 2011). An overlay subgraph covers several neighbouring
subgraphs with only a small fraction of their nodes, so one task solves them together, and costs are
exchanged only between these groups. The shortcuts do not depend on origins or destinations.
"""

from functools import partial

from pyspark.sql import functions as F

from hoodreach.operators.network import (
    SUBGRAPH_KEYS,
    Network,
    network_from_partitioned_edges,
)
from hoodreach.operators.relaxation import shortcut_pieces
from hoodreach.sources.scratch import scratch_table

# Number of consecutive subgraphs along the Z-order curve that are merged into one overlay subgraph.
PIECES_PER_GROUP = 8

# A subgraph that exceeds either limit (boundary nodes, shortcuts per edge) keeps its original edges instead.
MOST_GATES, MOST_SHORTCUTS_PER_EDGE = 2048, 4


def _build_overlay(network: Network, cost: str, tiebreak: str) -> Network:
    boundary_nodes = (
        network.members.filter("_gate")
        .groupBy(*SUBGRAPH_KEYS)
        .agg(F.collect_list("node_id").alias("gates"))
    )
    build_shortcuts = partial(
        shortcut_pieces, most_gates=MOST_GATES, most_per_edge=MOST_SHORTCUTS_PER_EDGE
    )
    shortcuts = (
        boundary_nodes.join(network.edge_lists(cost, tiebreak), SUBGRAPH_KEYS)
        .repartition(network.n_tasks(), *SUBGRAPH_KEYS, F.xxhash64(*SUBGRAPH_KEYS))
        .selectExpr("_component", f"_chunk div {PIECES_PER_GROUP}", "edges", "gates")
        .mapInArrow(
            build_shortcuts,
            "_component long, _chunk long, src long, dst long, cost long, tiebreak long",
        )
    )
    return network_from_partitioned_edges(
        scratch_table(shortcuts.toDF(*SUBGRAPH_KEYS, "src", "dst", cost, tiebreak))
    )


def get_or_build_overlay(
    network: Network, cost: str = "length_m", tiebreak: str = "time_s"
) -> Network:
    """Return the overlay for shortest paths by ``cost``, then ``tiebreak``, caching it on the network."""
    if (cost, tiebreak) not in network.overlays:
        network.overlays[cost, tiebreak] = _build_overlay(network, cost, tiebreak)
    return network.overlays[cost, tiebreak]
