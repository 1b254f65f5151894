"""The walking network, partitioned into subgraphs that each fit in a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodreach.functions import grid
from hoodreach.operators.components import connected_components
from hoodreach.operators.ordering import number_rows
from hoodreach.operators.proximity import nearest_within
from hoodreach.operators.skew import skew_join
from hoodreach.session import run_concurrently
from hoodreach.sources import files
from hoodreach.sources.scratch import checkpoint, write_with_metrics, scratch_table

# Key columns that identify a subgraph.
SUBGRAPH_KEYS = ["_component", "_chunk"]

# Maximum edges per subgraph: roughly a town with ten thousand junctions.
EDGES_PER_PIECE = 32_768

_EDGES_PER_TASK = 50_000
_MEMBERS_SCHEMA = (
    "_component bigint, _chunk bigint, node_id bigint, _home boolean, _gate boolean"
)


@dataclass(frozen=True)
class Network:
    """A directed graph in which each edge belongs to exactly one subgraph.

    Attributes:
        edges: The subgraph keys, ``src``, ``dst``, ``length_m`` and ``time_s``.
        members: The subgraph keys and ``node_id`` of every edge endpoint. ``_gate`` flags boundary nodes,
            which belong to several subgraphs, and ``_home`` flags each node's primary subgraph.
        has_gates: Whether there are boundary nodes, so that a path can cross between subgraphs.
        n_edges: The edge count, which routing uses to choose the number of tasks.
        overlays: Overlay graphs cached by ``overlay.get_or_build_overlay``, keyed by their two cost columns.
    """

    edges: DataFrame
    members: DataFrame
    has_gates: bool
    n_edges: int
    overlays: dict[tuple[str, ...], "Network"] = field(default_factory=dict)

    def reversed(self) -> "Network":
        """Return the network with every edge reversed, which swaps origins and destinations."""
        reversed_edges = self.edges.withColumns(
            {"src": F.col("dst"), "dst": F.col("src")}
        )
        return replace(
            self,
            edges=reversed_edges,
            overlays={cols: net.reversed() for cols, net in self.overlays.items()},
        )

    def n_tasks(self, fraction: float = 1.0) -> int:
        """Return the task count for searching ``fraction`` of the subgraphs, a multiple of the core count."""
        cores = self.edges.sparkSession.sparkContext.defaultParallelism
        return cores * math.ceil(
            (fraction * self.n_edges + 1) / (cores * _EDGES_PER_TASK)
        )

    def edge_lists(self, cost: str, tiebreak: str) -> DataFrame:
        """Return one row per subgraph, with its ``edges`` collected into the array that routing tasks expect."""
        edge = F.expr(
            f"struct(src, dst, bigint({cost}) AS cost, bigint({tiebreak}) AS tiebreak)"
        )
        return self.edges.groupBy(*SUBGRAPH_KEYS).agg(
            F.collect_list(edge).alias("edges")
        )

    def write(self, path: str) -> None:
        """Write the subgraphs and any cached overlays to a new directory as Parquet."""
        edges = self.edges.withMetadata(
            "_chunk", {"has_gates": self.has_gates, "n_edges": self.n_edges}
        )
        run_concurrently(
            edges.sparkSession,
            lambda: edges.write.parquet(f"{path}/edges"),
            lambda: self.members.write.parquet(f"{path}/members"),
        )
        for cost_cols, overlay in self.overlays.items():
            overlay.write(f"{path}/overlays/{'-'.join(cost_cols)}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network saved by ``write``, including its overlays."""
        edges = spark.read.parquet(f"{path}/edges")
        members = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{path}/members")
        metadata = edges.schema["_chunk"].metadata
        names = files.list_names(spark, f"{path}/overlays")
        overlays = {
            tuple(name.split("-")): cls.read(spark, f"{path}/overlays/{name}")
            for name in names
        }
        return cls(edges, members, metadata["has_gates"], metadata["n_edges"], overlays)


def usable_edges(edges: DataFrame) -> DataFrame:
    """Return the walkable edges with non-negative costs. Self-loops are dropped, as they never shorten a path."""
    usable = edges.filter("walkable AND length_m >= 0 AND time_s >= 0 AND src != dst")
    return usable.select("src", "dst", "length_m", "time_s")


def snap_to_nodes(
    points: DataFrame, key: Sequence[str], nodes: DataFrame, radius_m: float
) -> DataFrame:
    """Replace each point's coordinates with the nearest ``node_id``; drop points with none within ``radius_m``."""
    snapped = nearest_within(
        points, nodes.select("node_id", "x", "y"), key, "node_id", radius_m
    )
    return snapped.drop("x", "y", "distance_m", "nearness")


def _partition_edges(
    edges: DataFrame, nodes: DataFrame, edges_per_piece: int
) -> DataFrame:
    """Split large components along a Z-order curve, which gives compact chunks with few boundary nodes.

    Partitioning is by edge rather than by node, so even a very high-degree node is split across chunks.
    """
    z_index = nodes.selectExpr("node_id AS src", *grid.cell_index_exprs("x", "y", "8D"))
    z_index = z_index.selectExpr("src", f"{grid.z_order('_col', '_row')} AS _z")
    indexed = edges.distinct().join(z_index, "src", "left")
    numbered = number_rows(indexed, ["_z", "src", "dst"], "_no", within=["_component"])
    return numbered.selectExpr(
        *edges.columns, f"(_no - 1) div {edges_per_piece} AS _chunk"
    )


def network_from_partitioned_edges(edges: DataFrame) -> Network:
    """Build a network from materialized edges that are already assigned to subgraphs."""
    node_window = Window.partitionBy("node_id")
    members = (
        edges.selectExpr(*SUBGRAPH_KEYS, "explode(array(src, dst)) AS node_id")
        .distinct()
        .withColumn("_home", F.col("_chunk") == F.min("_chunk").over(node_window))
        .withColumn("_gate", F.count("*").over(node_window) > 1)
    )
    members, has_gates = write_with_metrics(scratch_table, members, "any(_gate)")
    return Network(edges, members, bool(has_gates), edges.count())


def build_network(
    edges: DataFrame, nodes: DataFrame, edges_per_piece: int = EDGES_PER_PIECE
) -> Network:
    """Partition the usable edges into subgraphs.

    No path leaves its connected component, so a small component is a self-contained subgraph.
    Only components larger than ``edges_per_piece`` are split, and only they have boundary nodes.
    """
    edges = usable_edges(edges)
    components = connected_components(edges.select("src", "dst")).toDF(
        "node_id", "_component"
    )
    edges = checkpoint(
        edges.join(components.withColumnRenamed("node_id", "src"), "src")
    )
    sizes = edges.groupBy("_component").count()
    max_size, n_edges = sizes.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    single_chunk = {"_chunk": F.lit(0).cast("bigint")}
    if max_size <= edges_per_piece:
        members = components.withColumns(
            {**single_chunk, "_home": F.lit(True), "_gate": F.lit(False)}
        )
        return Network(edges.withColumns(single_chunk), members, False, n_edges)

    large_components = checkpoint(
        sizes.filter(f"count > {edges_per_piece}").select("_component")
    )
    split_edges = _partition_edges(
        skew_join(edges, large_components, ["_component"], "semi"),
        nodes,
        edges_per_piece,
    )
    unsplit_edges = skew_join(
        edges, large_components, ["_component"], "anti"
    ).withColumns(single_chunk)
    return network_from_partitioned_edges(
        scratch_table(unsplit_edges.unionByName(split_edges))
    )
