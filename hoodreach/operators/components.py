"""Connected components by iterative local contraction.

Each task finds the connected components within its partition of the links. Nodes that appear in several
partitions connect those local components, giving a much smaller graph for the next pass (Łącki, Mirrokni
and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The number of passes
grows with the logarithm of the graph's size, not with its diameter.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import checkpoint, scratch_table

# Maximum number of links that a task buffers in memory at once.
LINKS_PER_TASK = 1_000_000


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component. Nodes are indexed from 0."""
    parent = np.arange(n_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parent


def _label_components(links: pa.Table, pass_no: int) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    # Choose roots in hash order; in ID order, a sorted chain would shrink by only one node per pass.
    hashes = pd.util.hash_array(
        endpoints.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    order = np.argsort(pd.util.hash_array(hashes + np.uint64(pass_no)))
    src, dst = np.split(np.argsort(order)[endpoints.indices.to_numpy()], 2)
    nodes = endpoints.dictionary.take(order)
    roots = nodes.take(_find_component_roots(src, dst, len(nodes)))
    return pa.record_batch(
        {
            "node": nodes,
            "root": roots,
            "at_home": np.bincount(src, minlength=len(nodes)) > 0,
        }
    )


def _label_partition(
    batches: Iterator[pa.RecordBatch], links_per_task: int, pass_no: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows > links_per_task:
            yield _label_components(pa.Table.from_batches(buffer), pass_no)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _label_components(pa.Table.from_batches(buffer), pass_no)


def _to_undirected_links(links: DataFrame, a: str, b: str) -> DataFrame:
    return (
        links.where(f"{a} != {b}")
        .selectExpr(f"least({a}, {b}) AS a", f"greatest({a}, {b}) AS b")
        .distinct()
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the two-column edge list ``links``.

    Edge direction and self-loops are ignored. A component's ID is the ID of an arbitrary member node.
    """
    links = checkpoint(_to_undirected_links(links, *links.columns))
    id_type = links.schema["a"].dataType.simpleString()
    schema = f"node {id_type}, root {id_type}, at_home boolean"
    contractions = []
    while True:
        label_fn = partial(
            _label_partition, links_per_task=links_per_task, pass_no=len(contractions)
        )
        n_links = links.count()
        if n_links <= links_per_task:
            labels = (
                links.coalesce(1).mapInArrow(label_fn, schema).select("node", "root")
            )
            break
        symmetric_links = links.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        n_partitions = math.ceil(2.5 * n_links / links_per_task)
        local_labels = scratch_table(
            symmetric_links.repartition(n_partitions, "a").mapInArrow(label_fn, schema)
        )
        node_to_root = local_labels.groupBy("node").agg(
            F.expr("min(root) FILTER (WHERE at_home)").alias("home")
        )
        contractions.append(node_to_root)
        links = checkpoint(
            _to_undirected_links(
                skew_join(local_labels, node_to_root, ["node"]), "root", "home"
            )
        )
    for node_to_root in reversed(contractions):
        joined = skew_join(
            node_to_root, labels.withColumnRenamed("node", "home"), ["home"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(root, home) AS root")
    return checkpoint(labels.withColumnRenamed("root", "component"))


def with_components(
    df: DataFrame, key: str, links: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's connected component. A row without links forms its own component."""
    labels = connected_components(links).withColumnRenamed("node", key)
    labelled = df.join(labels, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )
    return with_group_totals(labelled, ["component"], *aggregates).drop("component")
