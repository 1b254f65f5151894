"""Near-duplicate document clustering using LSH banding over min-max hash signatures.

Documents with identical shingle sets are first collapsed into one node. Nodes that share an LSH bucket
are then compared in two passes, neither of which enumerates all pairs in a bucket:

1. Compare each node with its bucket's most central node. This connects a cluster of copies of any size.
2. In buckets that still contain multiple components, compare the nodes outside the largest component with
   the rest, block by block. Exact upper bounds on the overlap prune nodes, blocks and pairs that cannot match.

Every edge is verified against the full shingle sets, and no bucket is capped or skipped.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import (
    KEY_TYPE,
    wrap_rows_with_key,
    document_key,
    text_or_empty,
)
from hoodreach.llm.minhash import (
    MinHashConfig,
    confirm_pairs,
    sketch_texts,
    spell_out_sets,
)
from hoodreach.operators.components import connected_components
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

# The second pass bins a bucket's nodes by shingle count and splits large bins into blocks of about this many nodes.
BLOCK_NODES = 2000
_SIZE_CLASS_RATIO = 1.02


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"text_{side}")
            ),
            [side],
        )
    return scratch_table(
        pairs.mapInArrow(
            partial(confirm_pairs, likeness=likeness), "a bigint, b bigint"
        )
    )


def _meets_jaccard_threshold(
    overlap: str, size_sum: str, likeness: MinHashConfig
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return F.expr(
        f"{100 + likeness.percent} * ({overlap}) >= {likeness.percent} * ({size_sum})"
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles`` and the bucket's ``leader`` for buckets with multiple nodes.

    The leader is the node whose shared buckets have the largest total size. In a cluster of edited copies,
    this is the node closest to the original.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = scratch_table(
        with_group_totals(members, ["bucket"], F.count("*").alias("size")).filter(
            "size > 1"
        )
    )
    centrality = (
        shared.groupBy("node")
        .agg(F.sum("size").alias("company"))
        .join(nodes.drop("buckets"), "node")
    )
    leader = F.max(F.struct("company", "fingerprint", "node", "n_shingles")).dropFields(
        "company", "fingerprint"
    )
    with_leader = with_group_totals(
        shared.join(centrality, "node"), ["bucket"], leader.alias("leader")
    )
    with_leader = scratch_table(
        with_leader.select("bucket", "node", "n_shingles", "leader")
    )
    delete_scratch_tables(shared)
    return with_leader


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's ``size`` and largest component (``main``)."""
    component_counts = members.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("size"),
    )
    mixed_buckets = bucket_stats.filter("largest.count < size").select(
        "bucket", "size", F.col("largest.component").alias("main")
    )
    return scratch_table(skew_join(members, mixed_buckets, ["bucket"]))


def _find_candidate_nodes(
    shingle_sets: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return ``node``, ``parity`` and ``n_shared`` for nodes that share enough shingles to meet the threshold.

    ``n_shared`` counts a node's shingles that occur in any other set. Unrelated documents that only share
    boilerplate collide in the same buckets, as do heavily edited copies. This count prunes them at a cost
    linear in their size.
    """
    shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n_holders")
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    node_stats = shingle_sets.selectExpr(
        "node", "parity", "bigint(size(shingles)) AS n_shingles"
    ).join(unique_counts, "node", "left")
    shared_counts = node_stats.withColumn(
        "n_shared", F.expr("n_shingles - zeroifnull(n_private)")
    )
    return scratch_table(
        shared_counts.filter(
            _meets_jaccard_threshold("n_shared", "n_shingles + n_shared", likeness)
        ).drop("n_shingles")
    )


def _generate_candidate_pairs(
    members: DataFrame, texts: DataFrame, likeness: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return pairs ``a``, ``b`` from the same bucket but different components that pass the exact overlap bounds."""
    unresolved = _filter_multi_group_buckets(members)
    compute_shingle_sets = partial(spell_out_sets, likeness=likeness)
    schema = "node bigint, shingles array<bigint>, parity array<bigint>"
    shingle_sets = scratch_table(
        texts.join(unresolved, "node", "left_semi").mapInArrow(
            compute_shingle_sets, schema
        )
    )
    candidate_nodes = _find_candidate_nodes(shingle_sets, likeness)
    delete_scratch_tables(shingle_sets)
    candidate_members = _filter_multi_group_buckets(
        unresolved.drop("size", "main").join(candidate_nodes, "node")
    )

    bin_keys = ["bucket", "size_class"]
    member = F.struct("node", "component", "n_shingles", "n_shared", "parity")
    binned = candidate_members.withColumn(
        "size_class", F.floor(F.log(_SIZE_CLASS_RATIO, "n_shingles"))
    )
    bin_stats = binned.groupBy(*bin_keys).agg(
        F.min("n_shingles").alias("smallest"),
        F.max("n_shared").alias("most_shared"),
        F.ceil(F.count("*") / block_nodes).alias("n_blocks"),
    )
    blocks = skew_join(binned, bin_stats, bin_keys).select(
        *bin_keys, F.expr("pmod(xxhash64(node), n_blocks) AS block"), member.alias("b")
    )
    probe_nodes = (
        skew_join(candidate_members.filter("component != main"), bin_stats, ["bucket"])
        .filter(
            _meets_jaccard_threshold(
                "least(n_shared, most_shared)", "n_shingles + smallest", likeness
            )
        )
        .select(
            *bin_keys,
            F.expr("explode(sequence(0, n_blocks - 1)) AS block"),
            "main",
            member.alias("a"),
        )
    )
    size_sum = "a.n_shingles + b.n_shingles"
    min_symmetric_diff = "aggregate(zip_with(a.parity, b.parity, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    return (
        skew_join(probe_nodes, blocks, [*bin_keys, "block"])
        .filter("b.component = main OR a.component < b.component")
        .filter(
            _meets_jaccard_threshold(
                "least(a.n_shared, b.n_shared)", size_sum, likeness
            )
        )
        .filter(
            _meets_jaccard_threshold(
                f"({size_sum} - {min_symmetric_diff}) div 2", size_sum, likeness
            )
        )
        .selectExpr("a.node AS a", "b.node AS b")
        .distinct()
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = df.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_duplicate_edges(
    documents: DataFrame, nodes: DataFrame, likeness: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return enough verified edges ``a``, ``b`` to connect every pair of near-duplicate nodes that share a bucket."""
    members = _shared_buckets(nodes)
    candidate_docs = nodes.join(members, "node", "left_semi").select("doc", "node")
    texts = scratch_table(
        top_per_group(documents.join(candidate_docs, "doc"), ["node"], ["doc"]).select(
            "node", "text"
        )
    )
    non_leaders = members.filter("node != leader.node")
    leader_pairs = non_leaders.filter(
        _meets_jaccard_threshold(
            "least(n_shingles, leader.n_shingles)",
            "n_shingles + leader.n_shingles",
            likeness,
        )
    )
    edges = _confirmed(
        leader_pairs.selectExpr("node AS a", "leader.node AS b").distinct(),
        texts,
        likeness,
    )
    cross_component_pairs = _generate_candidate_pairs(
        _with_component(non_leaders.drop("leader"), edges), texts, likeness, block_nodes
    )
    edges = edges.unionByName(_confirmed(cross_component_pairs, texts, likeness))
    delete_scratch_tables(members, texts)
    return edges


def _cluster_documents(
    documents: DataFrame, key: Column, likeness: MinHashConfig, block_nodes: int
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and ``keeper`` (the key of the cluster's canonical document) for each row."""
    documents = documents.select(key, text_or_empty().alias("text"))
    schema = (
        f"doc {KEY_TYPE}, n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    sketches = scratch_table(
        documents.mapInArrow(partial(sketch_texts, likeness=likeness), schema)
    )
    ranked = sketches.filter("n_shingles > 0").withColumn(
        "rank", F.struct(F.isnull("doc.doc_id").alias("no_id"), "doc")
    )
    distinct_sets = top_per_group(ranked, ["fingerprint"], ["rank"])
    nodes = scratch_table(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    labelled = _with_component(
        nodes.drop("buckets"),
        _find_duplicate_edges(documents, nodes, likeness, block_nodes),
    )
    with_canonical = with_group_totals(
        labelled, ["component"], F.min("rank")["doc"].alias("keeper")
    )
    clustered = skew_join(
        sketches.drop("buckets"),
        with_canonical.select("fingerprint", "keeper"),
        ["fingerprint"],
        "left",
    )
    return clustered.select(
        "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    likeness: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and ``kept``
    is true if that is the row's own id. Words are compared after ASCII lowercasing. A text that is null or
    has no words matches nothing. A row with a null id still connects other rows, and its ``component_id``
    is null only if every id in its component is null. Duplicate rows all get the same result.
    """
    clusters = _cluster_documents(
        documents, document_key(documents), likeness, block_nodes
    )
    return clusters.selectExpr(
        "doc.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: MinHashConfig = MinHashConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns. Ties on id and text are broken arbitrarily."""
    key = document_key(documents)
    canonical_keys = (
        _cluster_documents(documents, key, likeness, block_nodes)
        .filter("doc = keeper")
        .select("doc")
        .distinct()
    )
    return (
        top_per_group(wrap_rows_with_key(documents, key), ["doc"], ["doc"])
        .join(canonical_keys, "doc", "left_semi")
        .select("row.*")
    )
