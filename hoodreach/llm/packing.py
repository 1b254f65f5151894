"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Best-fit decreasing assigns each piece (document chunk), longest first, to the smallest gap (free space
in a sequence) that fits it. This implementation assigns pieces in parallel, in supersteps:

1. Open enough new sequences for the pieces that do not fit in the existing gaps.
2. Range-sort pieces and gaps together by descending size.
3. Scan the sorted rows to match each piece to its successor, the smallest unassigned gap that fits. This
   is bracket matching, with gaps as opening brackets and pieces as closing ones. Pieces that compete
   for the same gap are assigned in rank order, and later ones get the next larger gaps.
4. Shrink each gap by its assigned tokens, and carry unmatched pieces over to the next superstep.

A gap that fits the longest pending piece several times is split into that many slots, so even very short
documents need few supersteps. Only lengths are shuffled; tokens are joined in once, at the end.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.llm.corpus import select_id_and_text
from hoodreach.llm.tokenizing import (
    ENCODE_BYTES,
    END_ID,
    EncodeFn,
    compute_checksums,
    create_shared_encoder,
)
from hoodreach.llm.words import rebatch_by_size, to_list_array, positions_within_runs
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

SEQUENCE_TOKENS = 4096

# Row types in the packing state. Gaps sort before pieces of the same size so that exact fits are matched.
_GAP, _WAITING, _PLACED = range(3)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, capacity: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", size=ENCODE_BYTES):
        ids, offsets = encode(batch["text"])
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_index = np.repeat(np.arange(batch.num_rows), n_pieces)
        piece_index = positions_within_runs(n_pieces)
        bounds = np.append(offsets[doc_index] + piece_index * capacity, len(ids))
        columns = {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": np.diff(bounds),
            "ids_crc32": compute_checksums(ids, bounds),
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(bounds, ids)} if with_ids else {})
        )


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids`` for each piece.
    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token. A document
    is split only if it exceeds ``capacity``. Rows with a null or duplicate ``doc_id`` are processed normally.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, got {capacity}")
    encode = create_shared_encoder(documents.sparkSession, vocabulary, end_id)
    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    chunk_func = partial(
        _chunk_batches, encode=encode, capacity=capacity, with_ids=with_ids
    )
    return select_id_and_text(documents).mapInArrow(chunk_func, schema)


def _compute_size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count gaps and pending pieces by size, collecting at most ``2 * capacity`` counts to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in (
        state.filter(F.col("kind") != _PLACED).groupBy("kind", "size").count().collect()
    ):
        counts[kind, size] = count
    return counts


def _min_new_sequences(
    gap_counts: np.ndarray, piece_counts: np.ndarray, cutoff_ratio: float
) -> int:
    """Return a lower bound on the new sequences needed for pieces longer than ``cutoff_ratio`` times the longest.

    Pieces above any given size need their total length available in gaps above that size, and pieces
    over half the capacity each need their own gap.
    """
    capacity = len(gap_counts) - 1
    excess = piece_counts - gap_counts
    length_cutoff = int(cutoff_ratio * np.flatnonzero(piece_counts)[-1])
    token_deficit = int(
        np.cumsum((excess * np.arange(capacity + 1))[:length_cutoff:-1]).max()
    )
    return max(-(-token_deficit // capacity), int(excess[capacity // 2 + 1 :].sum()), 0)


def _build_candidate_slots(
    gaps: DataFrame, gap_counts: np.ndarray, piece_counts: np.ndarray
) -> DataFrame:
    """Keep gaps that fit a piece, splitting large ones only as needed into slots that each fit the longest piece."""
    min_length, max_length = (
        int(size) for size in np.flatnonzero(piece_counts)[[0, -1]]
    )
    slots_by_size = np.arange(len(gap_counts)) // max_length
    max_slots = bisect_left(
        range(slots_by_size[-1]),
        piece_counts.sum(),
        key=lambda limit: gap_counts @ np.minimum(slots_by_size, limit),
    )
    n_slots = F.expr(f"greatest(least(size div {max_length}, {max_slots}), 1)").cast(
        "int"
    )
    slot_sizes = F.array_append(
        F.array_repeat(F.lit(max_length), n_slots - 1),
        F.col("size") - max_length * (n_slots - 1),
    )
    return gaps.filter(F.col("size") >= min_length).withColumn(
        "size", F.explode(slot_sizes)
    )


def _match(ranked: DataFrame) -> DataFrame:
    """Return each slot with its assigned piece and token count (``taken``), plus the unmatched pieces.

    Matching brackets are adjacent among rows of equal nesting depth. Depth changes by one per row within
    a run of the same size and kind, so a prefix sum over the runs gives every row's depth, and depths are
    unique within a run. There are at most two runs per size, plus one per range partition.
    """
    depth_delta = F.when(F.col("kind") == _GAP, 1).otherwise(-1)
    runs = ranked.groupBy("range", "size", "kind").agg(
        F.min("rank").alias("first"), F.sum(depth_delta).alias("rise")
    )
    runs = runs.withColumn(
        "before", F.sum("rise").over(Window.orderBy("first")) - F.col("rise")
    )
    depth = (
        F.col("before")
        + depth_delta * (F.col("rank") - F.col("first"))
        + F.greatest(depth_delta, F.lit(0))
    )
    depth_window = Window.partitionBy("depth").orderBy("rank")
    is_slot = F.col("kind") == _GAP
    return (
        ranked.join(F.broadcast(runs), ["range", "size", "kind"])
        .withColumn("depth", depth)
        .withColumns(
            {
                "item": F.when(is_slot, F.lead("item").over(depth_window)).otherwise(
                    F.col("item")
                ),
                "taken": F.when(
                    is_slot, F.lead("size", default=0).over(depth_window)
                ).otherwise(0),
                "unmatched": F.lag("kind").over(depth_window).isNull(),
            }
        )
        .filter(is_slot | F.col("unmatched"))
    )


def _update_packing_state(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: newly placed pieces, pending pieces and the remaining space in each gap."""
    is_pending = F.col("kind") == _WAITING
    assigned_tokens = F.col("taken")
    # A pending piece has no sequence yet, so it gets its own window partition.
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(is_pending, F.col("rank"))
    ).orderBy("rank")
    filled = matched.withColumns(
        {
            "filled": (
                F.col("offset") + F.sum(assigned_tokens).over(sequence_window)
            ).cast("int"),
            "is_last": F.lead("rank").over(sequence_window).isNull(),
        }
    )

    def build_state_row(
        condition: Column, kind: int, size: Column, offset: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.when(condition, size).alias("size"),
            offset.alias("offset"),
        )

    state_rows = F.array(
        build_state_row(is_pending, _WAITING, F.col("size"), F.col("offset")),
        build_state_row(
            ~is_pending, _PLACED, assigned_tokens, F.col("filled") - assigned_tokens
        ),
        build_state_row(
            ~is_pending & F.col("is_last"),
            _GAP,
            capacity - F.col("filled"),
            F.col("filled"),
        ),
    )
    item = F.when(F.col("kind") != _GAP, F.col("item"))
    return (
        filled.select(F.inline(state_rows), "sequence_id", "item")
        .filter("size > 0")
        .withColumn("item", item)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, thrift: float = 0.0
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    Each sequence is filled contiguously from offset 0. Ties are broken by the input columns, which
    must be sortable and should be small, so the packing does not depend on the input's partitioning.
    Duplicate rows are placed separately. A ``length`` outside 1 to ``capacity`` raises an error.

    On long-tailed lengths, this takes about eight supersteps and comes within 0.5% of sequential best
    fit. ``thrift`` is a cutoff ratio: no new sequences are opened yet for pieces below that fraction of the
    longest pending piece. A value of 0.7 closes the difference, at two to three times as many supersteps.
    """
    if not 0 <= thrift < 1:
        raise ValueError(f"thrift must be at least 0 and below 1, got {thrift}")
    spark = pieces.sparkSession
    length = F.col("length")
    size = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(f"a length is not from 1 to {capacity}")
    )
    state = scratch_table(
        pieces.drop("sequence_id", "offset").select(
            F.lit(_WAITING).alias("kind"),
            size.cast("int").alias("size"),
            F.lit(None).cast("int").alias("offset"),
            F.lit(None).cast("bigint").alias("sequence_id"),
            F.struct("*").alias("item"),
        )
    )
    states, n_sequences = [state], 0
    while True:
        gap_counts, piece_counts = _compute_size_histograms(state, capacity)
        if not piece_counts.any():
            break
        n_new = _min_new_sequences(gap_counts, piece_counts, thrift)
        new_sequences = spark.range(
            n_sequences,
            n_sequences + n_new,
            numPartitions=math.ceil(n_new / 10**6) or 1,
        ).selectExpr(
            f"{_GAP} AS kind", f"{capacity} AS size", "0 AS offset", "id AS sequence_id"
        )
        n_sequences += n_new
        gap_counts[capacity] += n_new
        gaps = state.filter(F.col("kind") == _GAP).unionByName(
            new_sequences, allowMissingColumns=True
        )
        ranked = scratch_table(
            _build_candidate_slots(gaps, gap_counts, piece_counts)
            .unionByName(state.filter(F.col("kind") == _WAITING))
            # The last sort key only lets the range partitioner split a large run of identical rows.
            .withColumn("range", F.spark_partition_id())
            .orderBy(F.desc("size"), "kind", "sequence_id", "item", "range")
            .withColumns(
                {
                    "range": F.spark_partition_id(),
                    "rank": F.monotonically_increasing_id(),
                }
            )
        )
        state = scratch_table(_update_packing_state(_match(ranked), capacity))
        states.append(state)
        delete_scratch_tables(ranked)
    placed = reduce(DataFrame.unionByName, states).filter(F.col("kind") == _PLACED)
    return placed.select(
        "item.*", "sequence_id", F.col("offset").cast("bigint").alias("offset")
    )


def build_packed_sequences(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per training sequence with its ``sequence_id``, token ``ids`` and ``pieces`` in offset order."""
    chunked = chunk_documents(documents, capacity, vocabulary, end_id, with_ids=True)
    pieces = scratch_table(
        chunked.withColumn("serial", F.monotonically_increasing_id())
    )
    placed = pack_pieces(pieces.drop("ids"), capacity).join(
        pieces.select("serial", "ids"), "serial"
    )
    return placed.groupBy("sequence_id").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]).alias(
            "ids"
        ),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
        ).alias("pieces"),
    )
