"""Score documents with an n-gram language model trained on the corpus itself.

The model keeps every n-gram of every training document, so it grows with the corpus and does not fit
on a single machine. It is never materialized in full. Instead, the corpus is split into blocks of a
few megabytes, and for each n-gram order, from highest to lowest:

1. Each block counts its n-grams locally and routes each distinct n-gram to a shard by hash. Counts are
   partially aggregated along the way (``count_exchange``), so frequent n-grams do not become hot keys.
2. The totals are returned, with one block elected for each observed n-gram.
3. In the next exchange, the elected block adds the n-gram to its context's distinct follower count.

Each block then has all the automaton states and arcs reachable from its texts and traverses them locally.
N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoodreach.llm import varint
from hoodreach.llm.backoff_automaton import (
    BEGIN,
    END,
    BackoffAutomaton,
    SmoothingParams,
    index_ngrams,
)
from hoodreach.llm.block_store import assign_block_ids, store_blocks
from hoodreach.llm.corpus import text_or_empty
from hoodreach.llm.count_exchange import (
    MAX_FANOUT,
    REQUEST_SCHEMA,
    Butterfly,
    group_round_robin,
    exchange_counts,
)
from hoodreach.llm.words import Words, rebatch_by_size, to_list_array, mix64
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

ORDER = 3
BLOCK_BYTES = 4 * 2**20
SHARD_NGRAMS = 600_000

# Applying replies puts three copies of a block on disk, so process the blocks one part at a time.
_NUM_PARTS = 2

_BLOCK_SCHEMA = "doc_ids array<bigint>, held_out array<boolean>, n_tokens bigint, word_hashes binary, tokens binary"
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its vocabulary of word hashes and its texts encoded as vocabulary indices."""
    for batch in rebatch_by_size(batches, "text", size=block_bytes):
        words = Words.of(batch["text"], lower=True)
        word_ids, hashes = pd.factorize(words.hashes())
        boundary_tokens = np.tile([BEGIN, END], batch.num_rows)
        tokens = np.insert(
            word_ids + END + 1, np.repeat(words.first, 2)[1:-1], boundary_tokens
        )
        hashes = np.concatenate(
            (mix64(np.array([BEGIN, END], np.uint64) + np.uint64(1)), hashes)
        )
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(
                    np.array([0, batch.num_rows]), batch["doc_id"]
                ),
                "held_out": to_list_array(
                    np.array([0, batch.num_rows]), batch["held_out"]
                ),
                "n_tokens": [len(tokens)],
                "word_hashes": [hashes.tobytes()],
                "tokens": varint.encode(tokens),
            }
        )


class _Block:
    """A decoded block row with its n-grams indexed up to ``order``."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.row = row
        self.tokens = varint.decode(row["tokens"])
        self.text_starts = np.flatnonzero(self.tokens == BEGIN)
        word_hashes = np.frombuffer(row["word_hashes"][0].as_py(), np.uint64)
        self.levels, self.longest = index_ngrams(self.tokens, word_hashes, order)

    def training_counts(self) -> np.ndarray:
        held_out = self.row["held_out"][0].values.to_numpy(zero_copy_only=False)
        is_training = np.repeat(
            ~held_out, np.diff(self.text_starts, append=len(self.tokens))
        ) & (self.tokens != BEGIN)
        return np.bincount(
            self.longest[is_training], minlength=len(self.levels[-1].word)
        )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, butterfly: Butterfly
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        block = _Block(row, order)
        hashes = block.levels[-1].hashes
        send_order = butterfly.sending_order(hashes)
        followers = (
            varint.decode(row["elected_followers"])[send_order]
            if "elected_followers" in row.column_names
            else None
        )
        yield butterfly.requests(
            row["block"][0].as_py(),
            hashes[send_order],
            block.training_counts()[send_order],
            followers,
        )


def _apply_replies(
    row: pa.Table, replies: pa.Table, order: int, butterfly: Butterfly
) -> pa.Table:
    """Return the block row with the totals from one exchange and the follower counts to send in the next."""
    levels = _Block(row, order).levels
    send_order = butterfly.sending_order(levels[-1].hashes)
    replies = replies.sort_by("node")

    def decode_in_block_order(column: str) -> np.ndarray:
        values = np.empty(len(send_order), np.int64)
        values[send_order] = varint.decode(replies[column])
        return values

    counts = decode_in_block_order("counts")
    n_contexts = len(levels[-2].word) if order > 1 else 1
    count_columns = {
        f"counts{order}": counts >> 1,
        f"followers{order}": (
            counts[:0]
            if replies["followers"].null_count
            else decode_in_block_order("followers")
        ),
        "elected_followers": np.bincount(
            levels[-1].context[counts & 1 == 1], minlength=n_contexts
        ),
    }
    columns = dict(zip(row.column_names, row.columns, strict=True))
    return pa.table(
        columns
        | {name: varint.encode(values) for name, values in count_columns.items()}
    )


def _score_block(
    row: pa.Table, replies: pa.Table, butterfly: Butterfly, model: SmoothingParams
) -> pa.Table:
    """Apply the replies from the final (unigram) exchange and score the block's documents."""
    orders = range(1, len(model.discounts) + 2)
    row = _apply_replies(row, replies, 1, butterfly)
    block = _Block(row, orders[-1])
    counts, followers = (
        [varint.decode(row[f"{name}{n}"]) for n in orders]
        for name in ("counts", "followers")
    )
    is_scored = block.tokens != BEGIN

    def sum_per_document(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(np.where(is_scored, values, 0), block.text_starts)

    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "held_out": row["held_out"][0].values,
            "n_tokens": sum_per_document(1),
            "n_known": sum_per_document((counts[0] > 0)[block.tokens]),
            "base_score": sum_per_document(
                np.log10(model.unigram(counts[0]))[block.tokens]
            ),
            "score": sum_per_document(
                BackoffAutomaton(block.levels, counts, followers, model).traverse(
                    block.tokens
                )
            ),
        }
    )


def _exchange_ngram_counts(
    parts: list[DataFrame], order: int, butterfly: Butterfly
) -> tuple[DataFrame, Row]:
    """Exchange counts for one n-gram order. Return the replies and the statistics of n-grams seen in training."""
    blocks = reduce(DataFrame.union, parts)
    pruned_blocks = blocks.select(
        *[
            name
            for name in blocks.columns
            if not name.startswith(("counts", "followers"))
        ]
    )
    return exchange_counts(
        pruned_blocks.mapInArrow(
            partial(_build_count_requests, order=order, butterfly=butterfly),
            REQUEST_SCHEMA,
        ),
        butterfly,
    )


def _split_by_block_range(
    df: DataFrame, block_col: str, n_blocks: int
) -> list[DataFrame]:
    return [
        df.where(f"{block_col} div {n_blocks // _NUM_PARTS + 1} = {part}")
        for part in range(_NUM_PARTS)
    ]


def _cogroup_with_replies(
    parts: list[DataFrame],
    replies: DataFrame,
    n_blocks: int,
    func: Callable,
    schema: str,
) -> list[DataFrame]:
    """Cogroup each part's blocks with their replies, apply ``func`` and delete the input scratch tables."""
    results = []
    totals = replies.select("node", "asker", "counts", "followers")
    for blocks, part_replies in zip(
        parts, _split_by_block_range(totals, "asker", n_blocks), strict=True
    ):
        cogrouped = group_round_robin(blocks, "block").cogroup(
            group_round_robin(part_replies, "asker")
        )
        results.append(
            scratch_table(
                cogrouped.applyInArrow(
                    lambda row, block_replies: func(row, block_replies), schema
                )
            )
        )
        delete_scratch_tables(blocks)
    delete_scratch_tables(replies)
    return results


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
    shard_ngrams: int = SHARD_NGRAMS,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is false or null.

    Tokens are the words, with A to Z lowercased, plus one end-of-text token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two log10
    probabilities of the text: ``base_score`` under the unigram model and ``score`` under the full model.

    Null or empty text has only the end-of-text token. Rows are not deduplicated by ID, so every duplicate
    counts. With no training data, every token has probability 1. ``block_bytes``, ``shard_ngrams``
    and ``max_fan`` bound per-task memory use and do not affect the result.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, got {order}")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        is_held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    blocks = texts.mapInArrow(
        partial(_build_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    stored_blocks = store_blocks(blocks)
    blocks, n_blocks, n_tokens = assign_block_ids(stored_blocks, "n_tokens")
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    butterfly = Butterfly.with_nodes(
        max(n_blocks, math.ceil(n_tokens / shard_ngrams), n_cores), max_fan
    )

    parts = _split_by_block_range(blocks, "block", n_blocks)
    discounts = ()
    for n in range(order, 1, -1):
        replies, stats = _exchange_ngram_counts(parts, n, butterfly)
        # Ney's leave-one-out discount estimate, smoothed to stay strictly between 0 and 1 for any corpus size.
        discounts = (
            (stats.n_once + 1) / (stats.n_once + 2 * stats.n_twice + 2),
            *discounts,
        )
        placeholder_columns = dict.fromkeys(
            (f"counts{n}", f"followers{n}", "elected_followers"), F.col("tokens")
        )
        update_block = partial(_apply_replies, order=n, butterfly=butterfly)
        parts = _cogroup_with_replies(
            parts,
            replies,
            n_blocks,
            update_block,
            parts[0].withColumns(placeholder_columns).schema.toDDL(),
        )
        delete_scratch_tables(stored_blocks)
    replies, stats = _exchange_ngram_counts(parts, 1, butterfly)
    score_block = partial(
        _score_block,
        butterfly=butterfly,
        model=SmoothingParams(stats.n_tokens, stats.n_types, discounts),
    )
    scores = reduce(
        DataFrame.union,
        _cogroup_with_replies(parts, replies, n_blocks, score_block, _SCORE_SCHEMA),
    )
    train_tokens = F.lit(stats.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
