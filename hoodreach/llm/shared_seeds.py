"""Find seeds that occur more than once, without materializing a row for every seed.

Most seeds are unique, so they stay packed in blocks while their counts are aggregated (see ``count_exchange``).
Only repeated seeds are unpacked for the downstream joins.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hoodreach.llm import varint
from hoodreach.llm.block_store import assign_block_ids, store_blocks
from hoodreach.llm.count_exchange import (
    REQUEST_SCHEMA,
    Butterfly,
    group_round_robin,
    exchange_counts,
)
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

BLOCK_SEEDS = 200_000


def _recode_integer_columns(
    table: pa.Table, recode: Callable[[np.ndarray], np.ndarray]
) -> pa.Table:
    """Apply ``recode`` to each integer column of the table."""
    for i, field in enumerate(table.schema):
        if pa.types.is_integer(field.type):
            table = table.set_column(
                i, field, pa.array(recode(table[i].to_numpy()), field.type)
            )
    return table


def _serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    occurrences = pa.concat_batches(batches)
    sink = pa.BufferOutputStream()
    # Delta-encode the positions: their small increments compress far better than the absolute values.
    locations = _recode_integer_columns(
        pa.table(occurrences.drop_columns("seed")), partial(np.diff, prepend=0)
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, locations.schema, options=options) as stream:
        stream.write(locations)
    seeds = occurrences["seed"].to_numpy().tobytes()
    return pa.record_batch(
        {
            "n_seeds": [len(occurrences)],
            "seeds": [seeds],
            "places": [sink.getvalue().to_pybytes()],
        }
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], pick: Callable
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, pick(batches)):
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_SEEDS:
            yield _serialize_block(buffer)
            buffer = []
    if buffer:
        yield _serialize_block(buffer)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], butterfly: Butterfly
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, seeds in zip(
            batch["block"].to_pylist(), batch["seeds"], strict=True
        ):
            codes, distinct_seeds = pd.factorize(
                np.frombuffer(seeds.as_py(), np.uint64)
            )
            send_order = butterfly.sending_order(distinct_seeds)
            yield butterfly.requests(
                block_id,
                distinct_seeds[send_order],
                np.bincount(codes)[send_order],
                None,
            )


def _filter_repeated_seeds(
    block: pa.Table, replies: pa.Table, butterfly: Butterfly
) -> pa.Table:
    seeds = np.frombuffer(block["seeds"][0].as_py(), np.uint64)
    codes, distinct_seeds = pd.factorize(seeds)
    counts = np.empty(len(distinct_seeds), np.int64)
    counts[butterfly.sending_order(distinct_seeds)] = (
        varint.decode(replies.sort_by("node")["counts"]) >> 1
    )
    occurrences = _recode_integer_columns(
        pa.ipc.open_stream(block["places"][0].as_py()).read_all(), np.cumsum
    )
    n_occurrences = counts[codes]
    occurrences = occurrences.add_column(
        0, "seed", [seeds.view(np.int64)]
    ).append_column("n_places", [n_occurrences])
    return occurrences.filter(n_occurrences > 1)


def find_shared_seeds(texts: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Run ``pick`` per partition and return a scratch table of the rows whose first column, ``seed``, is repeated.

    An added column, ``n_places``, holds the number of rows with that seed.
    """
    schema = f"{schema}, n_places bigint"
    stored = store_blocks(
        texts.mapInArrow(
            partial(_build_blocks, pick=pick),
            "n_seeds long, seeds binary, places binary",
        )
    )
    blocks, n_blocks, _ = assign_block_ids(stored, "n_seeds")
    butterfly = Butterfly.with_nodes(max(n_blocks, 1))
    requests = blocks.select("block", "seeds").mapInArrow(
        partial(_build_count_requests, butterfly=butterfly), REQUEST_SCHEMA
    )
    replies, _ = exchange_counts(requests, butterfly)
    cogrouped = group_round_robin(blocks, "block").cogroup(
        group_round_robin(replies.select("node", "asker", "counts"), "asker")
    )
    shared = scratch_table(
        cogrouped.applyInArrow(
            lambda block, block_replies: _filter_repeated_seeds(
                block, block_replies, butterfly
            ),
            schema,
        )
    )
    delete_scratch_tables(stored, replies)
    return shared
