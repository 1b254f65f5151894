"""Distributed aggregation of per-block counts by hashed key, with the totals returned to each block.

Keys are shuffled in packed rows. An all-to-all exchange between blocks and shards would make the row
count quadratic in the corpus size, and each shard would receive rows from all blocks at once. The
exchange therefore uses a butterfly network: a node ID has one digit per level, and each level replaces
one digit with the corresponding digit of the key's hash. Each node receives from about ``fan`` nodes,
sums counts by key and sends to ``fan`` nodes, regardless of the number of blocks or key skew. The
totals are returned along the same paths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from hoodreach.llm import varint
from hoodreach.llm.words import lengths_to_offsets
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

# Two levels support a quarter of a million blocks, and three support over a hundred million.
MAX_FANOUT = 512

REQUEST_SCHEMA = "node int, asker int, hashes binary, counts binary, followers binary"
_RELAY_SCHEMA = f"{REQUEST_SCHEMA}, n_asked bigint, places binary"
_REPLY_SCHEMA = "node int, asker int, counts binary, followers binary"
_STATS_COLUMNS = ("n_tokens", "n_types", "n_once", "n_twice")


@dataclass(frozen=True)
class Butterfly:
    """Butterfly network with ``depth`` levels of ``fan ** depth`` nodes each. Last-level nodes are the shards."""

    fan: int
    depth: int

    @classmethod
    def with_nodes(cls, n_nodes: int, max_fan: int = MAX_FANOUT) -> "Butterfly":
        if max_fan < 2:
            raise ValueError(f"a node must speak to at least two others, got {max_fan}")
        depth = next(depth for depth in range(1, 64) if max_fan**depth >= n_nodes)
        return cls(min(math.ceil(n_nodes ** (1 / depth)), max_fan), depth)

    def _digits(self, hashes: np.ndarray, level: int) -> np.ndarray:
        return (hashes // np.uint64(self.fan**level) % np.uint64(self.fan)).astype(
            np.min_scalar_type(self.fan)
        )

    def sending_order(self, hashes: np.ndarray, level: int = 0) -> np.ndarray:
        """Return the indices that sort keys by destination node. Replies sorted by node have the same order."""
        return np.argsort(self._digits(hashes, level), kind="stable")

    def requests(
        self,
        asker: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        followers: np.ndarray | None,
        level: int = 0,
    ) -> pa.RecordBatch:
        """Build the ``REQUEST_SCHEMA`` rows for a block or a previous-level node. Keys must be in ``sending_order``.

        Block IDs should be nearly contiguous, because they determine which blocks share nodes.
        """
        digits = self._digits(hashes, level).astype(np.int64)
        stride = self.fan**level
        offsets = np.flatnonzero(np.diff(digits, prepend=-1, append=-1))
        address = asker % self.fan**self.depth
        nulls = pa.nulls(len(offsets) - 1, pa.binary())
        return pa.record_batch(
            {
                "node": (
                    address
                    + (digits[offsets[:-1]] - address // stride % self.fan) * stride
                ).astype(np.int32),
                "asker": np.full(len(nulls), asker, np.int32),
                "hashes": varint.to_binary_array(hashes, offsets),
                "counts": varint.encode(counts, offsets),
                "followers": (
                    nulls if followers is None else varint.encode(followers, offsets)
                ),
            }
        )


class _RequestTotals:
    """One node's requests aggregated by key: the distinct ``hashes``, their sums, and each entry's ``key`` index."""

    def __init__(self, requests: pa.Table) -> None:
        # Sort so that a retried task assigns the same key indices and elects the same requesters.
        self.requests = requests = requests.sort_by("asker")
        self.offsets = lengths_to_offsets(
            pc.binary_length(requests["hashes"]).to_numpy() // 8
        )
        self.key, self.hashes = pd.factorize(
            varint.concat_binary_values(requests["hashes"]).view(np.uint64)
        )
        self.counts, self.followers = (
            (
                None
                if requests[name].null_count
                else np.bincount(self.key, varint.decode(requests[name])).astype(
                    np.int64
                )
            )
            for name in ("counts", "followers")
        )


def _build_replies(
    requests: pa.Table,
    offsets: np.ndarray,
    counts: np.ndarray,
    followers: np.ndarray | None,
) -> dict:
    return {
        "node": requests["node"],
        "asker": requests["asker"],
        "counts": varint.encode(counts, offsets),
        "followers": (
            pa.nulls(requests.num_rows, pa.binary())
            if followers is None
            else varint.encode(followers, offsets)
        ),
    }


def _forward_requests(requests: pa.Table, butterfly: Butterfly, level: int) -> pa.Table:
    """Build a node's next-level requests, plus routing rows mapping incoming keys to outgoing indices (``places``)."""
    totals = _RequestTotals(requests)
    send_order = butterfly.sending_order(totals.hashes, level)
    positions = np.empty_like(send_order)
    positions[send_order] = np.arange(len(send_order))
    followers = None if totals.followers is None else totals.followers[send_order]
    outgoing = butterfly.requests(
        requests["node"][0].as_py(),
        totals.hashes[send_order],
        totals.counts[send_order],
        followers,
        level,
    )
    routing = totals.requests.select(["node", "asker"]).append_column(
        "n_asked", [np.diff(totals.offsets)]
    )
    routing = routing.append_column(
        "places", varint.encode(positions[totals.key], totals.offsets)
    )
    return pa.concat_tables([pa.table(outgoing), routing], promote_options="default")


def _answer_requests(requests: pa.Table) -> pa.Table:
    """Return a shard's totals for each requester, with that requester's contribution to ``_STATS_COLUMNS``."""
    totals = _RequestTotals(requests)
    counts = totals.counts[totals.key]
    elected_counts = counts * (
        np.diff(np.maximum.accumulate(totals.key), prepend=-1) > 0
    )
    followers = None if totals.followers is None else totals.followers[totals.key]
    stats = {
        "n_tokens": elected_counts,
        "n_types": elected_counts > 0,
        "n_once": elected_counts == 1,
        "n_twice": elected_counts == 2,
    }
    return pa.table(
        _build_replies(
            totals.requests,
            totals.offsets,
            counts << 1 | (elected_counts > 0),
            followers,
        )
        | {
            name: np.add.reduceat(values, totals.offsets[:-1], dtype=np.int64)
            for name, values in stats.items()
        }
    )


def _propagate_replies(kept: pa.Table, replies: pa.Table) -> pa.Table:
    """Route a node's incoming replies back to its requesters, using the routing rows in ``kept``.

    For each key the node was elected for, it elects one of its own requesters.
    """
    kept = kept.sort_by("asker")
    replies = replies.sort_by("node")
    positions = varint.decode(kept["places"])
    totals = varint.decode(replies["counts"])
    last_occurrence = np.empty_like(totals)
    last_occurrence[positions] = np.arange(len(positions))
    counts = totals[positions] & ~1
    counts[last_occurrence] = totals
    followers = (
        None
        if replies["followers"].null_count
        else varint.decode(replies["followers"])[positions]
    )
    return pa.table(
        _build_replies(
            kept, lengths_to_offsets(kept["n_asked"].to_numpy()), counts, followers
        )
    )


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by an integer ID, partitioning round-robin. Groups are large, so hash partitioning would cause skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, id_col).groupBy(id_col)


def _relay_requests(requests: DataFrame, butterfly: Butterfly, level: int) -> DataFrame:
    return group_round_robin(requests, "node").applyInArrow(
        lambda incoming: _forward_requests(incoming, butterfly, level), _RELAY_SCHEMA
    )


def exchange_counts(requests: DataFrame, butterfly: Butterfly) -> tuple[DataFrame, Row]:
    """Return one reply per ``REQUEST_SCHEMA`` row, and ``_STATS_COLUMNS`` over all keys with a nonzero count.

    A reply holds the total ``counts`` and ``followers`` in request order. Counts are shifted left by one
    bit. For each key with a nonzero count, the low bit is set for exactly one block, the elected one.
    """
    relays = []
    for level in range(1, butterfly.depth):
        relays.append(scratch_table(_relay_requests(requests, butterfly, level)))
        requests = relays[-1].where("n_asked IS NULL").select(*requests.columns)
    shard_reply_schema = _REPLY_SCHEMA + "".join(
        f", {name} bigint" for name in _STATS_COLUMNS
    )
    replies = scratch_table(
        group_round_robin(requests, "node").applyInArrow(
            _answer_requests, shard_reply_schema
        )
    )
    stats = replies.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _STATS_COLUMNS]
    ).first()
    for relay in reversed(relays):
        routing = relay.where("n_asked IS NOT NULL").select(
            "node", "asker", "n_asked", "places"
        )
        cogrouped = group_round_robin(routing, "node").cogroup(
            group_round_robin(replies, "asker")
        )
        previous_replies = replies
        replies = scratch_table(
            cogrouped.applyInArrow(_propagate_replies, _REPLY_SCHEMA)
        )
        delete_scratch_tables(relay, previous_replies)
    return replies, stats
