import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import pytest

from hoodreach.llm import packing, queries
from hoodreach.llm.packing import chunk_documents, pack_pieces, build_packed_sequences
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def expected_pieces(rows, token_ids, capacity):
    for doc_id, text in rows:
        ids = token_ids(text)
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            ), tuple(chunk)


def count_sequences(placements, capacity):
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_lengths_df(spark, lengths):
    rows = [(i // 2, length, "extra") for i, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "kind int, length int, size string")


def test_packing_uses_best_fit_and_resolves_conflicts_by_rank(spark):
    placements = pack_pieces(
        make_lengths_df(spark, [70, 60, 55, 40, 38, 30]), 100
    ).collect()
    bins = {
        frozenset(
            row.length for row in placements if row.sequence_id == piece.sequence_id
        )
        for piece in placements
    }
    assert bins == {frozenset({70, 30}), frozenset({60, 40}), frozenset({55, 38})}


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: min(int(rng.lognormvariate(4, 1)) + 1, 512),
        lambda rng: rng.randint(1, 512),
        lambda rng: rng.choice([1, 1, 2]),
        lambda rng: 171,
    ],
    ids=["long-tailed", "uniform", "tiny", "just over a third"],
)
def test_packing_approximates_sequential_best_fit_in_bounded_supersteps(
    spark, configured, monkeypatch, draw
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    original_match, supersteps = packing._match, []
    monkeypatch.setattr(
        packing,
        "_match",
        lambda ranked_df: supersteps.append(1) or original_match(ranked_df),
    )
    rng = Random(0)
    lengths = [draw(rng) for _ in range(3000)]
    placements = pack_pieces(make_lengths_df(spark, lengths), 512).collect()
    assert Counter((row.kind, row.length) for row in placements) == Counter(
        (i // 2, n) for i, n in enumerate(lengths)
    )
    assert count_sequences(placements, 512) <= 1.01 * best_fit_decreasing(lengths, 512)
    assert len(supersteps) <= 10


def test_conservative_allocation_uses_fewer_sequences_without_tiny_pieces(spark):
    rng = Random(0)
    pieces_df = make_lengths_df(
        spark, [min(int(rng.lognormvariate(3.5, 0.8)) + 15, 512) for _ in range(3000)]
    )
    assert count_sequences(
        pack_pieces(pieces_df, 512, 0.7).collect(), 512
    ) < count_sequences(pack_pieces(pieces_df, 512).collect(), 512)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_lengths_df(
        spark, [Random(seed).randint(20, 90) for seed in range(100)]
    )
    assert_rows(
        pack_pieces(pieces_df.repartition(5), 100),
        pack_pieces(pieces_df.coalesce(1), 100).collect(),
    )


@pytest.mark.parametrize("length", [0, 101, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="not from 1 to 100"):
        pack_pieces(make_lengths_df(spark, [5, length]), 100)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, token_ids):
    actual = Counter()
    for sequence in build_packed_sequences(
        documents(spark, EDGE_CASE_ROWS), capacity=1000
    ).collect():
        assert (
            len(sequence.ids) == sum(piece.length for piece in sequence.pieces) <= 1000
        )
        actual.update(
            (p.doc_id, p.piece, tuple(sequence.ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    assert actual == Counter(
        (*piece[:2], piece[-1])
        for piece in expected_pieces(EDGE_CASE_ROWS, token_ids, 1000)
    )


def test_splits_only_documents_exceeding_capacity(spark):
    pieces_df = chunk_documents(
        documents(spark, [(1, "a a a"), (2, "a a a a"), (3, None)]), capacity=4
    )
    assert_rows(
        pieces_df.drop("ids_crc32"),
        [(1, 0, 0, 4), (2, 0, 0, 4), (2, 1, 4, 1), (3, 0, 0, 1)],
    )


def test_empty_input(spark):
    assert build_packed_sequences(documents(spark, [])).isEmpty()


def test_job_packs_all_pieces_with_near_optimal_sequence_count(
    spark, small_tables, stored_rows, token_ids
):
    placements_df = queries.best_fit_packing(spark, small_tables)
    expected = [piece[:-1] for piece in expected_pieces(stored_rows, token_ids, 4096)]
    assert_rows(placements_df.select(PIECE_COLUMNS), expected)
    assert (
        count_sequences(placements_df.collect(), 4096)
        <= best_fit_decreasing([piece[3] for piece in expected], 4096) + 1
    )
