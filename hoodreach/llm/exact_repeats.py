"""Executor-side steps for finding all exact duplicate passages by comparing spans of ``min_words`` consecutive words.

A span's long seed is its minimizer: the minimum hash over its n-grams of half that length. The seed
depends only on the span's words, so equal spans have equal seeds. Adjacent spans with the same seed form
a stretch, and only stretches whose seed occurs in multiple documents need to be compared span by span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hoodreach.llm.chaining import PassageSearchConfig, sliding_reduce
from hoodreach.llm.words import (
    Words,
    extend_hash,
    rebatch_by_size,
    positions_within_runs,
)


def pick_stretches(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Map ``doc`` and ``text`` to one row per stretch, with its ``seed`` and word range [``start``, ``end``)."""
    seed_words = (search.min_words + 1) // 2
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"], lower=True)
        if len(words.starts) < search.min_words:
            continue
        doc_offsets = words.first
        ngram_hashes = sliding_reduce(extend_hash, words.hashes(), seed_words)
        seeds = sliding_reduce(
            np.minimum, ngram_hashes, search.min_words - seed_words + 1
        )
        seed_changes = np.flatnonzero(seeds[1:] != seeds[:-1]) + 1
        starts = np.union1d(seed_changes, doc_offsets[doc_offsets < len(seeds)])
        doc_idx = np.searchsorted(doc_offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(seeds)) + search.min_words - 1,
            doc_offsets[doc_idx + 1],
        )
        has_min_words = ends - starts >= search.min_words
        starts = starts[has_min_words]
        ends = ends[has_min_words]
        doc_idx = doc_idx[has_min_words]
        columns = [
            seeds[starts].view(np.int64),
            batch["doc"].take(doc_idx),
            starts - doc_offsets[doc_idx],
            ends - doc_offsets[doc_idx],
        ]
        yield pa.record_batch(columns, names=schema.names).cast(schema)


def hash_spans(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Map ``doc``, ``text`` and selected ``stretches`` to the hash and ``position`` of each span in those stretches."""
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"], lower=True)
        hashes = sliding_reduce(extend_hash, words.hashes(), search.min_words).view(
            np.int64
        )
        starts, ends, is_open = batch["stretches"].flatten().flatten()
        n_spans = ends.to_numpy() - starts.to_numpy() - search.min_words + 1
        stretch_idx = np.repeat(np.arange(len(n_spans)), n_spans)
        doc_idx = np.repeat(
            np.arange(batch.num_rows), batch["stretches"].value_lengths().to_numpy()
        )[stretch_idx]
        positions = starts.to_numpy()[stretch_idx] + positions_within_runs(n_spans)
        columns = [
            hashes[words.first[doc_idx] + positions],
            batch["doc"].take(doc_idx),
            positions,
            is_open.take(stretch_idx),
        ]
        yield pa.record_batch(columns, names=schema.names).cast(schema)


def _select_minimal_cover(
    starts: np.ndarray, ends: np.ndarray, covered: list[dict]
) -> Iterator[int]:
    """Yield the indices of the fewest passages that cover all passage words outside ``covered``.

    Both ``starts`` and ``ends`` must be in ascending order.
    """
    is_uncovered = np.zeros(ends[-1], bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        is_uncovered[start:end] = True
    for span in covered:
        is_uncovered[span["start"] : span["end"]] = False
    uncovered = np.flatnonzero(is_uncovered)
    cursor = 0
    while cursor < len(uncovered):
        furthest_idx = np.searchsorted(starts, uncovered[cursor], side="right") - 1
        yield furthest_idx
        cursor = np.searchsorted(uncovered, ends[furthest_idx])


def join_spans(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge each ``doc``'s sorted span ``matches`` into passages containing every matched word not yet ``covered``."""
    for batch in batches:
        rows = []
        for doc, matches, covered in zip(
            batch["doc"].to_pylist(), batch["matches"], batch["covered"], strict=True
        ):
            doc_pos, source_pos, *source_key = matches.values.flatten()
            doc_pos, source_pos = (
                positions.to_numpy().astype(np.int64)
                for positions in (doc_pos, source_pos)
            )
            source_codes = [
                field.dictionary_encode(null_encoding="encode").indices.to_numpy()
                for field in source_key
            ]
            extends_previous = (np.diff(doc_pos) <= search.min_words) & ~np.diff(
                [source_pos - doc_pos, *source_codes]
            ).any(axis=0)
            run_starts = np.flatnonzero(np.append(True, ~extends_previous))
            starts = doc_pos[run_starts]
            ends = doc_pos[np.append(~extends_previous, True)] + search.min_words
            for i in _select_minimal_cover(starts, ends, covered.as_py() or []):
                rows.append(
                    {
                        "doc": doc,
                        "start": starts[i],
                        "end": ends[i],
                        "source_id": source_key[0][run_starts[i]].as_py(),
                        "source_start": source_pos[run_starts[i]],
                        "source_end": source_pos[run_starts[i]] + ends[i] - starts[i],
                        "edits": 0,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)
