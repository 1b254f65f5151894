"""Per-partition steps for matching a seed against all its earlier occurrences, using the words in its context.

An occurrence is a source if an alignment through the seed forms a passage that begins and ends with
``END_WORDS`` unchanged words. A window shorter than a passage cannot contain both ends. A copy therefore
skips the one such window that it shares with the most occurrences, such as a footer or a common fragment,
and looks up its remaining trigrams in an inverted index of the occurrences. This never misses a source.
"""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hoodreach.llm.chaining import PassageSearchConfig, align_chain, sliding_reduce
from hoodreach.llm.varint import to_binary_array, concat_binary_values
from hoodreach.llm.words import (
    Words,
    extend_hash,
    rebatch_by_size,
    lengths_to_offsets,
    positions_within_runs,
    rebatch_by_key,
)

# Among thousands of occurrences, some would match on two words by chance.
END_WORDS = 3

# Words are encoded as nonzero two-byte hashes. The original texts are aligned in a later step.
WORD_TYPE = np.dtype(np.uint16)

_PAIRS_AT_ONCE, _PAIRS_PER_STRIDE = 2**13, 2**20
_BITMAP_BITS = 2048
_CODE_BATCH_BYTES = 2**19


def context_radius(search: PassageSearchConfig) -> int:
    """Return how many words a minimum-length passage can extend on either side of a seed."""
    return search.min_words - search.seed_words


def code_words(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Encode the ``text`` of each ``doc`` as word ``codes``, which are cheaper to shuffle than the text."""
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"], lower=True)
        codes = to_binary_array(
            np.maximum(words.hashes().astype(WORD_TYPE), 1), words.first
        )
        yield pa.record_batch({"doc": batch["doc"], "codes": codes}).cast(schema)


def add_surroundings(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Explode the seed ``places`` of each ``doc`` into rows, slicing their context (``surroundings``) from ``codes``."""
    for batch in rebatch_by_size(batches, "codes", size=_CODE_BATCH_BYTES):
        occurrences = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        doc_offsets = lengths_to_offsets(
            pc.binary_length(batch["codes"]).to_numpy() // WORD_TYPE.itemsize
        )
        doc_idx = np.repeat(
            np.arange(batch.num_rows), batch["places"].value_lengths().to_numpy()
        )
        n_before = np.minimum(
            occurrences["position"].to_numpy(), context_radius(search)
        )
        starts = doc_offsets[doc_idx] + occurrences["position"].to_numpy() - n_before
        lengths = np.minimum(
            n_before + search.seed_words + context_radius(search),
            doc_offsets[doc_idx + 1] - starts,
        )
        codes = concat_binary_values(batch["codes"]).view(WORD_TYPE)[
            np.repeat(starts, lengths) + positions_within_runs(lengths)
        ]
        columns = dict(
            zip(occurrences.column_names, occurrences.columns, strict=True)
        ) | {
            "doc": batch["doc"].take(doc_idx),
            "n_before": n_before,
            "surroundings": to_binary_array(codes, lengths_to_offsets(lengths)),
        }
        yield pa.record_batch(columns).select(schema.names).cast(schema)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. ``np.unique`` is several times slower."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _build_context_matrix(
    holders: pa.RecordBatch, search: PassageSearchConfig
) -> np.ndarray:
    """Build a matrix with one context per row, aligned on the seed and zero-padded beyond the ends of the text."""
    starts = context_radius(search) - holders["n_before"].to_numpy()[:, None]
    ends = (
        starts
        + pc.binary_length(holders["surroundings"]).to_numpy()[:, None]
        // WORD_TYPE.itemsize
    )
    columns = np.arange(2 * context_radius(search) + search.seed_words)
    words = np.zeros((holders.num_rows, len(columns)), WORD_TYPE)
    words[(starts <= columns) & (columns < ends)] = concat_binary_values(
        holders["surroundings"]
    ).view(WORD_TYPE)
    return words


class _TrigramLookups(NamedTuple):
    """Sorted posting lists, ``holders[start:end]``, of earlier occurrences with each trigram a ``copy`` looks up."""

    copy: np.ndarray
    start: np.ndarray
    end: np.ndarray
    holders: np.ndarray


def _look_up_trigrams(
    holders: pa.RecordBatch, words: np.ndarray, search: PassageSearchConfig
) -> _TrigramLookups:
    (n_rows, width), cells, doc_hashes = (
        words.shape,
        holders["cell"].to_numpy(),
        holders["owner"].to_numpy(),
    )
    n_trigrams = width - END_WORDS + 1
    trigrams = sum(
        words[:, i : i + n_trigrams].astype(np.uint64) << 16 * i
        for i in range(END_WORDS)
    )
    row, column = np.nonzero((words[:, :n_trigrams] > 0) & (words[:, -n_trigrams:] > 0))
    key, _ = pd.factorize(
        extend_hash(cells.view(np.uint64)[row], trigrams[row, column])
    )
    is_repeated = (np.bincount(key) > 1)[key]
    row = row[is_repeated]
    column = column[is_repeated]
    key = key[is_repeated] * n_rows
    index = _sorted_unique(
        (key + row)[holders["is_source"].to_numpy(zero_copy_only=False)[row]]
    )

    is_doc_start = np.append(
        True, (cells[1:] != cells[:-1]) | (doc_hashes[1:] != doc_hashes[:-1])
    )
    doc_first_row = np.maximum.accumulate(np.arange(n_rows) * is_doc_start)
    start = np.searchsorted(index, key)
    end = np.searchsorted(index, key + doc_first_row[row])
    lookup_cost = np.zeros((n_rows, n_trigrams + 1), np.int64)
    lookup_cost[row, column + 1] = end - start
    lookup_cost = lookup_cost.cumsum(axis=1)
    window_size = search.min_words - END_WORDS
    skip_start = (
        lookup_cost[:, window_size:] - lookup_cost[:, : n_trigrams + 1 - window_size]
    ).argmax(axis=1)[row]
    needs_lookup = holders["is_open"].to_numpy(zero_copy_only=False)[row] & (
        start < end
    )
    needs_lookup &= (column < skip_start) | (column >= skip_start + window_size)
    return _TrigramLookups(
        row[needs_lookup], start[needs_lookup], end[needs_lookup], index % n_rows
    )


def _build_bigram_bitmaps(words: np.ndarray) -> np.ndarray:
    """Build a bitmap per row, with a bit set for the hash of each bigram."""
    row, column = np.nonzero((words[:, :-1] > 0) & (words[:, 1:] > 0))
    is_set = np.zeros((len(words), _BITMAP_BITS), bool)
    is_set[
        row,
        (words[:, :-1] * WORD_TYPE.type(31) + words[:, 1:])[row, column] % _BITMAP_BITS,
    ] = True
    return np.packbits(is_set, axis=1).view(np.uint64)


def _may_align(
    left: np.ndarray, right: np.ndarray, search: PassageSearchConfig, edit_rate: float
) -> np.ndarray:
    """Return False where a ``left`` row cannot contain a passage from ``right`` within ``edit_rate`` edits per word.

    Both ends of a passage must match at a nearby position in the other text, and each word with no
    nearby match costs an edit.
    """
    width = left.shape[1]
    max_edits = int(search.max_edit_share * left.shape[1])
    left = left.T.copy()
    right = np.pad(right.T.copy(), ((max_edits, max_edits), (0, 0)))
    is_word = left > 0
    has_nearby_match = np.zeros(left.shape, bool)
    is_anchor = has_nearby_match[END_WORDS - 1 :].copy()
    for shift in range(2 * max_edits + 1):
        is_match = (left == right[shift : shift + width]) & is_word
        has_nearby_match |= is_match
        is_anchor |= sliding_reduce(np.logical_and, is_match, END_WORDS)
    edit_budget = np.zeros((width + 1, left.shape[1]), np.float32)
    np.cumsum(np.float32(edit_rate) - ~has_nearby_match, axis=0, out=edit_budget[1:])
    start_budget = np.minimum.accumulate(
        np.where(is_anchor, edit_budget[:-END_WORDS], np.inf)
    )
    end_budget = np.where(is_anchor, edit_budget[END_WORDS:], -np.inf)[
        search.min_words - END_WORDS :
    ]
    return (end_budget + 0.01 > start_budget[: len(end_budget)]).any(axis=0)


def _find_earliest_sources(
    holders: pa.RecordBatch, search: PassageSearchConfig
) -> np.ndarray:
    """Return the index of each row's earliest source, or the row count if it has none."""
    n_rows = holders.num_rows
    n_before = holders["n_before"].to_pylist()
    words = _build_context_matrix(holders, search)
    strict_search = replace(search, end_words=max(search.end_words, END_WORDS))

    def is_source(copy_row: int, source_row: int) -> bool:
        copy_words, source_words = (
            words[row][words[row] > 0].tolist() for row in (copy_row, source_row)
        )
        return any(
            align_chain(
                copy_words,
                source_words,
                [(n_before[copy_row], n_before[source_row])],
                strict_search,
            )
        )

    # An edit breaks at most two of a passage's bigrams.
    max_edit_rate = search.max_edit_share
    min_intact_bigrams = int(search.min_words * (1 - 2 * max_edit_rate)) - 1
    bitmaps = _build_bigram_bitmaps(words)
    max_missing_bigrams = np.count_nonzero(words, axis=1) - 1 - min_intact_bigrams

    def prefilter_pairs(
        copies: np.ndarray, sources: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        candidates = np.flatnonzero(
            np.bitwise_count(bitmaps[copies] & ~bitmaps[sources]).sum(axis=1)
            <= max_missing_bigrams[copies]
        )
        # The source may be shorter than the copy by as many words as there are edits.
        for left, right, edit_rate in (
            (copies, sources, max_edit_rate),
            (sources, copies, max_edit_rate / (1 - max_edit_rate)),
        ):
            candidates = (
                candidates[
                    _may_align(
                        words[left[candidates]],
                        words[right[candidates]],
                        search,
                        edit_rate,
                    )
                ]
                if candidates.size
                else candidates
            )
        return zip(
            copies[candidates].tolist(), sources[candidates].tolist(), strict=True
        )

    copy_rows, start, end, postings = _look_up_trigrams(holders, words, search)
    earliest_source = np.full(n_rows, n_rows)
    last_rejected = np.full(n_rows, n_rows)
    stride = 1
    while len(copy_rows):
        n_next = np.minimum(end - start, stride)
        pairs = _sorted_unique(
            np.repeat(copy_rows, n_next) * n_rows
            + postings[np.repeat(start, n_next) + positions_within_runs(n_next)]
        )
        for offset in range(0, len(pairs), _PAIRS_AT_ONCE):
            for copy_row, source_row in prefilter_pairs(
                *np.divmod(pairs[offset : offset + _PAIRS_AT_ONCE], n_rows)
            ):
                if last_rejected[copy_row] != source_row < earliest_source[copy_row]:
                    (
                        earliest_source
                        if is_source(copy_row, source_row)
                        else last_rejected
                    )[copy_row] = source_row
        start = start + n_next
        is_active = (start < end) & (
            postings.take(start, mode="clip") < earliest_source[copy_rows]
        )
        copy_rows = copy_rows[is_active]
        start = start[is_active]
        end = end[is_active]
        stride = min(4 * stride, 1 + _PAIRS_PER_STRIDE // max(len(copy_rows), 1))
    return earliest_source


def _drop_duplicate_contexts(holders: pa.RecordBatch) -> pa.RecordBatch:
    """Keep all uncovered (``is_open``) occurrences, and deduplicate the rest to the first per cell and context."""
    dedup_keys = holders.select(
        ["cell", "is_open", "n_before", "surroundings"]
    ).to_pandas(use_threads=False)
    return holders.filter((dedup_keys["is_open"] | ~dedup_keys.duplicated()).to_numpy())


def pick_sources(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Match each uncovered ``place`` to its earliest ``source`` in the cell, omitting those with none.

    The input occurrences must be sorted by ``cell`` and ``place``.
    """
    for occurrences in map(_drop_duplicate_contexts, rebatch_by_key(batches, "cell")):
        sources = _find_earliest_sources(occurrences, search)
        locations = occurrences["place"]
        copies = np.flatnonzero(sources < occurrences.num_rows)
        yield pa.record_batch(
            {"place": locations.take(copies), "source": locations.take(sources[copies])}
        )
