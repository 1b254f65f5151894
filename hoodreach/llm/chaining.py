"""Executor-side steps of fuzzy passage matching: seed selection, anchor chaining and chain alignment."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoodreach.llm.words import (
    Words,
    extend_hash,
    hash_ngrams,
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
)

# Number of matching words needed to offset one edit when extending an alignment.
_EDIT_PENALTY = 3

_ANCHOR_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and search parameters for near-duplicate passages. All lengths are in words.

    A passage has at least ``min_words`` in both texts and at most ``max_edit_share`` edits per word. It
    begins and ends with ``end_words`` matching words, and allows at most ``max_edit_run`` edits between
    runs of ``end_words`` matching words.

    A seed is an n-gram of ``seed_words`` words whose middle word has the smallest hash (Edgar,
    "Syncmers", 2021), so edits outside a seed do not affect its selection. A seed that repeats within
    ``window`` words indicates periodic text. ``max_gap`` limits both the distance between chained seeds
    and how far a chain is extended. Longer seeds produce fewer spurious matches but miss more of the
    heavily edited passages.
    """

    min_words: int = 50
    seed_words: int = 5
    window: int = 12
    max_gap: int = 64
    max_edit_run: int = 8
    max_edit_share: float = 0.2
    end_words: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.end_words <= self.seed_words
            and 3 <= self.seed_words <= self.min_words
            and self.window > 0
        ):
            raise ValueError(
                f"a seed needs three words, and must hold an end and fit in a passage, got {self}"
            )
        if not 0 <= self.max_edit_share < 0.5:
            raise ValueError(f"most words of a passage must be unchanged, got {self}")
        if (
            self.max_gap < self.min_words - self.seed_words
            or self.max_gap < self.window
        ):
            raise ValueError(
                f"max_gap must reach from any seed of a shortest passage to its ends, got {self}"
            )


def sliding_reduce(combine: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values (min, max or hash) by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _downsample_repeated_seeds(
    positions: np.ndarray,
    seeds: np.ndarray,
    row_indices: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, ...]:
    """Keep one occurrence per window of a closely repeating seed, and mix the window number into its hash.

    In periodic text, every position would otherwise be a seed matching the same source position. With the
    window number, the matches form collinear chains, and each part of a run matches the earliest run long
    enough to contain it.
    """
    order = np.argsort(seeds, kind="stable")
    positions = positions[order]
    seeds = seeds[order]
    row_indices = row_indices[order]
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (
        (seeds[1:] != seeds[:-1])
        | (row_indices[1:] != row_indices[:-1])
        | (np.diff(positions) > search.window)
    )
    window_no = (
        positions - positions[is_run_start][np.cumsum(is_run_start) - 1]
    ) // search.window
    keep_mask = is_run_start | (np.diff(window_no, prepend=0) != 0)
    text_order = np.argsort(order[keep_mask])
    return (
        positions[keep_mask][text_order],
        extend_hash(seeds[keep_mask], window_no[keep_mask].view(np.uint64))[text_order],
    )


def pick_seeds(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Map ``doc`` and ``text`` to one row per ``seed``, with its word ``position`` and the byte range for extension."""
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"], lower=True)
        doc_offsets, hashes = words.first, words.hashes()
        if len(hashes) < search.seed_words:
            continue
        ngram_hashes = hash_ngrams(hashes, search.seed_words)
        word_to_row = np.repeat(np.arange(batch.num_rows), np.diff(doc_offsets))
        is_seed = (
            sliding_reduce(np.minimum, hashes, search.seed_words)
            == hashes[search.seed_words // 2 :][: len(ngram_hashes)]
        )
        positions = np.flatnonzero(
            is_seed
            & (word_to_row[: len(ngram_hashes)] == word_to_row[-len(ngram_hashes) :])
        )
        positions, seeds = _downsample_repeated_seeds(
            positions, ngram_hashes[positions], word_to_row[positions], search
        )
        row_indices = word_to_row[positions]
        first_word = np.maximum(positions - search.max_gap, doc_offsets[row_indices])
        last_word = (
            np.minimum(
                positions + search.seed_words + search.max_gap,
                doc_offsets[row_indices + 1],
            )
            - 1
        )
        yield pa.record_batch(
            {
                "seed": seeds.view(np.int64),
                "doc": batch["doc"].take(row_indices),
                "position": positions - doc_offsets[row_indices],
                "from_byte": words.starts[first_word] - words.text_starts[row_indices],
                "to_byte": words.ends[last_word] - words.text_starts[row_indices],
            }
        ).cast(schema)


def compute_chain_scores(
    anchors: Sequence[tuple[int, int]], reward: int
) -> tuple[list[int], list[int]]:
    """Return the best score of a chain ending at each anchor, and the anchor's predecessor in that chain.

    ``anchors`` are sorted ``(position, source position)`` pairs, and a chain increases in both coordinates.
    Each anchor adds ``reward`` to the score, and each word advanced in either text costs 1. This gap cost
    separates into one term per endpoint, so the best predecessor is a prefix maximum over source
    positions, which a Fenwick tree finds in O(log n).
    """
    source_positions = sorted({source_pos for _, source_pos in anchors})
    tree = [(0, -1)] * (len(source_positions) + 1)
    scores, predecessors, n_inserted = [], [], 0
    for pos, source_pos in anchors:
        while anchors[n_inserted][0] < pos:
            entry = (scores[n_inserted] + sum(anchors[n_inserted]), n_inserted)
            node = bisect_right(source_positions, anchors[n_inserted][1])
            while node < len(tree) and tree[node] < entry:
                tree[node] = entry
                node += node & -node
            n_inserted += 1
        best = (pos + source_pos, -1)
        node = bisect_left(source_positions, source_pos)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        scores.append(best[0] - pos - source_pos + reward)
        predecessors.append(best[1])
    return scores, predecessors


def find_collinear_chains(
    anchors: Sequence[tuple[int, int]], max_gap: int
) -> Iterator[list[int]]:
    """Group sorted anchors into chains of indices, highest score first. A gap over ``max_gap`` ends a chain."""
    scores, predecessors = compute_chain_scores(anchors, 2 * max_gap)
    is_unassigned = [True] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and is_unassigned[index]:
            is_unassigned[index] = False
            chain.append(index)
            (pos, source_pos), index = anchors[index], predecessors[index]
            if max(pos - anchors[index][0], source_pos - anchors[index][1]) > max_gap:
                break
        if chain:
            yield chain[::-1]


def _chain_anchors_by_source(
    anchors: pa.StructArray, row_indices: np.ndarray, max_gap: int, min_span: int
) -> Iterator[list[int]]:
    """Yield chains of anchor indices for each pair of input row and source document.

    Consecutive anchors on the same diagonal chain identically, so only the endpoints of each segment are used.
    """
    positions, source_positions = (
        anchors.field(name).to_numpy() for name in ("position", "source_position")
    )
    source_codes = (
        anchors.field(name).dictionary_encode("encode").indices
        for name in ("source_id", "source_digest")
    )
    group_keys = np.array([*(codes.to_numpy() for codes in source_codes), row_indices])
    order = np.lexsort(group_keys)
    is_group_boundary = np.diff(group_keys[:, order]).any(axis=0)
    is_segment_boundary = is_group_boundary | np.diff(
        [positions[order] // (max_gap // 2), (source_positions - positions)[order]]
    ).any(axis=0)
    is_endpoint = np.append(True, is_segment_boundary) | np.append(
        is_segment_boundary, True
    )
    order = order[is_endpoint]
    group_starts = np.flatnonzero(np.append(True, is_group_boundary)[is_endpoint])
    pairs = list(
        zip(positions[order].tolist(), source_positions[order].tolist(), strict=True)
    )
    anchor_indices = order.tolist()
    for start, end in pairwise([*group_starts.tolist(), len(pairs)]):
        if pairs[end - 1][0] - pairs[start][0] >= min_span:
            for chain in find_collinear_chains(pairs[start:end], max_gap):
                if pairs[start + chain[-1]][0] - pairs[start + chain[0]][0] >= min_span:
                    yield [anchor_indices[start + i] for i in chain]


def _to_struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def chain_anchors(
    batches: Iterator[pa.RecordBatch],
    search: PassageSearchConfig,
    schema: pa.Schema,
    min_span: int,
) -> Iterator[pa.RecordBatch]:
    """Map ``doc`` and its sorted ``anchors`` to chains of at least ``min_span`` words, with both texts' byte ranges."""
    for input_batch in batches:
        for batch in split_by_size(
            input_batch,
            input_batch["anchors"].value_lengths().to_numpy(),
            _ANCHOR_BATCH_SIZE,
        ):
            anchors = batch["anchors"].flatten()
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["anchors"].value_lengths().to_numpy()
            )
            chains = list(
                _chain_anchors_by_source(anchors, row_indices, search.max_gap, min_span)
            )
            offsets, anchor_indices = lengths_to_offsets(
                list(map(len, chains))
            ), np.array([i for chain in chains for i in chain], int)
            get_first, get_last, get_all = (
                anchors.take(indices).field
                for indices in (
                    anchor_indices[offsets[:-1]],
                    anchor_indices[offsets[1:] - 1],
                    anchor_indices,
                )
            )
            source_doc = _to_struct_array(
                doc_id=get_first("source_id"), digest=get_first("source_digest")
            )
            docs_by_prefix = {
                "": batch["doc"].take(row_indices[anchor_indices[offsets[:-1]]]),
                "source_": source_doc,
            }
            excerpts = [
                _to_struct_array(
                    doc=doc,
                    from_byte=get_first(f"{prefix}from_byte"),
                    to_byte=get_last(f"{prefix}to_byte"),
                )
                for prefix, doc in docs_by_prefix.items()
            ]
            positions = [
                to_list_array(offsets, get_all(f"{prefix}position"))
                for prefix in docs_by_prefix
            ]
            yield pa.record_batch([*excerpts, *positions], names=schema.names).cast(
                schema
            )


def _iter_wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest position reached in ``words`` on each diagonal after 0, 1, 2, ... edits (Ukkonen, 1985).

    On diagonal ``d``, position ``i`` of ``words`` aligns with position ``i + d`` of ``source``.
    """
    wavefront, n_words, n_source = {0: 0}, len(words), len(source)
    while wavefront:
        for diagonal, pos in wavefront.items():
            while (
                pos < n_words
                and pos + diagonal < n_source
                and words[pos] == source[pos + diagonal]
            ):
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        next_wavefront = {
            diagonal: pos + 1
            for diagonal, pos in wavefront.items()
            if pos < n_words and pos + diagonal < n_source
        }
        for diagonal, pos in wavefront.items():
            if next_wavefront.get(diagonal - 1, 0) <= pos < n_words:
                next_wavefront[diagonal - 1] = pos + 1
            if next_wavefront.get(diagonal + 1, -1) < pos < n_source - diagonal:
                next_wavefront[diagonal + 1] = pos
        wavefront = next_wavefront


def edit_distance(words: Sequence, source: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``."""
    if words == source:
        return 0
    if abs(len(words) - len(source)) > max_edits:
        return None
    for edits, wavefront in enumerate(
        islice(_iter_wavefronts(words, source), max_edits + 1)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return None


def _find_alignment_endpoints(
    words: Sequence, source: Sequence, search: PassageSearchConfig
) -> list[tuple[int, int, int]]:
    """Return the valid ``(position, source position, edits)`` endpoints of a prefix alignment, shortest first."""
    endpoints = []
    furthest = search.end_words - 1
    end_words = search.end_words
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        endpoint = None
        for diagonal, pos in wavefront.items():
            source_pos = pos + diagonal
            if (
                pos > furthest < source_pos
                and words[pos - end_words : pos]
                == source[source_pos - end_words : source_pos]
            ):
                furthest = min(pos, source_pos)
                endpoint = (pos, source_pos, edits)
        if endpoint:
            endpoints.append(endpoint)
            if end_words > 1 and set(pairwise(words[furthest - 1 :])).isdisjoint(
                pairwise(source[furthest - 1 :])
            ):
                break
        elif not endpoints or edits - endpoints[-1][2] >= search.max_edit_run:
            break
    return endpoints


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        return min(self.end - self.start, self.source_end - self.source_start)


def _extend_alignment(
    words: Sequence, source: Sequence, core: Alignment, search: PassageSearchConfig
) -> Alignment | None:
    """Return the best-scoring passage containing ``core``, or None. ``core`` must begin and end with a seed."""
    seed_len = search.seed_words
    max_extension = search.max_gap

    def slice_backward(text: Sequence, start: int) -> Sequence:
        return text[max(start - max_extension, 0) : start + seed_len][::-1]

    def slice_forward(text: Sequence, end: int) -> Sequence:
        return text[end - seed_len : end + max_extension]

    left_endpoints = _find_alignment_endpoints(
        slice_backward(words, core.start),
        slice_backward(source, core.source_start),
        search,
    )
    right_endpoints = _find_alignment_endpoints(
        slice_forward(words, core.end), slice_forward(source, core.source_end), search
    )
    candidates = (
        Alignment(
            core.start + seed_len - left[0],
            core.end - seed_len + right[0],
            core.source_start + seed_len - left[1],
            core.source_end - seed_len + right[1],
            left[2] + core.edits + right[2],
        )
        for left, right in product(left_endpoints, right_endpoints)
    )
    passages = (
        alignment
        for alignment in candidates
        if alignment.length >= search.min_words
        and alignment.edits <= search.max_edit_share * (alignment.end - alignment.start)
    )
    return max(
        passages,
        key=lambda alignment: alignment.length - _EDIT_PENALTY * alignment.edits,
        default=None,
    )


def align_chain(
    words: Sequence,
    source: Sequence,
    anchors: Sequence[tuple[int, int]],
    search: PassageSearchConfig,
) -> Iterator[Alignment]:
    """Yield a chain's passages: align between anchors, split where the texts diverge, and extend each segment.

    If a whole segment has too many edits, fall back to extending each of its anchors individually.
    """
    gap_edits = [
        edit_distance(
            words[pos:next_pos], source[source_pos:next_source_pos], search.max_edit_run
        )
        for (pos, source_pos), (next_pos, next_source_pos) in pairwise(anchors)
    ]

    def extend_segment(first: int, last: int) -> Alignment | None:
        (start, source_start), (end, source_end) = anchors[first], (
            pos + search.seed_words for pos in anchors[last]
        )
        return _extend_alignment(
            words,
            source,
            Alignment(start, end, source_start, source_end, sum(gap_edits[first:last])),
            search,
        )

    split_points = [i + 1 for i, edits in enumerate(gap_edits) if edits is None]
    covered_end = 0
    for segment_start, segment_end in pairwise([0, *split_points, len(anchors)]):
        for segment in dict.fromkeys(
            [
                (segment_start, segment_end - 1),
                *((i, i) for i in range(segment_start, segment_end)),
            ]
        ):
            if anchors[segment[1]][0] + search.seed_words > covered_end and (
                alignment := extend_segment(*segment)
            ):
                covered_end = alignment.end
                yield alignment


def align_chains(
    batches: Iterator[pa.RecordBatch], search: PassageSearchConfig, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Align each chain's two excerpts and yield passages with word positions relative to the full texts."""
    for batch in rebatch_by_size(batches, "excerpt", "source_excerpt"):
        rows = []
        for chain in batch.to_pylist():
            offset = max(chain["positions"][0] - search.max_gap, 0)
            source_offset = max(chain["source_positions"][0] - search.max_gap, 0)
            pairs = zip(chain["positions"], chain["source_positions"], strict=True)
            anchors = [
                (pos - offset, source_pos - source_offset) for pos, source_pos in pairs
            ]
            words = chain["excerpt"].lower().split()
            source = chain["source_excerpt"].lower().split()
            for alignment in align_chain(words, source, anchors, search):
                rows.append(
                    {
                        "doc": chain["doc"],
                        "start": alignment.start + offset,
                        "end": alignment.end + offset,
                        "source_id": chain["source_id"],
                        "source_start": alignment.source_start + source_offset,
                        "source_end": alignment.source_end + source_offset,
                        "edits": alignment.edits,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)
