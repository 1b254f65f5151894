"""Executor-side merge step of byte-pair encoding, vectorized across words and applied in rounds."""

from dataclasses import dataclass

import numpy as np

# Sentinels above all real ranks: pair not looked up yet, pair with no merge rule, and last symbol of a word.
_UNSEEN, _NO_MERGE, _WORD_END = range(2**31 - 3, 2**31)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted pair ``keys``, their ``ranks``, and merged token ids (``results``) indexed by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left id, right id, merged id)`` tuples in rank order."""
        left, right, results = np.array(merges, np.int32).reshape(-1, 3).T
        rank_by_result = {result: rank for rank, (_, _, result) in enumerate(merges)}
        if any(
            rank_by_result.get(token_id, -1) >= rank
            for rank, merge in enumerate(merges)
            for token_id in merge[:2]
        ):
            raise ValueError(
                "every merge must come after those that make its two parts"
            )
        keys = _pair_keys(left, right)
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        # Prepend a sentinel below all real keys so the binary search always yields a valid index.
        return cls(
            np.append(-1, keys[ranks]), np.append(np.int32(_NO_MERGE), ranks), results
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.keys, keys, side="right") - 1
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) % 2 == 0]


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to the words concatenated in ``symbols`` and return the tokens and their word offsets.

    Words must be non-empty. Each round merges all occurrences of the lowest-ranked pair in every word.
    Only pairs adjacent to a merge are looked up again, and finished words are dropped from the working array.
    """
    symbols, positions = symbols.astype(np.int32), np.arange(
        len(symbols), dtype=np.int32
    )
    ranks = np.full(len(symbols), _UNSEEN, np.int32)
    tokens = np.full(len(symbols), -1, np.int32)
    ranks[offsets[1:] - 1] = _WORD_END
    while len(symbols):
        unseen_indices = np.flatnonzero(ranks == _UNSEEN)
        ranks[unseen_indices] = merges.rank_of(
            symbols[unseen_indices], symbols[unseen_indices + 1]
        )
        word_offsets = np.append(0, np.flatnonzero(ranks == _WORD_END) + 1)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
        )
        is_active = min_ranks < _NO_MERGE
        finished_indices = np.flatnonzero(~is_active)
        tokens[positions[finished_indices]] = symbols[finished_indices]

        pair_starts = _drop_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        symbols[pair_starts] = merges.results[ranks[pair_starts]]
        ranks[pair_starts], is_active[pair_starts + 1] = ranks[pair_starts + 1], False
        stale_indices = np.append(pair_starts, pair_starts - 1)
        ranks[stale_indices[ranks[stale_indices] != _WORD_END]] = _UNSEEN
        symbols = symbols[is_active]
        ranks = ranks[is_active]
        positions = positions[is_active]
    token_starts = np.flatnonzero(tokens >= 0)
    return tokens[token_starts], np.searchsorted(token_starts, offsets)
