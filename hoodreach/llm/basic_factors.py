"""Executor-side detection of periodic runs using a dictionary of basic factors (Karp, Miller and Rosenberg, 1972).

The dictionary assigns an id to every factor (span) of 1, 2, 4, 8, ... words, so that two factors of one
text are equal if and only if their ids are. In a run with a period in ``[size, 2 * size)``, the
factors of ``size`` words repeat one period later. Occurrences this close together form a few
arithmetic progressions, whose members give the candidate periods. Each candidate is then extended in both
directions by comparing ids. A text of n words takes O(n log² n) time at worst, however periodic it is.
"""

from collections.abc import Iterator

import numpy as np

from hoodreach.llm.words import positions_within_runs

# Sentinel id for a factor that occurs once in its text. No longer factor starting there can repeat, so it is pruned.
_UNIQUE = -1


def _iter_factor_levels(
    word_ids: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each factor size, yield the factor id at each position and the distance to its next occurrence (0 if none).

    Both arrays have an extra sentinel entry for positions beyond either end.
    """
    n_words, size = len(word_ids), 1
    sorted_pairs = np.sort(word_ids.astype(np.int64) << 32 | np.arange(n_words))
    positions = sorted_pairs & 0xFFFFFFFF
    keys = sorted_pairs - positions + text_ids[positions]
    while (matches_next := keys[1:] == keys[:-1]).any():
        factor_ids = np.full(n_words + 1, _UNIQUE, np.int32)
        gaps = np.zeros(n_words + 1, np.int32)
        gaps[positions[:-1][matches_next]] = np.diff(positions)[matches_next]
        is_first = np.append(True, ~matches_next)
        is_last = np.append(~matches_next, True)
        repeated = np.flatnonzero(~(is_first & is_last))
        positions = positions[repeated]
        ranks = np.cumsum(is_first[repeated])
        factor_ids[positions] = ranks
        yield factor_ids, gaps

        second_half_ids = factor_ids[np.minimum(positions + size, n_words)]
        candidates = np.flatnonzero(second_half_ids != _UNIQUE)
        keys = ranks[candidates] << 32 | second_half_ids[candidates]
        order = np.argsort(keys, kind="stable")
        positions = positions[candidates[order]]
        keys = keys[order]
        size = 2 * size


def _find_run_candidates(gaps: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and periods of factors that repeat with a period in ``[size, 2 * size)``.

    Every run with such a period gets at least one candidate. Factors that repeat within half their size
    are skipped: if all factors in a run's first period did so, the run would have a shorter period.
    """
    change_points = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
    anchors = cursors = np.flatnonzero((gaps > size // 2) & (gaps < 2 * size))
    candidate_batches = [np.empty(0, np.int64)]
    while anchors.size:
        # While the gap is constant, the factor repeats at every multiple of it.
        step = gaps[cursors]
        progression_ends = (
            change_points[np.searchsorted(change_points, cursors, side="right")]
            - 1
            + step
        )
        count = (np.minimum(progression_ends, anchors + 2 * size - 1) - cursors) // step
        periods = np.repeat(cursors - anchors, count) + np.repeat(step, count) * (
            positions_within_runs(count) + 1
        )
        candidate_batches.append(
            (periods << 32 | np.repeat(anchors, count))[periods >= size]
        )
        cursors = cursors + count * step
        is_active = (gaps[cursors] > 0) & (cursors + gaps[cursors] < anchors + 2 * size)
        anchors = anchors[is_active]
        cursors = cursors[is_active]
    candidates = np.sort(np.concatenate(candidate_batches))
    # Deduplicate adjacent or overlapping factors with the same period, since they extend to the same span.
    candidates = candidates[np.diff(candidates, prepend=0) > size]
    return candidates & 0xFFFFFFFF, candidates >> 32


def _extend_runs(
    levels: list[np.ndarray], positions: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest span around each position that has the candidate period."""
    starts, ends = positions.copy(), positions.copy()
    for level, factor_ids in reversed(list(enumerate(levels))):
        size = 1 << level
        for bound, direction in ((starts, -1), (ends, 1)):
            pos = np.maximum(bound - size, -1) if direction < 0 else bound
            bound += (
                direction
                * size
                * (
                    (factor_ids[pos] != _UNIQUE)
                    & (factor_ids[pos] == factor_ids[pos + periods])
                )
            )
    return starts, ends + periods


def find_maximal_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and smallest periods of all runs, sorted by start and then period.

    ``word_ids`` maps equal words to equal integers, and ``offsets`` marks the text boundaries.
    """
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    levels = []
    candidates = [np.empty((2, 0), np.int64)]
    for level, (factor_ids, gaps) in enumerate(_iter_factor_levels(word_ids, text_ids)):
        levels.append(factor_ids)
        candidates.append(_find_run_candidates(gaps, 1 << level))
    positions, periods = np.concatenate(candidates, axis=1)
    starts, ends = _extend_runs(levels, positions, periods)

    # A run also appears with multiples of its period. Candidates are in ascending period order, so keep the first.
    runs = np.flatnonzero(ends - starts >= np.maximum(min_length, 2 * periods))
    runs = runs[np.unique(starts[runs] << 32 | ends[runs], return_index=True)[1]]
    runs = runs[np.lexsort((periods[runs], starts[runs]))]
    return starts[runs], ends[runs], periods[runs]
