"""Per-worker cache of the token IDs of encoded words, with vectorized batch lookups."""

import numpy as np

from hoodreach.llm.words import Words, lengths_to_offsets

UNKNOWN = -1

# Token ID budget per word of capacity, so that a run of very long words also triggers eviction.
_IDS_PER_WORD = 8


def compute_word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and 8-byte prefix. Only words with equal prefixes can collide (1 in 2**64)."""
    return words.hashes(), words.heads()


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the array, resized with 25% headroom if they do not fit."""
    end = start + len(values)
    if end > len(array):
        array = np.pad(array[:start], (0, end - start + end // 4))
    array[start:end] = values
    return array


class WordTokenCache:
    """A linear-probing hash table from words to token IDs, with entries indexed in insertion order.

    Lookup cost scales with the number of words queried, not with the size of the cache.
    """

    def __init__(self, capacity: int):
        self._capacity, self._size = capacity, 0
        self._slots = np.full(2 << capacity.bit_length(), UNKNOWN, np.int32)
        self._hashes = np.zeros(1, np.uint64)
        self._heads = np.zeros(1, np.uint64)
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.int32)

    def _home(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)

    def find(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or ``UNKNOWN`` on a cache miss."""

        def is_collision(
            entries: np.ndarray, indices: np.ndarray | slice
        ) -> np.ndarray:
            key_differs = (self._hashes[entries] != hashes[indices]) | (
                self._heads[entries] != prefixes[indices]
            )
            return key_differs & (entries != UNKNOWN)

        slots = self._home(hashes)
        entries = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero(is_collision(entries, slice(None)))
        while pending.size:
            slots[pending] = self._home(slots[pending] + 1)
            entries[pending] = self._slots[slots[pending]]
            pending = pending[is_collision(entries[pending], pending)]
        return entries

    def add(
        self,
        hashes: np.ndarray,
        prefixes: np.ndarray,
        token_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Insert distinct uncached words and return their entry indices.

        Entries beyond the capacity can be read with ``spell`` but are not indexed for ``find``.
        """
        entries = self._size + np.arange(len(hashes))
        n_tokens = self._offsets[self._size]
        self._hashes = _write_with_resize(self._hashes, self._size, hashes)
        self._heads = _write_with_resize(self._heads, self._size, prefixes)
        self._offsets = _write_with_resize(
            self._offsets, self._size, n_tokens + offsets
        )
        self._ids = _write_with_resize(self._ids, n_tokens, token_ids)
        self._size += len(entries)
        self._house(entries[entries < self._capacity])
        return entries

    def _house(self, pending: np.ndarray) -> None:
        slots = self._home(self._hashes[pending])
        while pending.size:
            is_free = self._slots[slots] == UNKNOWN
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = self._home(slots[collided] + 1)

    def spell(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' concatenated token IDs and the offsets that delimit each entry."""
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        offsets = lengths_to_offsets(lengths)
        return (
            self._ids[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def make_room(self) -> None:
        """Shrink the cache to at most half its word and token limits when either is exceeded.

        The newest entries are evicted, because frequent words tend to be inserted early.
        """
        max_tokens = self._capacity * _IDS_PER_WORD
        if self._size > self._capacity or self._offsets[self._size] > max_tokens:
            ends = self._offsets[1 : self._size + 1]
            self._size = min(
                self._capacity // 2,
                int(np.searchsorted(ends, max_tokens // 2, "right")),
            )
            self._slots.fill(UNKNOWN)
            self._house(np.arange(self._size))
