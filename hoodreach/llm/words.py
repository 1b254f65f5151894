"""Split and hash the words of an Arrow batch inside a task, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at once. Intermediate arrays use about 20 times as much memory.
MAX_BATCH_BYTES = 2 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``row_sizes`` sum to at most ``size``, excluding each slice's first row."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(row_sizes, dtype=np.int64) // size)) + 1
    )
    for start, end in pairwise([0, *split_points, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``columns`` hold at most ``size`` bytes per batch, excluding its first row."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64) + 1
            for name in columns
        )
        yield from split_by_size(batch, row_bytes, size)
    # Release unused memory, since this worker may sit idle while later stages need the executor's memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input must be sorted by the numeric column ``key``."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.concat_batches(buffer)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    shifted = values >> np.uint64(30)
    mixed = values ^ shifted
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= np.right_shift(mixed, np.uint64(27), out=shifted)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= np.right_shift(mixed, np.uint64(31), out=shifted)
    return mixed


def extend_hash(prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hash of its prefix with the hash of its last item."""
    return mix64(prefix * _GOLDEN_RATIO + last)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]`` and contains
    the words from ``first[t]`` up to, but not including, ``first[t + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split non-null strings or UTF-8 bytes into words. ``lower`` lowercases ASCII letters only."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so that 8-byte reads of the last word stay in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        return cls(
            data,
            lengths_to_offsets([len(text) + 1 for text in encoded]) + 1,
            bounds[::2],
            bounds[1::2],
        )

    @property
    def first(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    def take(self, indices: np.ndarray) -> "Words":
        """Select the words at ``indices``, which must be in ascending order."""
        return replace(self, starts=self.starts[indices], ends=self.ends[indices])

    def strings(self) -> pa.Array:
        bounds = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(1, len(with_gaps), 2))

    def _chunks(self, offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Read 8 bytes at each offset as a uint64, shifting out any bytes beyond ``remaining``."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to 8 bytes, packed into a uint64."""
        return self._chunks(self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return extend_hash(
                remaining.view(np.uint64), mix64(self._chunks(offsets, remaining))
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        if (long_words := np.flatnonzero(lengths > 8)).size:
            n_tail_chunks = (lengths[long_words] - 1) // 8
            offsets = np.repeat(self.starts[long_words], n_tail_chunks) + 8 * (
                positions_within_runs(n_tail_chunks) + 1
            )
            tail_hashes = hash_chunks(
                offsets, np.repeat(self.ends[long_words], n_tail_chunks) - offsets
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
            )
        return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each word n-gram, indexed by the position of its first word."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = extend_hash(hashes, word_hashes[offset : offset + count])
    return hashes
