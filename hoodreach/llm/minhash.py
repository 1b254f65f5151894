"""Executor-side computation of shingle sets and their min-max hash signatures.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum value of a set under each permutation. Each matches between two sets with a probability
equal to their Jaccard similarity, so a signature needs half the permutations of plain MinHash. The
two values are sampled without replacement, which also slightly reduces the estimator's variance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from hoodreach.llm.words import (
    Words,
    extend_hash,
    hash_ngrams,
    rebatch_by_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
)

# Size of a shingle set's parity bitmap, in 64-bit words.
PARITY_WORDS = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. A pair is a candidate if all ``band_values`` signature
    values match in at least one of the ``n_bands`` bands.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 40
    band_values: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_values) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"sizes must be positive and percent at most 100, got {self}"
            )

    @property
    def miss_rate(self) -> float:
        """LSH false negative probability for a pair exactly at the threshold: 1 in 8 million by default."""
        return (1 - (self.percent / 100) ** self.band_values) ** self.n_bands


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text shorter than ``shingle_words`` yields one shingle; a text without words yields none.
    """
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.first.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(hash_ngrams(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.concatenate(
                        ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                    )
                ]
            )
    return shingle_sets


def compute_min_max_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int
) -> np.ndarray:
    """Return one signature row per set: the per-permutation minima, then the maxima. Empty sets get zeros."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    nonempty_idx = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[nonempty_idx]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values, and the shingle hashes are already well mixed.
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((2, n_permutations, len(shingle_sets)), np.uint32)
    for permutation, multiplier in enumerate(multipliers):
        permuted = values * multiplier
        signatures[0, permutation, nonempty_idx] = np.minimum.reduceat(permuted, starts)
        signatures[1, permutation, nonempty_idx] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * n_permutations, len(shingle_sets)).T


def _compute_lsh_buckets(
    shingle_sets: list[np.ndarray], likeness: MinHashConfig
) -> np.ndarray:
    signature_length = likeness.n_bands * likeness.band_values
    signatures = compute_min_max_signatures(shingle_sets, (signature_length + 1) // 2)[
        :, :signature_length
    ]
    buckets = np.arange(likeness.n_bands, dtype=np.uint64)
    for offset in range(likeness.band_values):
        buckets = extend_hash(buckets, signatures[:, offset :: likeness.band_values])
    return buckets


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )


def sketch_texts(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Map ``doc`` and ``text`` to the shingle set's size, 128-bit fingerprint and LSH bucket for each band."""
    for batch in rebatch_by_size(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], likeness.shingle_words)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                    pa.binary(),
                ),
                "buckets": _matrix_to_list_array(
                    _compute_lsh_buckets(shingle_sets, likeness)
                ),
            }
        )


def spell_out_sets(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Map ``node`` and ``text`` to the full set of ``shingles`` and its ``parity`` bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    n_bits = 64 * PARITY_WORDS
    for batch in rebatch_by_size(batches, "text"):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(batch["text"], likeness.shingle_words)
        ]
        bitmaps = [
            np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) & 1)
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(
                    lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
                    np.concatenate(shingle_sets),
                ),
                "parity": _matrix_to_list_array(np.array(bitmaps).view(np.int64)),
            }
        )


def confirm_pairs(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Keep pairs (``a``, ``b``) where the exact Jaccard similarity of ``text_a`` and ``text_b`` meets the threshold."""

    def is_near_duplicate(shingles_a: np.ndarray, shingles_b: np.ndarray) -> bool:
        intersection_size = len(
            np.intersect1d(shingles_a, shingles_b, assume_unique=True)
        )
        return 100 * intersection_size >= likeness.percent * (
            len(shingles_a) + len(shingles_b) - intersection_size
        )

    for batch in rebatch_by_size(batches, "text_a", "text_b"):
        shingle_columns = (
            compute_shingle_sets(batch[name], likeness.shingle_words)
            for name in ("text_a", "text_b")
        )
        yield batch.select(["a", "b"]).filter(
            pa.array(map(is_near_duplicate, *shingle_columns), pa.bool_())
        )
