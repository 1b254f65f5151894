"""Encode texts as token ids on executors, using a pretrained tokenizer from the ``tokenizers`` library."""

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import batched, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hoodreach.llm.word_memory import UNKNOWN, WordTokenCache, compute_word_keys
from hoodreach.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Maximum number of words whose token ids a worker caches, at about 50 bytes each.
WORD_CACHE_SIZE = 1_000_000

# Bytes of text to encode per batch. Smaller than in other steps, as the worker also holds the vocabulary and cache.
ENCODE_BYTES = 2**19

# A tokenizer is assumed to ignore whitespace if encoding this text word by word and whole gives the same ids.
_PROBE_TEXT = "The  cat's\that,\n\nISN'T no. 1: «café» — 日本語!? a.b;c "

# ASCII and Latin-1 letters. None combines with adjacent characters or normalizes differently depending on context.
_LETTERS = frozenset(ascii_letters).union(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{''.join(sorted(_LETTERS))}]+$"

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split texts into words, separating punctuation after a letter so that "end" and "end." share a cache entry."""
    words = Words.of(texts)
    punctuation_idx = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in b".,!?;:"])
    )
    splits = punctuation_idx[
        (words.data[punctuation_idx - 1] | 0x20) - np.uint8(ord("a")) < 26
    ]
    word_idx = np.searchsorted(words.ends, splits)
    return replace(
        words,
        starts=np.insert(words.starts, word_idx + 1, splits),
        ends=np.insert(words.ends, word_idx, splits),
    )


class CachingEncoder:
    """Produces the same ids as the underlying tokenizer, but caches them so each distinct word is tokenized once.

    Caching requires a tokenizer that discards whitespace. Otherwise it falls back to encoding whole texts.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._memory = WordTokenCache(remembered_words)
        self._spelling = str.maketrans(
            {letter: self._as_the_model_sees(letter) for letter in _LETTERS}
        )
        probe = pa.array([_PROBE_TEXT + "".join(sorted(_LETTERS))])
        # An added token could occur inside a plain word or span two words; a delimited one like "<|end|>" cannot.
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        all_delimited = all(
            re.fullmatch(r"[<\[][^\s.,!?;:]+", token) for token in added_tokens
        )
        self.by_word = all_delimited and np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _ids_of_texts(self, texts: Iterable[str]) -> Iterator[list[int]]:
        for chunk in batched(texts, 256):
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(
            self._ids_of_texts(texts.to_pylist()),
            pa.large_list(pa.int32()),
            size=len(texts),
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode letter-only words directly with the model, as the library's preprocessing costs 3x as much."""
        ids, offsets = [], [0]
        for word in words.to_pylist():
            ids += [
                token.id for token in self._tokenize(word.translate(self._spelling))
            ]
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _learn(
        self, words: pa.Array, hashes: np.ndarray, prefixes: np.ndarray
    ) -> np.ndarray:
        """Encode and cache new words, which may include duplicates, and return the cache entry for each."""
        dict_encoded = words.dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        unique_idx, entries = np.empty((2, len(dict_encoded.dictionary)), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_whole),
        ):
            word_idx = unique_idx[mask]
            entries[mask] = self._memory.add(
                hashes[word_idx], prefixes[word_idx], *encode(words.take(word_idx))
            )
        return entries[codes]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._memory.make_room()
        words = _pre_tokenize(texts)
        hashes, prefixes = compute_word_keys(words)
        entries = self._memory.find(hashes, prefixes)
        misses = np.flatnonzero(entries == UNKNOWN)
        entries[misses] = self._learn(
            words.take(misses).strings(), hashes[misses], prefixes[misses]
        )
        ids, offsets = self._memory.spell(entries)
        return ids, offsets[words.first]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def create_shared_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> EncodeFn:
    """Return a function that calls ``CachingEncoder.encode`` inside tasks.

    ``tokenizer_path`` is a tokenizer file on the driver, by default ``DEFAULT_VOCABULARY`` in the
    ``TOKENIZER_DIR`` directory. The file is broadcast, and its size does not depend on the corpus.
    """
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A worker reuses its copy of a broadcast across tasks, so the encoder's word cache persists too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, end_id)

    return encode


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of each slice of ids between ``offsets``, as little-endian unsigned 32-bit integers."""
    le_ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(le_ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
