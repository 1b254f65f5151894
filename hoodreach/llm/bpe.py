"""Byte-level byte-pair encoding (BPE) and decoding of a corpus with a pretrained vocabulary.

No shuffle is needed. Each task processes a few megabytes of text at a time: it splits the text into
words, concatenates the bytes of the distinct words into one array and applies the merges to all of
them at once (``bpe_merging``). Token ids and decoded texts match the ``tokenizers`` library.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.bpe_merging import Merges, apply_merges
from hoodreach.llm.bpe_splitting import PreTokenizer
from hoodreach.llm.corpus import text_or_empty
from hoodreach.llm.words import (
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    split_by_size,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"

# Batch sizes within a task. Larger encoding batches mean common words are merged fewer times.
ENCODE_BYTES, DECODE_IDS = 4 * 2**20, 2**20

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


def _validate_vocabulary(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options),
        "a token for every byte": all(
            symbol in model["vocab"] for symbol in _CHAR_TO_BYTE
        ),
        "no normalizer": definition["normalizer"] is None,
        "byte-level splitting": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no added space": not pre_tokenizer.get("add_prefix_space"),
        "literal added tokens": not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    }
    if not all(checks.values()):
        raise ValueError(
            f"the vocabulary must have {', '.join(check for check, passed in checks.items() if not passed)}"
        )


def _spelling(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _unpack_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Vocabulary:
    """An array-backed representation of a byte-level tokenizer file."""

    def __init__(self, definition: dict) -> None:
        _validate_vocabulary(definition)
        token_to_id = definition["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._merges = Merges.of(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        self._byte_ids = np.array(
            [
                token_to_id[symbol]
                for symbol in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
            ],
            np.int32,
        )
        self._added = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        self._special_ids = [
            token["id"] for token in definition["added_tokens"] if token["special"]
        ]
        id_to_token = {token_id: token for token, token_id in token_to_id.items()} | {
            i: t.decode() for t, i in self._added.items()
        }
        # An extra empty entry at the end is the placeholder for all skipped ids.
        self._spellings = pa.array(
            [_spelling(id_to_token.get(i, "")) for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._splitter = PreTokenizer()

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file on the driver. Defaults to ``BYTE_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
        )
        return cls(json.loads(vocab_path.read_text(encoding="utf-8")))

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of added tokens in the texts, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        matches = []
        if self._added and pattern.search(data.data):
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                matches += [
                    (*match.span(), self._added[match[0]])
                    for match in pattern.finditer(data.data, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. Texts must be non-null, valid UTF-8."""
        data, offsets = _unpack_strings(texts)
        added_starts, added_ends, added_ids = self._added_tokens(data, offsets)
        is_word_start = self._splitter.word_starts(
            data, np.concatenate((offsets, added_starts, added_ends))
        )
        for start, end in zip(added_starts, added_ends, strict=True):
            is_word_start[start + 1 : end] = False
        word_starts = np.flatnonzero(is_word_start)
        words = _pack_binary_array(data, word_starts).dictionary_encode()

        distinct_word_bytes, word_offsets = _unpack_strings(words.dictionary)
        tokens, word_offsets = apply_merges(
            self._byte_ids[distinct_word_bytes], word_offsets, self._merges
        )
        word_indices = words.indices.to_numpy().copy()
        word_indices[np.searchsorted(word_starts, added_starts)] = len(
            words.dictionary
        ) + np.arange(len(added_ids))
        word_offsets = np.append(
            word_offsets, len(tokens) + 1 + np.arange(len(added_ids))
        )
        ids_by_word = to_list_array(
            word_offsets, np.append(tokens, added_ids.astype(np.int32))
        ).take(word_indices)
        return to_list_array(
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_starts, offsets)],
            ids_by_word.values,
        )

    def decode(self, ids: pa.Array, skip_special_tokens: bool = False) -> pa.Array:
        """Decode each list of token ids into text. The lists must be non-null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        placeholder_id = len(self._spellings) - 1
        keep_mask = (flat_ids >= 0) & (flat_ids < placeholder_id)
        if skip_special_tokens:
            keep_mask &= ~np.isin(flat_ids, self._special_ids)
        data, offsets = _unpack_strings(
            self._spellings.take(np.where(keep_mask, flat_ids, placeholder_id))
        )
        text_bytes = _pack_binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "given", size=ENCODE_BYTES):
        yield batch.set_column(0, "result", shared.value.encode(batch["given"]))


def _decode_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, skip_special: bool
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in split_by_size(
            input_batch,
            pc.list_value_length(input_batch["given"]).to_numpy(),
            DECODE_IDS,
        ):
            yield batch.set_column(
                0, "result", shared.value.decode(batch["given"], skip_special)
            )


def _transform_column(
    df: DataFrame,
    input_col: str,
    input_expr: Column,
    map_fn: Callable,
    output_col: str,
    output_type: str,
    vocabulary: Vocabulary | None,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col``. Other columns get temporary positional aliases to avoid collisions."""
    passthrough_names = [
        name for name in df.columns if name.lower() not in (input_col, output_col)
    ]
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`").alias(f"c{i}")
        for i, name in enumerate(passthrough_names)
    ]
    schema = df.select(
        F.lit(None).cast(output_type).alias("result"), *passthrough_cols
    ).schema
    # The vocabulary is safe to broadcast: it is a few megabytes regardless of corpus size.
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(
        vocabulary or Vocabulary.load()
    )
    result_df = df.select(input_expr.alias("given"), *passthrough_cols).mapInArrow(
        partial(map_fn, shared=vocab_broadcast), schema
    )
    return result_df.select(*schema.names[1:], "result").toDF(
        *passthrough_names, output_col
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Replace the ``text`` column with its token ``ids``, overwriting any existing ``ids`` column.

    No tokens are inserted and there is no truncation or padding. A special token that appears literally
    in a text is encoded as its id. Null or empty text yields an empty list, and invalid UTF-8 is treated
    as U+FFFD. Rows are encoded independently, so duplicate rows get identical results. All other columns
    pass through unchanged, including nulls.
    """
    return _transform_column(
        documents,
        "text",
        F.make_valid_utf8(text_or_empty()),
        _encode_batches,
        "ids",
        "array<int>",
        vocabulary,
    )


def decode_documents(
    encoded_df: DataFrame,
    vocabulary: Vocabulary | None = None,
    skip_special_tokens: bool = False,
) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``. This is the inverse of ``encode_documents``.

    A null or empty list yields an empty string. Null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. All other columns pass through unchanged.
    """
    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    decode_fn = partial(_decode_batches, skip_special=skip_special_tokens)
    return _transform_column(
        encoded_df, "ids", ids, decode_fn, "text", "string", vocabulary
    )
