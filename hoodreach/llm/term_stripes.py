"""Count terms by language and source with the stripes pattern (Lin and Dyer, "Data-Intensive Text Processing", 2010).

A stripe is one row per ``lang`` and ``term``, holding the document frequency, ``n_docs``, and the term's
``counts`` in the ``sources`` that use it. Each task pre-aggregates its documents into a hash table of
stripes and spills it to the shuffle when it is full. A term is therefore shuffled at most once per
spill, however frequent it is, and neither a term nor a source becomes a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.words import Words, rebatch_by_size, split_by_size

# Number of (term, source) pairs a task buffers before spilling, at about 100 bytes each.
SPILL_ENTRIES = 1_000_000

_COMBINE_BATCH_BYTES = 4 * 2**20
_STRIPE_SCHEMA = "lang string, term string, n_docs bigint, sources array<string>, counts array<bigint>"

# A term is a run of ASCII letters and non-ASCII characters. This maps all other bytes to spaces and lowercases A-Z.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(0x100)
).lower()


def select_labelled_texts(documents: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text`` as strings, replacing nulls with empty strings."""
    columns = ("lang", "source", "text")
    return documents.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in columns
        )
    )


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Compute ``n_docs`` and ``count`` per ``lang``, ``term`` and ``source`` for a batch of complete documents."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    langs, sources = (
        batch[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    group_ids = np.cumsum(
        (np.diff(langs, prepend=0) != 0) | (np.diff(sources, prepend=0) != 0)
    )
    texts = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    words = Words.of(pa.array(texts, pa.large_binary()))
    terms = words.strings().dictionary_encode()

    word_to_doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    term_doc_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | word_to_doc
    )
    posting_starts = np.flatnonzero(np.diff(term_doc_keys, prepend=-1))
    term_idx = term_doc_keys[posting_starts] >> 32
    doc_idx = term_doc_keys[posting_starts] & 0xFFFFFFFF
    group_starts = np.flatnonzero(
        np.diff(term_idx << 32 | group_ids[doc_idx], prepend=-1)
    )
    return pa.table(
        {
            "lang": batch["lang"].take(doc_idx[group_starts]),
            "term": terms.dictionary.cast(pa.string()).take(term_idx[group_starts]),
            "source": batch["source"].take(doc_idx[group_starts]),
            "n_docs": np.diff(group_starts, append=len(posting_starts)),
            "count": np.diff(posting_starts[group_starts], append=len(term_doc_keys)),
        }
    )


def _explode_stripes(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes into one row per source. Only a stripe's first row carries ``n_docs``; the rest have 0."""
    stripe_idx = pc.list_parent_indices(stripes["counts"]).to_numpy()
    return pa.table(
        {
            "lang": stripes["lang"].take(stripe_idx),
            "term": stripes["term"].take(stripe_idx),
            "source": stripes["sources"].flatten(),
            "n_docs": stripes["n_docs"].to_numpy()[stripe_idx]
            * (np.diff(stripe_idx, prepend=-1) != 0),
            "count": stripes["counts"].flatten(),
        }
    )


def _aggregate_stripes(tables: list[pa.Table]) -> pa.Table:
    """Hash-aggregate the entries and collect them into one stripe per language and term."""
    entries = pa.concat_tables(tables).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    entries = entries.aggregate([("n_docs", "sum"), ("count", "sum")])
    stripes = entries.group_by(["lang", "term"], use_threads=False)
    stripes = stripes.aggregate(
        [("n_docs_sum", "sum"), ("source", "list"), ("count_sum", "list")]
    )
    return stripes.rename_columns(
        {
            "n_docs_sum_sum": "n_docs",
            "source_list": "sources",
            "count_sum_list": "counts",
        }
    )


def _build_partial_stripes(
    batches: Iterator[pa.RecordBatch], spill_entries: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in rebatch_by_size(batches, "text", size=_COMBINE_BATCH_BYTES):
        buffer.append(_count_terms(batch))
        n_buffered += buffer[-1].num_rows
        if n_buffered >= spill_entries:
            yield from _aggregate_stripes(buffer).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from _aggregate_stripes(buffer).to_batches()


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch], min_docs: int, spill_entries: int
) -> Iterator[pa.RecordBatch]:
    """Merge stripes sorted by key. Only the last key can continue into the next batch, so only it is carried over."""

    def filter_frequent(stripes: pa.Table) -> list[pa.RecordBatch]:
        return stripes.filter(
            pc.greater_equal(stripes["n_docs"], min_docs)
        ).to_batches()

    pending = None
    for input_batch in batches:
        for batch in split_by_size(
            input_batch, input_batch["counts"].value_lengths().to_numpy(), spill_entries
        ):
            pending_batches = [] if pending is None else pending.to_batches()
            merged = _aggregate_stripes(
                [_explode_stripes(stripes) for stripes in (*pending_batches, batch)]
            )
            is_last_key = pc.and_(
                *(pc.equal(merged[key], batch[key][-1]) for key in ("lang", "term"))
            )
            pending = merged.filter(is_last_key)
            yield from filter_frequent(merged.filter(pc.invert(is_last_key)))
    if pending is not None:
        yield from filter_frequent(pending)


def build_term_stripes(
    documents: DataFrame, min_docs: int = 1, spill_entries: int = SPILL_ENTRIES
) -> DataFrame:
    """Build a stripe for every term that occurs in at least ``min_docs`` documents of a language.

    ``spill_entries`` bounds a task's memory and does not affect the result.
    """
    partial_stripes = select_labelled_texts(documents).mapInArrow(
        partial(_build_partial_stripes, spill_entries=spill_entries), _STRIPE_SCHEMA
    )
    sorted_stripes = partial_stripes.repartition("lang", "term").sortWithinPartitions(
        "term", "lang"
    )
    return sorted_stripes.mapInArrow(
        partial(_merge_sorted_stripes, min_docs=min_docs, spill_entries=spill_entries),
        _STRIPE_SCHEMA,
    )
