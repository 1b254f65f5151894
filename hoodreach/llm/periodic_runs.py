"""Detect and collapse periodic repetition within a text, such as output from looping generators and scrapers.

A run is a maximal periodic span of words: it is at least twice as long as its smallest period and cannot
be extended in either direction. All runs of any period are found, including overlapping and nested
ones. Runs never cross document boundaries, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.basic_factors import find_maximal_runs
from hoodreach.llm.corpus import select_id_and_text
from hoodreach.llm.words import Words, rebatch_by_size, to_list_array

MIN_RUN_WORDS = 12

_RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, runs array<{_RUN_TYPE}>, n_dropped_words bigint, text string"


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"])
        doc_offsets, tokens = words.first, words.strings()
        starts, ends, periods = find_maximal_runs(
            tokens.dictionary_encode().indices.to_numpy(), doc_offsets, min_words
        )
        run_offsets = np.searchsorted(starts, doc_offsets)
        fields = {
            "start": starts - np.repeat(doc_offsets[:-1], np.diff(run_offsets)),
            "length": ends - starts,
            "period": periods,
        }

        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(tokens) + 1)
            for bounds in (starts + periods, ends)
        )
        retained_indices = np.flatnonzero(
            np.cumsum(start_counts - end_counts)[:-1] == 0
        )
        retained_offsets = np.searchsorted(retained_indices, doc_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(doc_offsets),
                "runs": to_list_array(
                    run_offsets,
                    pa.StructArray.from_arrays(list(fields.values()), list(fields)),
                ),
                "n_dropped_words": np.diff(doc_offsets - retained_offsets),
                "text": pc.binary_join(
                    to_list_array(
                        retained_offsets,
                        tokens.take(retained_indices).cast(pa.string()),
                    ),
                    " ",
                ),
            }
        )


def collapse_runs(documents: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped_words`` and the collapsed ``text`` for each input row.

    ``runs`` lists the ``start`` (zero-based word offset), ``length`` and ``period`` of every run of at least
    ``min_words`` words, sorted by start and then period. Words are compared exactly. A word is dropped if it
    lies in any run past that run's first period, and ``text`` joins the remaining words with single spaces.

    A null or empty text has no words and no runs. Each text is searched in full in one task, regardless of length.
    Rows are processed independently, so null and duplicate ids are allowed. Other columns are ignored.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_collapse_batches, min_words=min_words), _RESULT_SCHEMA
    )


def longest_run(runs: Column) -> Column:
    """Return a document's longest run, breaking ties by smallest start and then period, or null if it has none."""
    return F.get(
        runs,
        (F.array_position(runs["length"], F.array_max(runs["length"])) - 1).cast("int"),
    )
