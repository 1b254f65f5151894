"""Detect and redact PII: email, IP and street addresses, card and phone numbers, names and secrets.

Regex patterns match the standard formats of emails, IPs, cards and phone numbers exactly. A small character-level
tagger detects the other kinds and the formats the patterns miss, such as a phone number without a country code
or an email written with "at" and "dot". Its spans must pass the validation rules for their kind (``pii_rules``).
Each document is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoodreach.llm.corpus import select_id_and_text
from hoodreach.llm.pii_examples import (
    SAMPLE_DOCUMENTS,
    build_labelled_examples,
    sample_snippets,
)
from hoodreach.llm.pii_patterns import PII_KINDS, Span, pattern_spans
from hoodreach.llm.pii_rules import snap_to_word_boundaries, is_plausible
from hoodreach.llm.tagger import Example, Tagger, TrainingConfig, train_tagger
from hoodreach.llm.words import rebatch_by_size

_SPANS_SQL_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(
    documents: DataFrame,
    labelled_examples: Sequence[Example] = (),
    sample_size: int = SAMPLE_DOCUMENTS,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on snippets from at most ``sample_size`` documents, plus any ``labelled_examples``.

    The hand-labelled examples may introduce additional PII kinds.
    """
    return train_tagger(
        [
            *build_labelled_examples(sample_snippets(documents, sample_size)),
            *labelled_examples,
        ],
        training,
    )


def _combine_spans(certain: list[Span], tagged: list[Span], text: str) -> list[Span]:
    """Merge the regex spans (``certain``) with the tagger spans that pass validation and do not overlap them."""
    tagged = [
        span
        for span in snap_to_word_boundaries(tagged, text)
        if is_plausible(span, text)
    ]
    if not tagged:
        return certain
    pattern_mask = np.zeros(len(text), bool)
    for span in certain:
        pattern_mask[span.start : span.end] = True
    extra_spans = [
        span for span in tagged if not pattern_mask[span.start : span.end].any()
    ]
    return sorted(
        certain + extra_spans,
        key=lambda span: ((*PII_KINDS, span.kind).index(span.kind), span),
    )


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder for its kind, such as ``[PHONE]``. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_batches(
    batches: Iterator[pa.RecordBatch], tagger: Tagger, redact: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", size=4 * 2**20):
        texts = batch["text"].to_pylist()
        regex_spans = [pattern_spans(text) for text in texts]
        spans = list(map(_combine_spans, regex_spans, tagger.find_spans(texts), texts))
        columns = {
            "doc_id": batch["doc_id"],
            "pattern_spans": pa.array(regex_spans, _SPANS_ARROW_TYPE),
            "spans": pa.array(spans, _SPANS_ARROW_TYPE),
        }
        yield pa.record_batch(
            columns | ({"text": list(map(redacted, texts, spans))} if redact else {})
        )


def find_personal_data(
    documents: DataFrame, tagger: Tagger, redact: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and all ``spans`` for every row, plus the redacted ``text`` if ``redact`` is set.

    A span is a kind and a half-open range of code points. Spans are sorted by kind (``PII_KINDS`` order,
    then alphabetically) and then by start. Spans of different kinds may overlap. A null or empty text
    has no spans and is redacted to an empty string. Document ids do not affect detection.
    """
    schema = (
        f"doc_id bigint, pattern_spans {_SPANS_SQL_TYPE}, spans {_SPANS_SQL_TYPE}"
        + ", text string" * redact
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_scan_batches, tagger=tagger, redact=redact), schema
    )
