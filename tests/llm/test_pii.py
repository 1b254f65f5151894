"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from hoodreach.llm import queries
from hoodreach.llm.pii import find_personal_data, fit_tagger, redacted
from hoodreach.llm.pii_examples import build_labelled_examples, sample_snippets
from hoodreach.llm.pii_patterns import PII_KINDS, Span, pattern_spans
from hoodreach.llm.tagger import (
    Example,
    TrainingConfig,
    Weights,
    emission_scores,
    init_weights,
    loss_and_gradients,
    train_tagger,
    viterbi,
)
from tests.llm import personal_texts
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, random_text


def reference_spans(text):
    """Find PII spans using conventional regexes with no guards against backtracking."""

    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19 and is_luhn_valid(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(
        build_labelled_examples([random_text(i, 35) for i in range(300)])
    )


def test_patterns_match_reference_regexes():
    rng, kinds = Random(0), set()
    parts = [
        *"a@@...-+ ()%é😀٣",
        "1",
        "25",
        "0255",
        "256",
        "1.2",
        "4111",
        "1111",
        "4111111111111111",
        "b.c",
        "+49 30",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert pattern_spans(text) == reference_spans(text)
        kinds.update(span.kind for span in pattern_spans(text))
    assert kinds == set(PII_KINDS)


def test_patterns_handle_very_long_character_runs():
    assert pattern_spans(f"{'a' * 10**6} @ {'1' * 10**6}.1.1.1 {'0' * 5000}.1.1.1") == [
        ("ip", 2_000_010, 2_005_016)
    ]


def small_network():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            rng.normal(size=param.shape)
            for param in init_weights(3, TrainingConfig(3, 2), rng)
        )
    )
    return weights, rng


def test_gradients_match_finite_differences():
    weights, rng = small_network()
    symbols = rng.integers(48, 52, (7, 2)).astype(np.uint8)
    tags = rng.integers(3, size=(7, 2))
    symbols[4:, 0], tags[4:, 0] = weights.embedding.shape[1] - 1, 0
    for param, gradient in zip(
        weights, loss_and_gradients(weights, symbols, tags)[1], strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=param.shape)
        param += perturbation
        loss_plus = loss_and_gradients(weights, symbols, tags)[0]
        param -= 2 * perturbation
        loss_minus = loss_and_gradients(weights, symbols, tags)[0]
        param += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_crf_matches_exhaustive_path_enumeration():
    weights, rng = small_network()
    symbols = rng.integers(128, size=(5, 30)).astype(np.uint8)
    emissions = emission_scores(weights, symbols)
    paths = np.array(list(product(range(3), repeat=5)))
    transitions = weights.transition[paths[:, :-1], paths[:, 1:]]
    path_scores = emissions[np.arange(5), paths].sum(axis=1) + transitions.sum(
        axis=1, keepdims=True
    )
    best_paths = viterbi(emissions, weights.transition)
    assert np.array_equal(best_paths.T, paths[path_scores.argmax(axis=0)])
    expected_loss = (
        np.logaddexp.reduce(path_scores, axis=0) - path_scores.max(axis=0)
    ).sum()
    assert loss_and_gradients(weights, symbols, best_paths)[0] == pytest.approx(
        expected_loss
    )


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    held_out = build_labelled_examples(
        [random_text(-i, 35) for i in range(1000, 1050)], 2000, seed=1
    )
    predictions = tagger.find_spans([example.text for example in held_out])
    n_correct = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, held_out, strict=True)
    )
    assert n_correct >= 0.93 * sum(map(len, predictions))
    assert n_correct >= 0.93 * sum(len(example.spans) for example in held_out)


def test_finds_exact_spans_in_handwritten_pii_variants(spark, tagger):
    examples = list(
        personal_texts.examples(
            personal_texts.PII_TEXTS + personal_texts.MORE_PII_TEXTS.lstrip()
        )
    )
    df = documents(spark, [(i, example.text) for i, example in enumerate(examples)])
    results = find_personal_data(df, tagger).collect()
    assert not any(row.pattern_spans for row in results)
    assert sum(
        list(map(tuple, row.spans)) == examples[row.doc_id].spans for row in results
    ) >= 0.9 * len(examples)


def test_no_false_positives_on_handwritten_hard_negatives(spark, tagger):
    df = documents(
        spark,
        [
            (0, example.text)
            for example in personal_texts.examples(personal_texts.NON_PII_TEXTS)
        ],
    )
    assert_rows(find_personal_data(df, tagger).filter("size(spans) > 0"), [])


def test_span_crossing_window_boundary_is_not_split(tagger):
    filler = random_text("filler", 200)
    phone = "(555) 010-4477"
    starts = range(425, 460)
    predictions = tagger.find_spans(
        [f"{filler[: start - 2]}x {phone} {filler}" for start in starts]
    )
    assert predictions == [[("phone", start, start + len(phone))] for start in starts]


def test_tagger_learns_custom_entity_types():
    rng = Random(0)
    texts = [(random_text(i, 2), f"ID:{rng.randrange(10**5)}") for i in range(200)]
    examples = [
        Example(f"{a} {b} {a}", [Span("badge", len(a) + 1, len(a) + 1 + len(b))])
        for a, b in texts
    ]
    assert train_tagger(examples, TrainingConfig(steps=80)).find_spans(
        ["see ID:40213 now", ""]
    ) == [[("badge", 4, 12)], []]


def test_tagger_supplements_patterns_and_preserves_non_pii_text(spark, tagger):
    cases = {
        "😀 write to ann.lee@example.org or call (555) 010-4477 today": "😀 write to [EMAIL] or call [PHONE] today",
        "ask jo [at] example [dot] com about 192.0.2.17 please": "ask [EMAIL] about [IP] please",
        "paid with 4111 1111 1111 1111 then": "paid with [CARD] then",
    }
    cases |= {
        text: text
        for text in [
            "order 4111111111111112 was late",
            "version 3.2.10 of 2024-03-04 costs $19.99",
        ]
    }
    result = find_personal_data(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]), tagger, redact=True
    )
    expected = [
        *enumerate(cases.values()),
        *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
    ]
    assert_rows(result.select("doc_id", "text"), expected)
    email = ("email", 11, 30)
    phone = ("phone", 39, 53)
    assert_rows(
        result.filter("doc_id = 0").select("pattern_spans", "spans"),
        [([email], [email, phone])],
    )


def test_redaction_merges_overlapping_spans():
    assert (
        redacted("a +4111111111111 b", [Span("card", 3, 16), Span("phone", 2, 16)])
        == "a [PHONE] b"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [*((i, random_text(i, 90)) for i in range(200)), *EDGE_CASE_ROWS]
    sample, repartitioned_sample = (
        sample_snippets(documents(spark, rows, n_partitions), 20)
        for n_partitions in (1, 4)
    )
    assert sample == repartitioned_sample and 10 <= len(sample) <= 20


def test_empty_input(spark):
    df = documents(spark, [])
    assert find_personal_data(
        df, fit_tagger(df, training=TrainingConfig(steps=2))
    ).isEmpty()


def test_job_matches_reference_and_detects_secrets_with_few_extra_spans(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    stored_rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    results = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    n_docs_with_extra_spans = 0
    for doc_id, text in stored_rows:
        spans, row = reference_spans(text), results[doc_id]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        expected += [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        assert set(expected) <= set(row.spans.split(","))
        n_docs_with_extra_spans += row.spans != ",".join(expected)
    assert n_docs_with_extra_spans <= 0.02 * len(stored_rows) and any(
        row.n_secret for row in results.values()
    )
