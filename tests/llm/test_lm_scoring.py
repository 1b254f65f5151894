import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoodreach.llm import count_exchange, queries, varint
from hoodreach.llm.lm_scoring import score_documents
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, lower, words

# Words never contain spaces, so these sentinels cannot collide with one.
BEGIN, END = " begin", " end"


class ReferenceModel:
    """N-gram model with interpolated absolute discounting, implemented directly from the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.events(text)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.totals = Counter(
            ngram[start:-1] for ngram in ngrams for start in range(order)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.having = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )

    def events(self, text):
        tokens = [BEGIN] * (self.order - 1) + words(lower(text)) + [END]
        return list(
            zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        )

    def probability(self, ngram):
        context, n = ngram[:-1], len(ngram)
        if not context:
            return (self.counts[ngram] + 1) / (self.totals[()] + self.followers[()] + 1)
        if not self.totals[context]:
            return self.probability(ngram[1:])
        discount = (self.having[n, 1] + 1) / (
            self.having[n, 1] + 2 * self.having[n, 2] + 2
        )
        backoff_mass = discount * self.followers[context] * self.probability(ngram[1:])
        return (max(self.counts[ngram] - discount, 0) + backoff_mass) / self.totals[
            context
        ]

    def scored(self, text):
        ngrams = self.events(text)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.totals[()],
            *scores,
        )


def assert_scores(result, rows, is_held_out, order):
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.scored(text)) for doc_id, text in rows
    ]
    actual, expected = (
        sorted(records, key=lambda row: (str(row[:5]), row[5:]))
        for records in (result.collect(), expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9, atol=1e-9
    )


def random_texts(rng, n_texts):
    vocabulary = ["the", "The", "the", "of", "É", "é", *(f"w{i}" for i in range(25))]
    return [
        " ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    ("order", "max_fan"), [(1, 2), (2, 3), (3, 512), (3, 8), (4, 512)]
)
def test_scores_match_reference_regardless_of_sharding(spark, order, max_fan):
    rows = [
        *enumerate(random_texts(Random(order), 120)),
        (123, "wholly unknown words"),
        *EDGE_CASE_ROWS,
    ]
    held_out = F.col("doc_id") % 3 == 0
    shard_options = {"block_bytes": 700, "shard_ngrams": 3000, "max_fan": max_fan}
    result = score_documents(documents(spark, rows), held_out, order, **shard_options)
    assert_scores(
        result, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
    )


def test_exchange_rows_scale_linearly_and_rows_per_node_are_bounded(spark, monkeypatch):
    original_scratch_table = count_exchange.scratch_table
    rows_per_node = []

    def spy_scratch_table(df):
        scratch_df = original_scratch_table(df)
        rows_per_node.append(
            [
                row["count"]
                for row in scratch_df.filter("counts IS NOT NULL")
                .groupBy("node")
                .count()
                .collect()
            ]
        )
        return scratch_df

    monkeypatch.setattr(count_exchange, "scratch_table", spy_scratch_table)
    for n_blocks in (8, 64, 512):
        rows_per_node.clear()
        rows = [
            (i, " ".join(f"w{word_id}" for word_id in range(i, i + 200)))
            for i in range(n_blocks)
        ]
        result = score_documents(
            documents(spark, rows), order=1, block_bytes=1, shard_ngrams=202, max_fan=8
        )
        assert_scores(result, rows, lambda _: False, 1)
        assert (
            max(map(sum, rows_per_node)) <= 8 * n_blocks
            and max(map(max, rows_per_node)) <= 3 * 8
        )


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceModel(random_texts(Random(0), 50), 3)
    outcomes = [ngram for ngram in model.counts if len(ngram) == 1] + [("unknown",)]
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "the"),
        ("the", "the"),
        ("unknown", "of"),
        ("of", "unknown"),
    ]:
        assert sum(
            model.probability(context + outcome) for outcome in outcomes
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_in_natural_order_than_reversed(spark):
    rng = Random(0)
    slots = [
        ["the", "a"],
        ["red", "old", "shy"],
        ["fox", "owl", "cat"],
        ["sees", "hears"],
        ["us", "them", "me"],
    ]
    texts = [" ".join(rng.choice(slot) for slot in slots * 4) for _ in range(100)]
    rows = [*enumerate(texts), (-1, " ".join(reversed(texts[0].split())))]
    reversed_row, natural_row = sorted(
        score_documents(documents(spark, rows), F.col("doc_id") <= 0)
        .filter("held_out")
        .collect()
    )
    assert natural_row.base_score == pytest.approx(reversed_row.base_score)
    assert natural_row.score > natural_row.base_score > reversed_row.score


def test_empty_training_set_and_empty_input(spark):
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(documents(spark, [])).isEmpty()


def test_varint_round_trip():
    values = np.array([0, 1, 127, 128, 255, 256, 2**14 - 1, 2**14, 2**35, 2**63 - 1, 0])
    encoded = varint.encode(values, np.array([0, 3, 3, 11]))
    assert encoded[0].as_py() == b"\x00\x01\x7f"
    assert varint.decode(encoded).tolist() == values.tolist()
    assert varint.decode(encoded[1:]).tolist() == values[3:].tolist()
    assert varint.decode(varint.encode(values[:0])).size == 0


def test_job_matches_reference(spark, small_tables, stored_rows):
    result = queries.lm_scoring(spark, small_tables)
    assert_scores(
        result, stored_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2, 3
    )
