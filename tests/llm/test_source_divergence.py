import re
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hoodreach.llm.queries import source_divergence
from hoodreach.llm.source_divergence import (
    SOURCE_DIVERGENCE_SQL,
    audit_sources,
    scaled_probabilities,
)
from hoodreach.llm.term_stripes import build_term_stripes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_equi_joins_only,
    assert_rows,
    lower,
)

INTERNAL_COLUMNS = (
    "term",
    "part",
    "item",
    "value",
    "rank",
    "total",
    "shard",
    *CONFLICTING_COLUMNS,
)


def make_labelled_df(spark, rows):
    df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return df.select("*", *[F.lit("extra").alias(name) for name in INTERNAL_COLUMNS])


def reference_audit(rows, min_docs=10):
    rows = [
        (a or "", b or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        for a, b, text in rows
    ]

    def compute_term_distribution(texts, vocab):
        counts = Counter(term for text in texts for term in text if term in vocab)
        total = counts.total() + 2 * len(vocab)
        return counts, {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def compute_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {row[0] for row in rows}:
        lang_rows = [row[1:] for row in rows if row[0] == lang]
        vocab = {
            term
            for term, n in Counter(
                term for _, text in lang_rows for term in set(text)
            ).items()
            if n >= min_docs
        }
        _, q = compute_term_distribution([text for _, text in lang_rows], vocab)
        by_source = {
            name: compute_term_distribution(
                [text for source, text in lang_rows if source == name], vocab
            )
            for name in dict(lang_rows)
        }
        for source, (counts, p) in by_source.items():
            other_sources = {
                name: other_p
                for name, (_, other_p) in by_source.items()
                if name != source
            }
            parts = {
                "pair": {
                    name: sum(compute_divergence(p[t], other_p[t]) for t in vocab)
                    for name, other_p in other_sources.items()
                },
                "term": {
                    term: compute_divergence(p[term], q[term])
                    for term in counts
                    if p[term] > q[term]
                },
            }
            for part, values in parts.items():
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                for rank, (item, value) in enumerate(
                    ranked[:10] if part == "term" else ranked, 1
                ):
                    yield lang, source, part, item, value, rank


def edge_case_rows():
    """Return rows with source skew, tied terms and sources, termless sources, and empty-vocabulary or single-source languages."""
    rng = Random(4)
    terms = [*(a + b for a in "abcDEéａ😀" for b in "nopqr"), "x1y", "Über", "über"]
    sources = ["hot"] * 6 + ["a", "B", "é", "ａ", "😀", "", None]
    rows = [
        (
            rng.choice(["en", "en", "de", "", None]),
            rng.choice(sources),
            " ".join(rng.choices(terms, k=n % 30)),
        )
        for n in range(400)
    ]
    rows += [
        ("en", source, text)
        for source in ("silent", "mute")
        for text in (None, "", "1 2 3")
    ]
    rows += [
        ("en", "tied", " ".join(f"{prefix}tie" for prefix in "abcdefghａ😀日é"))
    ] * 12
    rows += [
        ("rare", "a", "few words"),
        ("rare", "b", "other words"),
        *[("alone", "a", "same")] * 10,
    ]
    return rows + [("de", "odd", text) for _, text in EDGE_CASE_ROWS]


def test_edge_cases_match_reference_across_spills_and_shards(
    spark, configured, operators_used
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = edge_case_rows()
    result = audit_sources(
        make_labelled_df(spark, rows), spill_entries=40, shard_cells=100
    )
    assert_rows(result, reference_audit(rows))
    assert_equi_joins_only(operators_used(result))


def test_stored_corpus_matches_reference(spark, small_tables):
    table = pq.read_table(
        f"{small_tables}/documents.parquet", columns=["lang", "source", "text"]
    )
    assert_rows(
        source_divergence(spark, small_tables),
        reference_audit([row.values() for row in table.to_pylist()]),
    )


def test_job_matches_reference_sql(spark, data_root):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view("documents")
    result = source_divergence(spark, f"{data_root}/sf0.01")
    expected = conn.sql(SOURCE_DIVERGENCE_SQL)
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_stripes_count_document_frequency_and_per_source_term_frequency(spark):
    stripes = build_term_stripes(
        make_labelled_df(
            spark, [("en", "a", "To be, to2be"), ("en", "b", "be"), ("de", "a", "be")]
        )
    )
    assert_rows(
        stripes.select(
            "lang", "term", "n_docs", F.sort_array(F.arrays_zip("sources", "counts"))
        ),
        [
            ("en", "to", 1, [("a", 2)]),
            ("en", "be", 2, [("a", 2), ("b", 1)]),
            ("de", "be", 1, [("a", 1)]),
        ],
    )


def test_empty_input(spark):
    assert audit_sources(make_labelled_df(spark, [])).isEmpty()


def test_scaled_probabilities_are_exact_for_large_counts():
    rng = Random(6)
    totals = [rng.randrange(10**9, 10**15) for _ in range(2000)] + [7 * 10**13] * 3
    counts = [rng.randrange(total - 2) for total in totals[:-3]] + [
        7 * 10**12 - n for n in (1, 2, 3)
    ]
    expected = [
        1 + 10**9 * (count + 2) // total
        for count, total in zip(counts, totals, strict=True)
    ]
    assert scaled_probabilities(np.array(counts), np.array(totals)).tolist() == expected
