import re
from hashlib import sha256
from random import Random

import pytest

from hoodreach.llm import corpus, phrase_index, queries
from hoodreach.llm.decontamination import drop_contaminated, find_contamination
from hoodreach.llm.phrase_index import build_index, find_phrases, open_index
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_rows,
    documents,
    lower,
    random_text,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(rows, items, width):
    """Compute contamination by brute force, matching every document n-gram against the benchmark n-grams."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - width + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + width]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize("broadcast_rows", [0, corpus.BROADCAST_ROWS])
def test_hits_match_reference_with_and_without_broadcast(
    spark, configured, monkeypatch, operators_used, broadcast_rows
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)

    def generate_text(max_words):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "c_d", "É", "é", "7"], k=rng.randint(2, max_words)
            )
        )

    rows = [(i, generate_text(25)) for i in range(120)] + EDGE_CASE_ROWS
    items = [(i, generate_text(7)) for i in range(8, 20)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, random_text("twin", 9)),
        (None, random_text("no id", 6)),
        (4, "again " * 6),
    ]
    items += [
        (5, random_text("two texts", 5)),
        (5, random_text("two texts", 5)),
        (6, "never seen words"),
        (7, "i\u0307stanbul"),
    ]
    result = find_contamination(
        build_index(documents(spark, rows)), benchmark(spark, items), width=4
    )
    assert_rows(result.drop("hits"), reference_contamination(rows, items, 4))
    assert_no_python_udfs(operators_used(result))


def test_intermediate_row_count_and_size_are_bounded_for_long_repetitive_text(
    spark, monkeypatch
):
    original_scratch_table = phrase_index.scratch_table
    sizes = []

    def spy_scratch_table(df):
        scratch_df = original_scratch_table(df)
        sizes.append(
            scratch_df.selectExpr("count(*)", "max(length(to_json(struct(*))))").first()
        )
        return scratch_df

    monkeypatch.setattr(phrase_index, "scratch_table", spy_scratch_table)
    rng = Random(2)
    rows = [(1, " ".join(rng.choices("01", k=200_000))), (2, "0 1 0")]
    items = [(i, " ".join(rng.choices("01", k=12))) for i in range(120)]
    result = find_contamination(
        build_index(documents(spark, rows)), benchmark(spark, items)
    )
    assert_rows(result.drop("hits"), reference_contamination(rows, items, 10))
    max_rows, max_row_chars = map(max, zip(*sizes, strict=True))
    assert max_rows <= 200_005 and max_row_chars < len(rows[0][1]) / 2


@pytest.mark.parametrize("n_terms", [1, 2, 5])
def test_proximity_search_allows_gaps_but_requires_order(spark, n_terms):
    texts = [
        "red fox runs",
        "a red old fox runs",
        "red x fox y runs",
        "red x y fox z runs",
        "fox red runs",
        "red runs",
    ]
    index = build_index(documents(spark, list(enumerate(texts))))
    phrases_df = spark.createDataFrame(
        [(0, ["red", "fox", "runs"]), (1, [])], "phrase_id bigint, words array<string>"
    )
    matches_df = find_phrases(index, phrases_df, slop=2, n_terms=n_terms)
    assert_rows(
        matches_df.select("doc.doc_id", "start", "end"),
        [(0, 0, 3), (1, 1, 5), (2, 0, 5)],
    )


def test_persisted_index_is_complete_and_reusable(spark, tmp_path):
    docs_df = documents(spark, [(1, "to be or not to be"), (2, "not to worry")])
    assert build_index(docs_df, str(tmp_path / "index")).postings.count() == 9
    result = find_contamination(
        open_index(docs_df, str(tmp_path / "index")), benchmark(spark, [(1, "To be!")])
    )
    assert_rows(result.select("doc_id", "hits"), [(1, [(0, 2), (4, 6)]), (2, [])])


def test_filtering_distinguishes_texts_with_same_id(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df,
        benchmark(
            spark,
            [(1, random_text("one id", 10)), (2, f"{random_text('twin', 9)} differs")],
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] != random_text("one id", 70)],
    )


def test_empty_inputs(spark):
    assert find_contamination(
        build_index(documents(spark, [])), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_job_matches_reference(spark, small_tables, stored_rows):
    items = (
        spark.read.parquet(f"{small_tables}/benchmark.parquet")
        .select("item_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, matched_ids, is_contaminated in reference_contamination(
            stored_rows, items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_decontamination(spark, small_tables), expected)
