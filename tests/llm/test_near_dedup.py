from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoodreach.llm import near_dedup, queries
from hoodreach.llm.minhash import (
    MinHashConfig,
    compute_min_max_signatures,
    compute_shingle_sets,
    sketch_texts,
)
from hoodreach.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equi_joins_only,
    assert_rows,
    documents,
    replace_words,
    lower,
    random_text,
    words,
)


def shingles(text, width):
    tokens = words(lower(text))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def reference_duplicate_groups(rows, width):
    """Group near duplicates by brute force, checking the Jaccard similarity of every document pair."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(
        rows, shingle_sets, groups, strict=True
    ):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def edge_case_rows():
    """Build variants above and below the threshold, a transitive chain, short texts and boilerplate-only overlaps."""
    rng = Random(3)
    base_text = random_text("base", 100)
    chain_words = words(random_text("chain", 200))
    texts = [
        replace_words(base_text, *rng.sample(range(100), rng.randint(1, 3)))
        for _ in range(60)
    ]
    texts += [" ".join(chain_words[i : i + 93]) for i in range(0, 100, 10)]
    texts += [
        f"{random_text('boilerplate', 80)} {random_text(i, rng.randint(5, 40))}"
        for i in range(40)
    ]
    texts += [
        random_text("exact", 43),
        random_text("exact", 53),
        random_text("miss", 42),
        random_text("miss", 53),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "words two",
        "É",
        "é",
        random_text("no id", 70),
        "again " * 9,
        *["hot copy"] * 60,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_groups_match_reference(spark, operators_used):
    rows = edge_case_rows()
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(shingle_words=4)
    )
    assert_rows(result, reference_duplicate_groups(rows, 4))
    assert_equi_joins_only(operators_used(result))


def test_finds_all_duplicates_when_all_documents_share_one_bucket(spark, monkeypatch):
    original_shared_buckets = near_dedup._shared_buckets
    original_confirmed = near_dedup._confirmed
    pair_counts = []

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(
        near_dedup,
        "_shared_buckets",
        lambda df: original_shared_buckets(df.withColumn("buckets", F.lit([0]))),
    )
    monkeypatch.setattr(near_dedup, "_confirmed", spy_confirmed)
    rows = edge_case_rows()
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows), block_nodes=16),
        reference_duplicate_groups(rows, 5),
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_similarity_estimate_is_unbiased_with_lower_variance_than_standard_minhash():
    rng, estimates = np.random.default_rng(0), []
    for _ in range(1500):
        hashes = rng.integers(2**63, size=10, dtype=np.uint64)
        left, right = compute_min_max_signatures([hashes[:8], hashes[3:]], 32)
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.006)
    assert np.var(estimates) < 0.5 * 0.5 / 64


@pytest.mark.parametrize("n_shingles", [5, 100])
def test_pairs_at_threshold_share_buckets_at_expected_rate(n_shingles):
    texts = [
        random_text(seed, n + 4)
        for seed in range(1000)
        for n in (n_shingles, n_shingles * 4 // 5)
    ]
    (sketches,) = sketch_texts(
        [pa.record_batch({"doc": range(len(texts)), "text": texts})], MinHashConfig()
    )
    buckets = np.array(sketches["buckets"].to_pylist())
    n_shared = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert n_shared.min() > 0 and n_shared.mean() == pytest.approx(
        40 * 0.8**5, rel=0.03
    )
    assert MinHashConfig().miss_rate < 1e-6


def test_no_hash_collisions_across_word_lengths():
    texts = [
        stem * n + suffix
        for n in range(1, 40)
        for stem in ("a", "\x00", "abcdefgh")
        for suffix in ("", "b", "bc")
    ]
    assert len(
        {int(hashes[0]) for hashes in compute_shingle_sets(pa.array(texts), 1)}
    ) == len(set(texts))


def test_filtering_keeps_exactly_one_row_per_group(spark):
    text = random_text("kept", 100)
    rows = [
        (None, text),
        (7, text),
        (3, replace_words(text, 50)),
        (3, replace_words(text, 50)),
        (3, "other"),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), rows[3:])


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, small_tables, stored_rows):
    assert_rows(
        queries.minhash_near_dedup(spark, small_tables),
        reference_duplicate_groups(stored_rows, 4),
    )
