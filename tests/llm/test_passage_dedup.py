import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from hoodreach.llm import corpus, passage_dedup, queries, seed_holders, shared_seeds
from hoodreach.llm.chaining import (
    PassageSearchConfig,
    align_chain,
    compute_chain_scores,
    find_collinear_chains,
    edit_distance,
    pick_seeds,
)
from hoodreach.llm.passage_dedup import dedup_passages, find_passages
from hoodreach.llm.words import MAX_BATCH_BYTES, rebatch_by_key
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


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def repeated_word_positions(rows, ngram_size):
    """Return each document's word positions covered by an n-gram that also occurs in an earlier document."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(rows):
        tokens = words(lower(text))
        ngrams = [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]
        repeated[doc_id] = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return repeated


def alignable_word_positions(copy, source):
    """Return the positions of ``copy`` in any passage from ``source``, using a full edit-distance matrix per start."""
    matches = np.array(copy)[:, None] == np.array(source)
    is_endpoint = matches[:-1, :-1] & matches[1:, 1:]
    covered = set()
    for start, source_start in np.argwhere(
        is_endpoint & ~np.pad(matches, ((1, 0), (1, 0)))[:-2, :-2]
    ):
        edits = prefix_lengths = np.arange(len(source) - source_start + 1)
        for end in range(start + 1, len(copy) + 1):
            costs = np.append(
                edits[0] + 1,
                np.minimum(
                    edits[1:] + 1, edits[:-1] + ~matches[end - 1, source_start:]
                ),
            )
            edits = np.minimum.accumulate(costs - prefix_lengths) + prefix_lengths
            if (
                end - start >= 50
                and (
                    is_endpoint[end - 2, source_start + 48 :]
                    & (5 * edits[50:] <= end - start)
                ).any()
            ):
                covered.update(range(start, end))
    return covered


def apply_random_edits(passage, n_edits, rng):
    """Return the passage with ``n_edits`` random word substitutions, deletions or insertions."""
    edited = [[word] for word in passage]
    for i in rng.sample(range(len(passage)), n_edits):
        new_word = f"new{rng.random()}"
        edited[i] = rng.choice([[new_word], [new_word], [], [passage[i], new_word]])
    return [word for chunk in edited for word in chunk]


def pad_passage(passage, rng):
    prefix, suffix = (
        words(random_text(rng.random(), rng.randint(0, 30))) for _ in range(2)
    )
    return prefix + passage + suffix


def max_python_operators_per_stage(df):
    """Return the maximum number of Python operators chained in the plan with no exchange between them."""
    ancestors, max_operators = [(-1, 0)], 0
    for indent, name in re.findall(
        r"^(\W*)(\w+)", df._jdf.queryExecution().executedPlan().toString(), re.MULTILINE
    ):
        while ancestors[-1][0] >= len(indent):
            ancestors.pop()
        n_operators = 0 if "Exchange" in name else ancestors[-1][1] + ("Arrow" in name)
        ancestors.append((len(indent), n_operators))
        max_operators = max(max_operators, n_operators)
    return max_operators


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_scores_match_quadratic_recurrence(seed):
    rng, scores = Random(seed), []
    anchors = sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(80)})
    for copy_pos, source_pos in anchors:
        predecessors = zip(anchors, scores, strict=False)
        candidates = [
            score - (copy_pos - x) - (source_pos - y)
            for (x, y), score in predecessors
            if x < copy_pos and y < source_pos
        ]
        scores.append(12 + max([0, *candidates]))
    assert compute_chain_scores(anchors, 12)[0] == scores


def test_chains_exclude_outliers_and_split_at_large_gaps():
    anchors = [(0, 100), (10, 110), (15, 5), (20, 121), (200, 300), (210, 310)]
    assert sorted(find_collinear_chains(anchors, 64)) == [[0, 1, 3], [2], [4, 5]]


def test_edit_distance_matches_reference_levenshtein():
    rng = Random(0)
    for _ in range(500):
        left, right = (rng.choices("abc", k=rng.randint(0, 9)) for _ in range(2))
        distance = levenshtein(left, right)
        assert edit_distance(left, right, 4) == (distance if distance <= 4 else None)


def test_chain_splits_where_texts_diverge():
    first = words(random_text(1, 60))
    second = words(random_text(2, 60))
    copy = first + words(random_text(3, 20)) + second
    source = first + words(random_text(4, 25)) + second
    alignments = align_chain(
        copy, source, [(10, 10), (45, 45), (90, 95)], PassageSearchConfig()
    )
    assert list(alignments) == [(0, 60, 0, 60, 0), (80, 140, 85, 145, 0)]


def test_finds_exact_and_edited_passages_with_correct_bounds(spark):
    passage = random_text("passage", 200)
    edited = words(replace_words(passage, 30, 31, 120))
    edited[160:160] = ["inserted"]
    del edited[70]
    rows = [
        (1, f"{random_text(1, 10)} {passage} {random_text(2, 300)}"),
        (2, f"{random_text(3, 100)} {' '.join(edited)} {random_text(4, 5)}"),
        (3, f"{random_text('passage', 50).replace('a', 'A')} {random_text(5, 80)}"),
        (4, f"{random_text(6, 80)} {random_text('passage', 49)}"),
        (5, f"{passage} {random_text(7, 3)} {passage}"),
    ]
    expected = [
        (2, 100, 300, 1, 10, 210, 5),
        (3, 0, 50, 1, 10, 60, 0),
        (5, 0, 200, 1, 10, 210, 0),
    ]
    assert_rows(
        find_passages(documents(spark, rows)), [*expected, (5, 203, 403, 1, 10, 210, 0)]
    )


def test_finds_passage_despite_earlier_partial_match(spark):
    passages = [words(random_text(f"mosaic {i}", 60)) for i in range(20)]
    rows = [(i, " ".join(passage[:35])) for i, passage in enumerate(passages)]
    rows += [
        (offset + i, " ".join(passage))
        for offset in (100, 200)
        for i, passage in enumerate(passages)
    ]
    assert_rows(
        find_passages(documents(spark, rows)),
        [(200 + i, 0, 60, 100 + i, 0, 60, 0) for i in range(20)],
    )


def test_short_single_word_run_does_not_mask_duplicate_of_long_run(spark):
    # The repeated-word texts are synthetic.
    rows = [(1, "again " * 45), (2, "again " * 500), (3, "again " * 500)]
    assert_rows(find_passages(documents(spark, rows)), [(3, 0, 500, 2, 0, 500, 0)])


def test_finds_duplicates_when_earlier_fragments_contain_all_seeds(spark):
    passage = words(random_text("fragments", 60))
    rows = [
        (1, " ".join(passage[:40])),
        (2, " ".join(passage[20:])),
        *((i, " ".join(passage)) for i in (3, 4, 5)),
    ]
    assert_rows(
        find_passages(documents(spark, rows)), [(i, 0, 60, 3, 0, 60, 0) for i in (4, 5)]
    )


def test_finds_all_exact_duplicates_among_fragments_and_periodic_runs(spark):
    # The periodic and fragmented texts are synthetic.
    rng = Random(7)
    base_words = words(random_text("cut up", 400))
    texts = [base_words[i : i + 40] for i in range(0, 400, 20)]
    texts += [
        base_words[i : i + rng.randint(45, 130)] for i in rng.choices(range(350), k=40)
    ]
    for period in (1, 2, 5, 13, 30):
        run = words(random_text(f"period {period}", period)) * 800
        for length in (45, 49, 50, 500, 60, 500, 51, 700):
            prefix, suffix = (
                words(random_text(rng.random(), rng.randint(0, 20))) for _ in range(2)
            )
            texts.append(prefix + run[rng.randrange(period) :][:length] + suffix)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    missed = repeated_word_positions(rows, 50)
    for row in find_passages(documents(spark, rows)).collect():
        copy = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(copy) == row.end - row.start >= 50
        assert edit_distance(copy, source, row.edits) is not None
        missed[row.doc_id] -= set(range(row.start, row.end))
    assert not any(missed.values())


def test_high_recall_with_every_tenth_word_replaced(spark):
    sources = [
        (i, f"{random_text(f'before {i}', 30)} {random_text(i, 100)}")
        for i in range(100)
    ]
    copies = [
        (
            100 + i,
            f"{replace_words(random_text(i, 100), *range(5, 100, 10))} {random_text(-i - 500, 30)}",
        )
        for i in range(100)
    ]
    pairs = {
        (row.doc_id, row.source_id)
        for row in find_passages(documents(spark, sources + copies)).collect()
    }
    assert pairs <= {(100 + i, i) for i in range(100)} and len(pairs) >= 97


def test_edited_passages_closely_match_all_pairs_alignment(spark):
    # The fragmented and edited texts are synthetic.
    rng, texts = Random(3), []
    for topic in range(12):
        passage = words(random_text(f"topic {topic}", 120))
        texts += [pad_passage(passage[i : i + 40], rng) for i in range(0, 100, 20)]
        for _ in range(8):
            excerpt = passage[rng.randrange(20) :][: rng.randint(55, 100)]
            texts.append(
                pad_passage(
                    apply_random_edits(excerpt, rng.randint(0, len(excerpt) // 7), rng),
                    rng,
                )
            )
    expected = [set() for _ in texts]
    for source_id, doc_id in combinations(range(len(texts)), 2):
        expected[doc_id] |= alignable_word_positions(texts[doc_id], texts[source_id])
    actual = [set() for _ in texts]
    for row in find_passages(
        documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    ).collect():
        copy = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert (
            row.source_id < row.doc_id
            and levenshtein(copy, source) <= row.edits <= len(copy) / 5
        )
        actual[row.doc_id].update(range(row.start, row.end))
    assert all(
        positions <= expected_positions
        for positions, expected_positions in zip(actual, expected, strict=True)
    )
    assert sum(map(bool, actual)) >= 0.97 * sum(map(bool, expected)) >= 70
    assert sum(map(len, actual)) >= 0.95 * sum(map(len, expected))


@pytest.mark.parametrize("behind_fragments", [False, True])
def test_recall_is_at_least_90_percent_up_to_max_edit_rate(spark, behind_fragments):
    rng, rows = Random(5), []
    cases = [
        (n_words, n_words * percent // 100)
        for n_words in (60, 100)
        for percent in (2, 10, 15, 20)
    ]
    for i in range(100 * len(cases)):
        n_words, n_edits = cases[i // 100]
        passage = words(random_text(f"planted {i}", n_words))
        copy = words(
            replace_words(" ".join(passage), *rng.sample(range(n_words), n_edits))
        )
        rows += [(i, pad_passage(passage, rng)), (1000 + i, pad_passage(copy, rng))]
        if behind_fragments:
            rows += [
                (-100 * i - start - 1, passage[start : start + 40])
                for start in range(0, n_words - 20, 20)
            ]
    matches = find_passages(
        documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows])
    ).collect()
    assert all(row.doc_id == 1000 + row.source_id for row in matches)
    n_found = np.bincount(
        [source_id // 100 for source_id in {row.source_id for row in matches}]
    )
    assert n_found.min() >= 90 and n_found[0] == n_found[4] == 100


@pytest.mark.parametrize(("block", "crowd"), [(8192, 8192), (40, 8192), (40, 100)])
def test_finds_source_among_hundreds_of_candidates_regardless_of_blocking(
    spark, monkeypatch, operators_used, block, crowd
):
    monkeypatch.setattr(seed_holders, "BLOCK_HOLDERS", block)
    monkeypatch.setattr(seed_holders, "CROWD_HOLDERS", crowd)
    rng = Random(9)
    passage = words(random_text("footer", 60))
    # The copy's only intact seeds are in its first 44 words, which hundreds of documents share.
    copy = words(replace_words(" ".join(passage), 44, 48, 52, 56))
    del copy[10]
    texts = [pad_passage(passage[:44], rng) for _ in range(300)] + [passage[:44]] * 50
    texts[200:200] = [passage, passage]
    rows = [(i, " ".join(text)) for i, text in enumerate([*texts, copy])]
    result = find_passages(documents(spark, rows))
    assert_rows(result, [(201, 0, 60, 200, 0, 60, 0), (352, 0, 59, 200, 0, 60, 5)])
    assert_equi_joins_only(operators_used(result))


def test_rebatch_splits_on_key_boundaries():
    batch_keys = [[1, 1], [], [1, 2], [2], [3], [3, 4, 5]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2, 2],
        [3, 3, 4],
        [5],
    ]


def test_dedup_keeps_only_first_occurrence_of_common_passage(spark):
    common_passage = random_text("hot", 55)
    copies = [(i, f"Ünï{i}\n{common_passage}\n\nend{i}") for i in range(100)]
    rows = [
        *copies,
        *EDGE_CASE_ROWS,
        (9100, random_text("no id", 70)),
        (9101, "again " * 500),
        (9102, random_text("twin", 70)),
    ]
    expected = [
        (0, 0, copies[0][1]),
        *((i, 55, f"Ünï{i}\nend{i}") for i in range(1, 100)),
    ]
    expected += [(doc_id, 0, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected += [(9100, 70, ""), (9101, 500, ""), (9102, 70, "")]
    assert_rows(
        dedup_passages(documents(spark, rows)).select(
            "doc_id", "n_removed_words", "text"
        ),
        expected,
    )


def test_serialized_block_uses_few_bytes_per_occurrence():
    deltas = np.random.default_rng(0).integers(1, 40, (3, 50_000))
    occurrences = dict(
        zip(seed_holders.PLACE[1:], deltas.cumsum(axis=1, dtype=np.int32), strict=True)
    )
    block = shared_seeds._serialize_block(
        [pa.record_batch({"seed": np.arange(50_000), **occurrences})]
    )
    assert len(block["places"][0].as_py()) < 5 * 50_000


def test_rare_and_common_seeds_anchor_to_earliest_document(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "RARE_PLACES", 3)
    rows = [(i, random_text("rare" if i < 3 else "common", 60)) for i in range(9)]
    expected = [
        (i, 0, 60, 0 if i < 3 else 3, 0, 60, 0) for i in range(9) if i not in (0, 3)
    ]
    assert_rows(find_passages(documents(spark, rows)), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_anchors_match_with_and_without_broadcasting_common_seeds(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(passage_dedup, "RARE_PLACES", 3)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    docs_by_seed = {10: [1, 1, 2], 20: [None, 1, 2, 2, 3], 30: [2, 2, 3, 4]}
    rows = [
        (seed, (doc, 0), pos, 0, 9, len(docs))
        for seed, docs in docs_by_seed.items()
        for pos, doc in enumerate(docs)
    ]
    anchored_df = passage_dedup._anchor_to_earliest(
        spark.createDataFrame(rows, f"{passage_dedup._SEED_SCHEMA}, n_places int")
    )
    exploded_df = anchored_df.selectExpr("doc.doc_id", "inline(anchors)")
    expected = [
        (seed, doc, pos, docs_by_seed[seed][0], 0)
        for seed, (doc, _), pos, *_ in rows
        if doc != docs_by_seed[seed][0]
    ]
    assert_rows(
        exploded_df.select(
            "seed", "doc_id", "position", "source_id", "source_position"
        ),
        expected,
    )


def test_each_task_uses_at_most_one_python_worker(spark, monkeypatch):
    operator_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        operator_counts.append(max_python_operators_per_stage(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    # Spark treats an input of unknown size as large, so a join would broadcast the other side.
    rdd = spark.sparkContext.parallelize(
        [(i, random_text("copied", 60)) for i in range(2)], 2
    )
    result = find_passages(spark.createDataFrame(rdd, "doc_id bigint, text string"))
    assert_rows(result, [(1, 0, 60, 0, 0, 60, 0)])
    assert max(operator_counts) == 1


def test_text_batches_sent_to_python_respect_size_limit(spark, monkeypatch):
    def pick_seeds_with_size_check(batches, search, schema):
        for batch in batches:
            if batch.nbytes > 1.1 * MAX_BATCH_BYTES:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from pick_seeds([batch], search, schema)

    monkeypatch.setattr(passage_dedup, "pick_seeds", pick_seeds_with_size_check)
    rows = [
        (i, random_text("padded", 60) + " " * (MAX_BATCH_BYTES // 20))
        for i in range(60)
    ]
    result = find_passages(documents(spark, rows).coalesce(1))
    assert_rows(result, [(i, 0, 60, 0, 0, 60, 0) for i in range(1, 60)])


@pytest.mark.parametrize("own_limit", [None, "64k"])
def test_session_batch_limit_is_restored_after_failure(spark, configured, own_limit):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configured({config_key: own_limit} if own_limit else {})
    with pytest.raises(InterruptedError), passage_dedup._limit_arrow_batch_size(spark):
        assert spark.conf.get(config_key) == (own_limit or str(MAX_BATCH_BYTES))
        raise InterruptedError
    assert spark.conf.get(config_key, None) == own_limit


def test_passage_removal_preserves_other_whitespace_without_python_operators(spark):
    first = random_text("one", 60)
    second = random_text("other", 60)
    # The special characters are synthetic test data.
    cases = [
        (first, first),
        (f" {second}\n", f" {second}\n"),
        (f"\t\n {first} \r\n", "\t\n "),
        (f"{first}\x0b\x0cend\n", "end\n"),
        (
            f"a\xa0b\u2028c  {first}\n\n\U0001f600\x00\x1c\x85\t{second}",
            "a\xa0b\u2028c  \U0001f600\x00\x1c\x85\t",
        ),
        (f"\nfirst {second} {first}  last ", "\nfirst last "),
    ]
    result = dedup_passages(
        documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert_rows(
        result.select("doc_id", "text"),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )
    assert max_python_operators_per_stage(result) == 0


def test_empty_input(spark):
    assert dedup_passages(documents(spark, [])).isEmpty()


def test_job_removes_all_long_duplicates_and_preserves_original_text(
    spark, small_tables, stored_rows
):
    must_remove = repeated_word_positions(stored_rows, 50)
    may_remove = repeated_word_positions(stored_rows, 3)
    assert any(must_remove.values())
    for row in queries.substring_dedup(spark, small_tables).collect():
        removed = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert must_remove[row.doc_id] <= removed
        assert len(removed - may_remove[row.doc_id]) <= 0.2 * len(removed)
        assert (row.n_removed_words, row.has_repeats) == (len(removed), bool(removed))
