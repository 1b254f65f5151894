from random import Random

import pytest
from pyspark.sql import functions as F

from hoodreach.llm import queries
from hoodreach.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_rows,
    documents,
    words,
)


def reference_line_dedup(rows, width=3):
    """Scan documents in ID order and remove every window of lines that has already been seen."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for indices in zip(
            *(nonblank_indices[offset:] for offset in range(width)), strict=False
        ):
            window = tuple(lines[i] for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, len(lines), len(removed_indices), deduped_text)
    return [results[row] for row in rows]


def test_overlapping_windows_are_removed_as_one_span(spark, operators_used):
    rows = [(2, "x\na\nb\n\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd"), (3, "k\nk\nk\nk\nk")]
    expected = [
        (1, 4, 0, [], "a\nb\nc\nd"),
        (2, 9, 5, [(1, 6)], "x\ny\na\nb"),
        (3, 5, 4, [(1, 5)], "k"),
    ]
    result = dedup_lines(documents(spark, rows))
    assert_rows(result, expected)
    assert_no_python_udfs(operators_used(result))


@pytest.mark.parametrize("width", [1, 3])
def test_matches_reference_on_random_lines(spark, width):
    rng = Random(width)
    lines = [*"abcdefghij", "", " ", "a ", "A", "a\r"]
    rows = [
        (i, "\n".join(rng.choices(lines, k=rng.randint(1, 30)))) for i in range(150)
    ]
    rows += [
        (200 + i, f"own {i}\nhot\nhotter\nhottest") for i in range(80)
    ] + EDGE_CASE_ROWS
    assert_rows(
        dedup_lines(documents(spark, rows), width).drop("removed"),
        reference_line_dedup(rows, width),
    )


def test_null_id_sorts_first_and_duplicate_ids_keep_one_copy(spark):
    rows = [(None, "a\nb\nc"), (0, "a\nb\nc"), (5, "d\ne\nf\ng"), (5, "d\ne\nf\nh")]
    result = dedup_lines(documents(spark, rows)).select("doc_id", "n_removed_lines")
    assert_rows(result, [(None, 0), (0, 3), (5, 0), (5, 3)])


def test_filtering_updates_lengths_and_drops_only_emptied_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "\na\nb\nc\n"), (3, "é\na\nb\nc"), (4, None), (5, "")]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(99).cast("bigint"))
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text", "n_chars"),
        [(1, "a\nb\nc", 99), (3, "é", 1), (4, None, 99), (5, "", 99)],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_job_matches_reference(spark, small_tables, stored_rows):
    assert_rows(
        queries.line_dedup(spark, small_tables).drop("removed"),
        reference_line_dedup(stored_rows),
    )
