"""Deduplicate runs of lines across the corpus using only native Spark expressions.

Lines are compared in sliding windows of three. The first occurrence of each window is kept, and the
lines of later occurrences are removed. A single common line, such as a greeting, is therefore
preserved, while a duplicated block is removed entirely, however long, because its windows overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import (
    WORD_PATTERN,
    wrap_rows_with_key,
    document_key,
    let,
    merge_spans,
    total_span_length,
    text_or_empty,
)
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

WINDOW_LINES = 3


def _hash_line_windows(width: int) -> Column:
    """Return a 128-bit hash and line number span for each window of ``width`` lines, skipping lines without words."""
    numbered_lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, i: F.struct(line.alias("text"), i.alias("number")),
    )

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            texts = [lines[start + offset]["text"] for offset in range(width)]
            return F.struct(
                F.xxhash64(*texts).alias("high"),
                F.xxhash64(F.lit(1), *texts).alias("low"),
                lines[start]["number"].alias("start"),
                (lines[start + width - 1]["number"] + 1).alias("end"),
            )

        return F.when(
            F.size(lines) >= width,
            F.transform(F.sequence(F.lit(0), F.size(lines) - width), hash_window),
        )

    return let(
        F.filter(numbered_lines, lambda line: line["text"].rlike(WORD_PATTERN)),
        hash_windows,
    )


def _find_duplicate_spans(documents: DataFrame, key: Column, width: int) -> DataFrame:
    """Return ``doc`` and the line number spans to drop (``removed``) for each document with a duplicate window."""
    if width < 1:
        raise ValueError(f"a window needs at least one line, got {width}")
    windows = scratch_table(
        documents.select(key, "text").select("doc", F.inline(_hash_line_windows(width)))
    )
    position = F.struct("doc", "start")
    # Partial aggregation reduces a hot key to one row per task before the shuffle, and a skewed join can be split.
    first_occurrences = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = skew_join(windows, first_occurrences, ["high", "low"]).filter(
        position != F.col("first")
    )
    merged_spans = merge_spans(F.collect_set(F.struct("start", "end")))
    spans = scratch_table(duplicates.groupBy("doc").agg(merged_spans.alias("removed")))
    delete_scratch_tables(windows)
    return spans


def _remove_lines(text: Column, removed_spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(removed_spans["end"], 0)
        ends = F.array_append(removed_spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.when(removed_spans.isNull(), text).otherwise(
        F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")
    )


def dedup_lines(documents: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed_lines``, ``removed`` and the deduplicated ``text`` for each row.

    Lines are split on ``\\n`` and compared exactly. Windows skip blank lines, which are dropped only if
    they fall inside a removed window. ``removed`` holds half-open spans of zero-based line numbers.
    Duplicates within a document are also removed. Null text stays null and has no lines; text with fewer
    than ``width`` lines is unchanged. Rows with the same ID and text are not deduplicated against each other.
    """
    key = document_key(documents)
    texts = documents.select(key, F.col("text").cast("string").alias("text"))
    text = F.col("text")
    removed_spans = F.col("removed")
    return texts.join(
        _find_duplicate_spans(documents, key, width), "doc", "left"
    ).select(
        "doc.doc_id",
        F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(removed_spans).alias("n_removed_lines"),
        F.coalesce(removed_spans, F.array()).alias("removed"),
        _remove_lines(text, removed_spans).alias("text"),
    )


def drop_repeated_lines(documents: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Return the documents with ``text`` deduplicated as in ``dedup_lines``, preserving all columns.

    A document is dropped if deduplication removes all its words. ``n_chars``, if present, is recomputed
    for modified text.
    """
    key = document_key(documents)
    is_unchanged = F.col("removed").isNull()
    docs_with_spans = wrap_rows_with_key(documents, key).join(
        _find_duplicate_spans(documents, key, width), "doc", "left"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        docs_with_spans.withColumn(
            "text", _remove_lines(F.col("row.text"), F.col("removed"))
        )
        .filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .select(updated_row.alias("row"))
        .select("row.*")
    )
