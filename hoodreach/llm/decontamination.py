"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import wrap_rows_with_key, let, merge_spans, total_span_length
from hoodreach.llm.phrase_index import (
    PhraseIndex,
    build_index,
    find_phrases,
    extract_terms,
)
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

WINDOW_WORDS = 10


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    def build_windows(terms: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - width + 1, F.lit(1)))
        return F.when(
            F.size(terms) > 0,
            F.transform(starts, lambda start: F.slice(terms, start, width)),
        )

    item_id = F.col("item_id").cast("string").alias("item_id")
    return benchmark.select(
        item_id, F.explode(let(extract_terms(), build_windows)).alias("words")
    ).distinct()


def _find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, width: int, slop: int
) -> DataFrame:
    """Return ``doc``, the matched spans (``hits``) and the matching ``item_ids`` for each contaminated document."""
    if width < 1:
        raise ValueError(f"a window needs at least one word, got {width}")
    windows = _build_benchmark_windows(benchmark, width)
    # Deduplicate so that a window shared by many items, such as a common instruction, is searched for once.
    phrases = scratch_table(
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrase_items = skew_join(windows, phrases, ["words"]).select("phrase_id", "item_id")
    matches = find_phrases(index, phrases, slop)
    hits = matches.groupBy("doc").agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("hits")
    )
    matched_items = skew_join(
        matches.select("doc", "phrase_id").distinct(), phrase_items, ["phrase_id"]
    )
    item_ids = matched_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contaminated = scratch_table(hits.join(item_ids, "doc"))
    delete_scratch_tables(phrases, matches)
    return contaminated


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hits``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each item is split into sliding windows of
    ``width`` terms; a shorter item forms a single window. ``hits`` holds the half-open spans of document
    term positions covered by any window match, allowing up to ``slop`` inserted words, and ``n_hit`` is
    their total length. ``item_ids`` are distinct and sorted as strings.

    Null or empty text in either table has no words and matches nothing. Items with the same ID count
    as one; an item with a null ID contributes to ``hits`` but is omitted from ``item_ids``.
    """
    return (
        index.lengths()
        .join(_find_benchmark_matches(index, benchmark, width, slop), "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            total_span_length(F.col("hits")).alias("n_hit"),
            F.coalesce("hits", F.array()).alias("hits"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("hits").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the documents that match no benchmark window, preserving all columns."""
    index = build_index(documents)
    contaminated = _find_benchmark_matches(index, benchmark, width, slop).select("doc")
    delete_scratch_tables(index.entries)
    return (
        wrap_rows_with_key(documents, index.key)
        .join(contaminated, "doc", "left_anti")
        .select("row.*")
    )
