"""Shared utilities for corpus operators: table readers, document keys and small query plan helpers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.skew import skew_join
from hoodreach.sources.tables import spread, table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id:bigint,digest:bigint>"

# Row limit for broadcast joins: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning it if it is too small to use all cores."""
    path = table_path(data_dir, name)
    return spread(spark.read.parquet(path), path)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key(documents: DataFrame) -> Column:
    """Return a non-null ``doc`` key for sorting results and joining them back to ``documents``.

    The key combines the id with a digest of the text to distinguish documents with null or duplicate ids.
    If all ids are unique and non-null, the digest is 0 and adds almost no shuffle data. Select the key
    before exploding a text: in the same projection as a generator, it would rehash the text for every
    generated row.
    """
    n_rows, n_ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    digest = F.lit(0).cast("bigint") if n_rows == n_ids else F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    ).alias("doc")


def wrap_rows_with_key(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``doc`` and nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return documents.select(key, F.struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference in ``body``, even once per array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_fixed_width_table(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table of fixed-width rows, using a broadcast join up to ``BROADCAST_ROWS``, else a skew join."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    return skew_join(df, lookup_df, [key], how)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans into a sorted array of disjoint spans.

    With starts and ends sorted separately, a gap occurs exactly where a start exceeds the previous
    end, so no running maximum is needed.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(sorted_bounds, lambda bounds: merge(bounds["starts"], bounds["ends"]))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        zero,
    )
