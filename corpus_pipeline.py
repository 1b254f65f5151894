"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, regardless of their names or null values. Every stage
processes texts of any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from hoodreach.llm.corpus import read_corpus_table
from hoodreach.llm.decontamination import drop_contaminated
from hoodreach.llm.line_dedup import drop_repeated_lines
from hoodreach.llm.near_dedup import drop_near_duplicates
from hoodreach.llm.packing import build_packed_sequences
from hoodreach.llm.quality import drop_low_quality
from hoodreach.sources.scratch import (
    dropping_shuffle_files,
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
)
from hoodreach.sources.stores import store

# Output table name for each stage whose result is published.
OUTPUT_TABLES = {
    "decontamination": "training_documents",
    "packing": "training_sequences",
}


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicates get the same result
    regardless of their ids.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines, and drop documents that become empty.

    The first occurrence is the one with the smallest id, nulls first. Rows with the same id and text tie, and
    both keep their lines. Null and empty texts have no lines and pass through unchanged.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Null ids sort first, and one copy of duplicate rows is kept. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows get the same result, and different texts
    that share an id are evaluated separately.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens: ``sequence_id``, ``ids``, ``pieces`` and ``doc_ids``.

    Only documents over the limit are split, into pieces of that size. A null or empty text is encoded as just
    the end token id, and duplicate rows are each packed.
    """
    return build_packed_sequences(docs).selectExpr("*", "pieces.doc_id AS doc_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training sequences.

    The sequences are written to ``training_sequences`` and the cleaned texts they encode to
    ``training_documents``, under ``out_dir`` or, by default, a new subdirectory of the shared directory.
    Intermediate results are also written there and deleted once consumed, so losing an executor never
    requires recomputing more than one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_folder = resolve_output_folder(spark, out_dir)
    for name, stage in STAGES:
        input_df = docs
        result_df = stage(spark, docs, sf_dir)
        with dropping_shuffle_files(spark):
            docs = (
                store(result_df, f"{output_folder}/{OUTPUT_TABLES[name]}")
                if name in OUTPUT_TABLES
                else scratch_table(result_df)
            )
        delete_scratch_tables(input_df)
    return docs
