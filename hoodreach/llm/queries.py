"""Queries that run each corpus operator, with its standard settings, on a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.llm import quality
from hoodreach.llm.bpe import Vocabulary, decode_documents, encode_documents
from hoodreach.llm.capture_index import build_capture_index
from hoodreach.llm.corpus import read_corpus_table
from hoodreach.llm.decontamination import find_contamination
from hoodreach.llm.line_dedup import dedup_lines
from hoodreach.llm.lm_scoring import score_documents
from hoodreach.llm.minhash import MinHashConfig
from hoodreach.llm.near_dedup import find_near_duplicate_groups
from hoodreach.llm.packing import chunk_documents, pack_pieces
from hoodreach.llm.passage_dedup import dedup_passages
from hoodreach.llm.periodic_runs import collapse_runs
from hoodreach.llm.phrase_index import build_index
from hoodreach.llm.pii import find_personal_data, fit_tagger
from hoodreach.llm.pii_patterns import PII_KINDS
from hoodreach.llm.source_divergence import audit_sources
from hoodreach.llm.token_store import (
    read_token_store,
    with_checksums,
    write_token_store,
)
from hoodreach.llm.warc import read_warc, resolve_revisits, write_warc
from hoodreach.sources.scratch import new_scratch_path, scratch_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it fails a base rule, and whether it is kept."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(
        _read_documents(spark, data_dir), report=metrics
    )
    base_failed = quality.fails_any(quality.BASE_RULES, evaluated).alias("base_failed")
    return evaluated.select("doc_id", *metrics, base_failed, "kept")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at 80% of their four-word shingles, and whether it stays."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report their sources."""
    deduped = dedup_passages(_read_documents(spark, data_dir))
    source_ids = F.sort_array(F.array_distinct("passages.source_id")).alias(
        "source_ids"
    )
    has_repeats = (F.col("n_removed_words") > 0).alias("has_repeats")
    return deduped.select(
        "doc_id", has_repeats, "n_removed_words", source_ids, "passages", "text"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and index each capture in its URL's history.

    If ``out_dir`` is omitted, the archives go to a session-scoped scratch directory.
    """
    warc_dir = out_dir or new_scratch_path(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = resolve_revisits(scratch_table(read_warc(spark, warc_dir)))
    return build_capture_index(records.drop("record_id", "refers_to_record")).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def orc_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the documents as token ids, then read back each document's position, length and checksum.

    If ``out_dir`` is omitted, the store goes to a session-scoped scratch directory.
    """
    path = out_dir or new_scratch_path(spark)
    write_token_store(_read_documents(spark, data_dir), path)
    return with_checksums(read_token_store(spark, path))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of the matched items."""
    index = build_index(_read_documents(spark, data_dir))
    return find_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three or more lines from each document, and report what was removed."""
    return dedup_lines(_read_documents(spark, data_dir))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a trigram model trained on about 6/7 of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(_read_documents(spark, data_dir), held_out)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a 4,096-token sequence and a position within it."""
    return pack_pieces(chunk_documents(_read_documents(spark, data_dir)))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, and all spans as ``kind:start:end``.

    The last two columns count all spans and the secrets among them.
    """

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str, spans_col: str = "pattern_spans") -> Column:
        return (
            F.size(F.filter(spans_col, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    return find_personal_data(documents, fit_tagger(documents)).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        count_spans("secret", "spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE; return its token count and digests of its ids and text."""
    vocabulary = Vocabulary.load()
    encoded = encode_documents(
        _read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    ).select(
        "*",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
    )
    decoded = decode_documents(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise vocabulary divergence between each language's sources, and their most distinctive terms."""
    return audit_sources(_read_documents(spark, data_dir))


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs of twelve or more words, and its text with each run collapsed."""
    return collapse_runs(_read_documents(spark, data_dir))
