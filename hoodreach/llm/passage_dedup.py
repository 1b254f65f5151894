"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Seeds shared between documents are joined, chained in order and aligned, as in DNA read mapping. Each of three
passes handles what the previous passes left uncovered, and a passage's first occurrence is always kept.

1. Anchor every seed to its earliest occurrence. This resolves nearly all duplicates, and the number of
   matches is linear rather than quadratic in the number of documents that share a passage.
2. The earliest document may contain too little of the passage, so compare every uncovered seed with all
   its earlier occurrences (``seed_holders``) and anchor it to the first that lies in a matching passage.
3. Compare spans of ``min_words`` exactly, which requires no seed (``exact_repeats``).

Every exact duplicate is found, and an edited one is found if at least one seed is intact. With 20% of the
words changed, that holds for 99% of 60-word passages and nearly all 100-word passages.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoodreach.llm.chaining import (
    PassageSearchConfig,
    align_chains,
    chain_anchors,
    pick_seeds,
)
from hoodreach.llm.corpus import (
    KEY_TYPE,
    WORD_PATTERN,
    document_key,
    join_fixed_width_table,
    let,
    merge_spans,
    total_span_length,
    text_or_empty,
)
from hoodreach.llm.exact_repeats import hash_spans, join_spans, pick_stretches
from hoodreach.llm.seed_holders import (
    OCCURRENCE_SCHEMA,
    PLACE,
    find_candidate_occurrences,
    match_to_sources,
)
from hoodreach.llm.shared_seeds import find_shared_seeds
from hoodreach.llm.surroundings import add_surroundings, code_words
from hoodreach.llm.words import MAX_BATCH_BYTES
from hoodreach.operators.sieve import apply_bloom_filter, split_by_bloom_filter
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

# Maximum number of occurrences of a seed that are shuffled to a single task to find the earliest.
RARE_PLACES = 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

_CODE_SCHEMA = f"doc {KEY_TYPE}, codes binary"
_SEED_SCHEMA = f"seed bigint, doc {KEY_TYPE}, position int, from_byte int, to_byte int"
_EXCERPT_TYPE = f"struct<doc:{KEY_TYPE},from_byte:int,to_byte:int>"
_CHAIN_SCHEMA = f"copy {_EXCERPT_TYPE}, source {_EXCERPT_TYPE}, positions array<int>, source_positions array<int>"
_SEGMENT_SCHEMA = f"seed bigint, doc {KEY_TYPE}, start int, end int"
_SPAN_SCHEMA = f"span bigint, doc {KEY_TYPE}, position int, is_open boolean"
_PASSAGE_SCHEMA = f"doc {KEY_TYPE}, start int, end int, source_id bigint, source_start int, source_end int, edits int"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Uncapped batches contain thousands of texts. The executor and Python worker each hold the batch off-heap
    and do not release that memory.
    """
    if is_unset := spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)


def _bind_arrow_func(
    step: Callable, search: PassageSearchConfig, schema: str
) -> Callable:
    return partial(
        step, search=search, schema=to_arrow_schema(StructType.fromDDL(schema))
    )


def _map_in_arrow(
    df: DataFrame, step: Callable, search: PassageSearchConfig, schema: str
) -> DataFrame:
    return df.mapInArrow(_bind_arrow_func(step, search, schema), schema)


def _collect_anchors(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect the seed matches of each ``doc`` into a sorted ``anchors`` array.

    Each occurrence has one source, so a document has fewer anchors than words.
    """
    source_cols = [
        F.col(f"source.{name}").alias(f"source_{name}") for name in PLACE[1:]
    ]
    source_doc = F.expr("source.doc.doc_id AS source_id"), F.expr(
        "source.doc.digest AS source_digest"
    )
    anchor = F.struct(*PLACE[1:], *source_cols, *source_doc, *extra_cols)
    return matches.groupBy("doc").agg(
        F.sort_array(F.collect_set(anchor)).alias("anchors")
    )


def _anchor_to_earliest(seeds: DataFrame) -> DataFrame:
    """Return a scratch table of ``anchors`` per ``doc``, matching each occurrence of a seed to its earliest one.

    To avoid skew, the earliest occurrence of a frequent seed is precomputed so its rows can be partitioned by document.
    """
    occurrences = seeds.select("seed", "n_places", F.struct(*PLACE).alias("place"))
    earliest = F.min("place")
    frequent_seeds = scratch_table(
        occurrences.where(F.col("n_places") > RARE_PLACES)
        .groupBy("seed")
        .agg(earliest.alias("known"))
    )
    seed_window = Window.partitionBy(
        "seed", F.when(F.col("known").isNotNull(), F.hash("place.doc"))
    )
    source = F.coalesce("known", earliest.over(seed_window)).alias("source")
    matches = join_fixed_width_table(
        occurrences, frequent_seeds, "seed", "left"
    ).select("seed", "place", source)
    anchored = scratch_table(
        _collect_anchors(
            matches.select("seed", "place.*", "source").where("doc != source.doc"),
            "seed",
        )
    )
    delete_scratch_tables(frequent_seeds)
    return anchored


def _align_passages(
    texts: DataFrame,
    anchored: DataFrame,
    search: PassageSearchConfig,
    min_span: int = 0,
) -> DataFrame:
    """Find passages by aligning the anchor chains that span at least ``min_span`` words."""
    anchored = anchored.where(
        f"anchors[size(anchors) - 1].position - anchors[0].position >= {min_span}"
    )
    chains = _map_in_arrow(
        anchored, partial(chain_anchors, min_span=min_span), search, _CHAIN_SCHEMA
    )
    chains = scratch_table(chains.withColumn("chain", F.monotonically_increasing_id()))
    sides = chains.select(
        "chain", F.posexplode(F.array("copy", "source")).alias("side", "wanted")
    )
    sides = sides.select("chain", "side", "wanted.*")
    excerpt = F.substring(
        "bytes", F.col("from_byte") + 1, F.col("to_byte") - F.col("from_byte")
    )
    # Extract the copy and source excerpts in one join so the full texts are shuffled only once.
    joined = (
        apply_bloom_filter(texts, sides, ["doc"])
        .selectExpr("doc", "binary(text) AS bytes")
        .join(sides, "doc")
    )
    excerpts = joined.select("chain", "side", excerpt.alias("excerpt"))
    excerpt_pairs = excerpts.groupBy("chain").agg(
        F.expr("any_value(excerpt) FILTER (WHERE side = 0) AS excerpt"),
        F.expr("any_value(excerpt) FILTER (WHERE side = 1) AS source_excerpt"),
    )
    chain_metadata = chains.selectExpr(
        "*", "copy.doc", "source.doc.doc_id AS source_id"
    ).drop("copy", "source")
    passages = scratch_table(
        _map_in_arrow(
            excerpt_pairs.join(chain_metadata, "chain"),
            align_chains,
            search,
            _PASSAGE_SCHEMA,
        )
    )
    delete_scratch_tables(chains)
    return passages


def _compute_coverage(passages: DataFrame) -> DataFrame:
    bounds = passages.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("bounds")
    )
    return scratch_table(
        bounds.select("doc", merge_spans(F.col("bounds")).alias("covered"))
    )


def _is_uncovered(start: str, end: str) -> str:
    return f"NOT coalesce(exists(covered, part -> part.start <= {start} AND {end} <= part.end), false)"


def _find_unresolved_seeds(
    seeds: DataFrame,
    anchored: DataFrame,
    coverage: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return uncovered seeds that also occur in an earlier document (``is_open``), plus all those earlier occurrences."""
    uncovered = f"filter(anchors, tie -> {_is_uncovered('tie.position', f'tie.position + {search.seed_words}')})"
    uncovered_seeds = anchored.join(coverage, "doc", "left").selectExpr(
        "doc", f"inline({uncovered})", "true AS is_open"
    )
    uncovered_seeds = scratch_table(uncovered_seeds.select("seed", *PLACE, "is_open"))
    latest_docs = uncovered_seeds.groupBy("seed").agg(F.max("doc").alias("latest"))
    occurrences = skew_join(
        apply_bloom_filter(seeds, uncovered_seeds, ["seed"]), latest_docs, ["seed"]
    )
    combined = (
        occurrences.where("doc < latest")
        .selectExpr("seed", *PLACE, "false AS is_open")
        .union(uncovered_seeds)
    )
    unresolved = scratch_table(
        combined.groupBy("seed", *PLACE).agg(F.max("is_open").alias("is_open"))
    )
    delete_scratch_tables(seeds, anchored, coverage, uncovered_seeds)
    return unresolved


def _retry_unresolved_seeds(
    texts: DataFrame, unresolved: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages around unresolved seeds that match any earlier document containing the seed."""

    def add_context(occurrences: DataFrame) -> DataFrame:
        occurrences_by_doc = occurrences.groupBy("doc").agg(
            F.collect_list(F.struct(*occurrences.drop("doc").columns)).alias("places")
        )
        encoded = _map_in_arrow(
            apply_bloom_filter(texts, occurrences, ["doc"]),
            code_words,
            search,
            _CODE_SCHEMA,
        )
        # A broadcast join would run both Arrow steps in one task, doubling the Python workers per executor.
        return _map_in_arrow(
            encoded.join(occurrences_by_doc.hint("merge"), "doc"),
            add_surroundings,
            search,
            OCCURRENCE_SCHEMA,
        )

    matches = match_to_sources(unresolved, add_context, search)
    passages = _align_passages(texts, _collect_anchors(matches), search)
    delete_scratch_tables(unresolved, matches)
    return passages


def _find_unresolved_segments(
    texts: DataFrame, coverage: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return candidate duplicate segments that are not fully covered (``is_open``), plus all their possible sources."""
    shared = find_shared_seeds(
        texts,
        _bind_arrow_func(pick_stretches, search, _SEGMENT_SCHEMA),
        _SEGMENT_SCHEMA,
    )
    is_open = F.expr(_is_uncovered("start", "end")).alias("is_open")
    flagged = scratch_table(
        skew_join(shared, coverage, ["doc"], "left").select(
            "seed", "doc", "start", "end", is_open
        )
    )
    unresolved = scratch_table(find_candidate_occurrences(flagged))
    delete_scratch_tables(shared, flagged)
    return unresolved


def _find_exact_passages(
    texts: DataFrame, known_passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find exact passages covering every word of a duplicate ``min_words`` span that ``known_passages`` missed."""
    coverage = _compute_coverage(known_passages)
    unresolved = _find_unresolved_segments(texts, coverage, search)
    segments_by_doc = unresolved.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end", "is_open")).alias("stretches")
    )
    candidate_docs = apply_bloom_filter(texts, unresolved, ["doc"]).join(
        segments_by_doc, "doc"
    )
    spans = scratch_table(
        _map_in_arrow(candidate_docs, hash_spans, search, _SPAN_SCHEMA)
    )
    sources = spans.groupBy("span").agg(
        F.min(F.struct("doc", "position")).alias("source")
    )
    match = F.expr(
        "struct(position, source.position AS source_position, source.doc.doc_id, source.doc.digest)"
    )
    matched = (
        skew_join(spans.where("is_open"), sources, ["span"])
        .where("doc != source.doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    passages = scratch_table(
        _map_in_arrow(
            matched.join(coverage, "doc", "left"), join_spans, search, _PASSAGE_SCHEMA
        )
    )
    delete_scratch_tables(coverage, unresolved, spans)
    return passages


def _find_duplicate_passages(
    texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    with _limit_arrow_batch_size(texts.sparkSession):
        seeds = find_shared_seeds(
            texts, _bind_arrow_func(pick_seeds, search, _SEED_SCHEMA), _SEED_SCHEMA
        )
        anchored = _anchor_to_earliest(seeds)
        # Short chains are usually common phrases. Defer them to the second pass, which checks them more cheaply.
        passages = _align_passages(
            texts, anchored, search, min_span=search.min_words // 2 - search.seed_words
        )
        unresolved = _find_unresolved_seeds(
            seeds, anchored, _compute_coverage(passages), search
        )
        passages = passages.unionByName(
            _retry_unresolved_seeds(texts, unresolved, search)
        )
        return passages.unionByName(_find_exact_passages(texts, passages, search))


def _remove_word_spans(text: Column, removed: Column) -> Column:
    """Delete each word span in ``removed`` from ``text``, along with its trailing whitespace."""

    def join_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.size(words))
        retained_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.concat_ws(
            "",
            F.regexp_extract(text, f"^{_WHITESPACE_PATTERN}", 0),
            F.flatten(retained_slices),
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(WORD_PATTERN + _WHITESPACE_PATTERN), 0
    )
    return F.when(removed.isNull(), text).otherwise(
        let(words_with_whitespace, join_remaining_words)
    )


def find_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row for each passage that duplicates a passage in an earlier document.

    The columns are ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` and
    ``edits``; positions are zero-based word offsets and ends are exclusive. Words are compared after ASCII
    lowercasing. Passages from different sources may overlap.
    """
    texts = documents.select(document_key(documents), text_or_empty().alias("text"))
    return (
        _find_duplicate_passages(texts, search)
        .select("doc.doc_id", "*")
        .distinct()
        .drop("doc")
    )


def dedup_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from each document.

    Returns ``doc_id``, ``passages``, ``removed``, ``n_removed_words`` and ``text`` for each input row.
    ``passages`` are as in ``find_passages``, ``removed`` is the union of their spans, and ``text`` is the
    remaining text. A null text becomes empty; a text shorter than ``min_words`` is unchanged. Duplicates
    within one document are kept, as are rows with the same id and text, since neither precedes the other.
    """
    texts = documents.select(document_key(documents), text_or_empty().alias("text"))
    passages = _find_duplicate_passages(texts, search)
    passages_by_doc = passages.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct(*passages.columns[1:]))).alias("passages")
    )
    candidate_docs, unchanged_docs = split_by_bloom_filter(texts, passages, ["doc"])
    candidate_docs = candidate_docs.join(
        passages_by_doc.withColumn("removed", merge_spans(F.col("passages"))),
        "doc",
        "left",
    )
    return candidate_docs.unionByName(unchanged_docs, allowMissingColumns=True).select(
        "doc.doc_id",
        F.coalesce("passages", F.array()).alias("passages"),
        F.coalesce("removed", F.array()).alias("removed"),
        total_span_length(F.col("removed")).alias("n_removed_words"),
        _remove_word_spans(F.col("text"), F.col("removed")).alias("text"),
    )
