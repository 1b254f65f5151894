"""A positional inverted index over a corpus, with phrase and proximity search, using only Spark expressions.

The index is partitioned by document, as in a search engine: each file holds the postings for a subset of
documents, sorted by term. Building it requires no shuffle, and the posting list of a frequent term is spread
across all files. A search reads only the posting lists of each phrase's rarest terms, shifts them by the terms'
offsets in the phrase and intersects them. The resulting candidates are verified against the text.

Phrases with the same rarest terms share that work, and exact phrases are verified with a join on their words.
The cost of searching a long text with a small vocabulary therefore does not grow with the number of candidate phrases.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import (
    document_key,
    join_fixed_width_table,
    let,
    text_or_empty,
)
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

# Matches a run of ASCII letters, digits and non-ASCII characters in lowercased text.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of posting lists intersected per phrase. Higher values leave fewer candidates to verify but give the same matches.
NUM_RAREST_TERMS = 2

# Candidates are bucketed into ranges of this many positions, and each range is sliced from its text only once.
TERMS_PER_RANGE = 32

# Numeric join keys sort much faster than a struct key. has_id preserves null ids, which the join would otherwise drop.
_DOC_KEY_COLUMNS = ("doc_id", "has_id", "digest")


def extract_terms() -> Column:
    """Tokenize the ``text`` column. Only A to Z are lowercased, so matching is locale-independent."""
    return F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(TERM_PATTERN),
        0,
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index of ``documents``, identified by ``key``.

    ``entries`` has a hashed ``term``, ``doc_id``, ``digest`` and ``position``; a null term marks the end of a
    text. ``term_counts`` has ``term`` and ``count`` rows that sum to each term's corpus frequency.
    """

    documents: DataFrame
    key: Column
    entries: DataFrame
    term_counts: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.entries.filter("term IS NOT NULL")

    def lengths(self) -> DataFrame:
        """Return ``doc`` and ``n_words`` for every indexed row. End markers sort first in each file, so little else is read."""
        end_markers = self.entries.filter("term IS NULL")
        return end_markers.selectExpr(
            "struct(doc_id, digest) AS doc", "bigint(position) AS n_words"
        )


def build_index(documents: DataFrame, path: str | None = None) -> PhraseIndex:
    """Index every term of every document, writing to a session scratch table or, with term counts, to a new ``path``."""
    key, word = document_key(documents), F.col("word")
    entries = (
        documents.select(key, "text")
        .select(
            "doc",
            F.posexplode(F.array_append(extract_terms(), None)).alias(
                "position", "word"
            ),
        )
        .select(
            F.when(word.isNotNull(), F.xxhash64(word)).alias("term"),
            "doc.*",
            "position",
        )
        .sortWithinPartitions("term")
    )
    if path is None:
        entries = scratch_table(entries)
        return PhraseIndex(
            documents, key, entries, entries.selectExpr("term", "1L AS count")
        )
    entries.write.parquet(f"{path}/entries")
    documents.sparkSession.read.parquet(f"{path}/entries").groupBy(
        "term"
    ).count().write.parquet(f"{path}/term_counts")
    return open_index(documents, path)


def open_index(documents: DataFrame, path: str) -> PhraseIndex:
    """Load the index that ``build_index`` wrote for the same documents, to reuse it for other searches."""
    tables = (
        documents.sparkSession.read.parquet(f"{path}/{name}")
        for name in ("entries", "term_counts")
    )
    return PhraseIndex(documents, document_key(documents), *tables)


def _build_search_plans(
    index: PhraseIndex, phrases: DataFrame, n_terms: int
) -> DataFrame:
    """Return ``phrase_id``, ``n_words``, the rarest term's ``offset`` and the search steps for each phrase.

    Step ``i`` looks for ``term<i>`` at ``distance<i>`` from the rarest term, and ``node<i>`` identifies the steps so
    far. Phrases shorter than ``n_terms`` repeat their last step. Phrases with a term missing from the index are dropped.
    """
    phrase_words = phrases.select(
        "phrase_id", F.posexplode("words").alias("offset", "word")
    )
    terms = phrase_words.select("phrase_id", "offset", F.xxhash64("word").alias("term"))
    query_terms = scratch_table(terms.select("term").distinct())
    counts = (
        join_fixed_width_table(index.term_counts, query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("count").alias("n"))
    )
    terms_with_counts = skew_join(terms, counts, ["term"], "left").fillna({"n": 0})
    ranked = terms_with_counts.groupBy("phrase_id").agg(
        F.expr("sort_array(collect_list(struct(n, offset, term))) AS terms")
    )
    node = "terms[0].term"
    steps = [f"{node} AS term0", f"{node} AS node0"]
    for i in range(1, n_terms):
        step_term = f"terms[least({i}, size(terms) - 1)]"
        distance = f"{step_term}.offset - terms[0].offset"
        node = f"xxhash64({node}, {distance}, {step_term}.term)"
        steps += [
            f"{step_term}.term AS term{i}",
            f"{distance} AS distance{i}",
            f"{node} AS node{i}",
        ]
    layout_columns = ["size(terms) AS n_words", "terms[0].offset AS offset"]
    plans = scratch_table(
        ranked.filter("terms[0].n > 0").selectExpr("phrase_id", *layout_columns, *steps)
    )
    delete_scratch_tables(query_terms)
    return plans


def _read_posting_lists(
    index: PhraseIndex, plans: DataFrame, n_terms: int
) -> DataFrame:
    """Return the deduplicated postings for the terms used in the search plans."""
    query_terms = plans.select(
        F.explode(F.array(*[f"term{i}" for i in range(n_terms)])).alias("term")
    ).distinct()
    postings = index.postings.withColumn("has_id", F.col("doc_id").isNotNull()).fillna(
        {"doc_id": 0}
    )
    return scratch_table(
        join_fixed_width_table(postings, query_terms, "term", "left_semi").distinct()
    )


def _intersect_posting_lists(
    postings: DataFrame, plans: DataFrame, n_terms: int, slop: int
) -> DataFrame:
    """Return each ``anchor`` (a position of a rarest term) with the final ``node`` of each plan that matches there."""
    candidates = postings.withColumnsRenamed({"term": "node", "position": "anchor"})
    for i in range(1, n_terms):
        steps = plans.selectExpr(
            f"node{i - 1} AS node", f"distance{i} AS distance"
        ).distinct()
        exact_pos = F.col("anchor") + F.col("distance")
        position = (
            F.explode(
                F.sequence(
                    exact_pos, exact_pos + slop * F.expr("int(signum(distance))")
                )
            )
            if slop
            else exact_pos
        )
        joined = (
            join_fixed_width_table(candidates, steps, "node")
            .withColumn("position", position)
            .join(postings, [*_DOC_KEY_COLUMNS, "position"])
        )
        next_nodes = joined.select(
            *_DOC_KEY_COLUMNS,
            "anchor",
            F.xxhash64("node", "distance", "term").alias("node"),
        )
        candidates = join_fixed_width_table(
            next_nodes, plans.selectExpr(f"node{i} AS node"), "node", "left_semi"
        ).distinct()
    return candidates


def _with_span_terms(index: PhraseIndex, spans: DataFrame) -> DataFrame:
    """Add ``found``, the terms of ``doc`` in ``[start, end)``. Each text is joined to only one small record per range."""
    bucketed_spans = spans.withColumn("range", F.expr(f"start div {TERMS_PER_RANGE}"))
    ranges = bucketed_spans.groupBy("doc", "range").agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )
    ranges_by_doc = scratch_table(
        ranges.groupBy("doc").agg(
            F.collect_list(F.struct("first", "last")).alias("ranges")
        )
    )

    def extract_excerpts(terms: Column) -> Column:
        def slice_range(bounds: Column) -> Column:
            return bounds.withField(
                "terms",
                F.slice(terms, bounds["first"] + 1, bounds["last"] - bounds["first"]),
            )

        return F.transform("ranges", slice_range)

    texts = index.documents.select(index.key, "text").join(ranges_by_doc, "doc")
    excerpts = texts.select(
        "doc", F.inline(let(extract_terms(), extract_excerpts))
    ).distinct()
    joined = bucketed_spans.join(
        excerpts.withColumn("range", F.expr(f"first div {TERMS_PER_RANGE}")),
        ["doc", "range"],
    )
    return joined.select(
        *spans.columns, F.expr("slice(terms, start - first + 1, end - start) AS found")
    )


def _shortest_span(slop: int) -> list[Column]:
    """Return the bounds of the shortest span of ``found`` around the anchor with ``words`` in order, or null if none exists."""

    def find_boundary(words: Column, direction: int) -> Column:
        def find_next_position(current: Column, word: Column) -> Column:
            positions = [current + direction * step for step in range(1, slop + 2)]
            return F.coalesce(
                *[
                    F.when(F.get("found", position) == word, position)
                    for position in positions
                ]
            )

        return F.col("start") + F.aggregate(
            words, F.col("anchor") - F.col("start"), find_next_position
        )

    words_before = F.expr("reverse(slice(words, 1, offset))")
    words_after = F.expr("slice(words, offset + 2, n_words)")
    return [
        find_boundary(words_before, -1).alias("start"),
        (find_boundary(words_after, 1) + 1).alias("end"),
    ]


def find_phrases(
    index: PhraseIndex,
    phrases: DataFrame,
    slop: int = 0,
    n_terms: int = NUM_RAREST_TERMS,
) -> DataFrame:
    """Return ``doc``, ``phrase_id``, ``start`` and ``end`` (half-open term positions) for every match.

    ``phrases`` has a unique numeric ``phrase_id`` and ``words``, an array of terms. An empty phrase
    matches nothing. ``slop`` is the maximum total number of extra words allowed between a phrase's
    words. Matches are deduplicated across corpus rows with the same id and text.
    """
    if slop < 0 or n_terms < 1:
        raise ValueError(
            f"slop must be at least 0 and n_terms at least 1, got {slop} and {n_terms}"
        )
    plans = _build_search_plans(index, phrases, n_terms)
    postings = _read_posting_lists(index, plans, n_terms)
    layouts = plans.selectExpr(
        "phrase_id", f"node{n_terms - 1} AS node", "offset", "n_words"
    )
    candidates = join_fixed_width_table(
        _intersect_posting_lists(postings, plans, n_terms, slop),
        layouts.drop("phrase_id").distinct(),
        "node",
    )
    spans = scratch_table(
        candidates.filter("anchor >= offset")
        .selectExpr(
            "struct(if(has_id, doc_id, NULL) AS doc_id, digest) AS doc",
            f"greatest(anchor - offset - {slop}, 0) AS start",
            f"anchor - offset + n_words + {slop} AS end",
            *(("anchor", "node", "offset", "n_words") if slop else ()),
        )
        .distinct()
    )
    spans_with_terms = _with_span_terms(index, spans)
    if slop:
        span_phrase_pairs = skew_join(
            spans_with_terms,
            layouts.join(phrases, "phrase_id"),
            ["node", "offset", "n_words"],
        )
        shortest_spans = span_phrase_pairs.select(
            "doc", "phrase_id", "n_words", *_shortest_span(slop)
        )
        verified = shortest_spans.filter(f"end - start <= n_words + {slop}")
    else:
        complete_spans = spans_with_terms.filter(
            "size(found) = end - start"
        ).withColumnRenamed("found", "words")
        verified = skew_join(complete_spans, phrases, ["words"])
    matches = scratch_table(verified.select("doc", "phrase_id", "start", "end"))
    delete_scratch_tables(plans, postings, spans)
    return matches
