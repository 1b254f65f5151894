"""Audit vocabulary divergence between the sources of a corpus, per language.

A language's vocabulary is the V terms that meet a minimum document frequency. Each source, and the language
as a whole, assigns every vocabulary term a smoothed probability, scaled by 10**9, from the term's count among
its N in-vocabulary tokens:

    p = 1 + floor(10**9 * (count + 2) / (N + 2 * V))

Two probabilities contribute floor((p - q)**2 / (p + q)). The sum over the vocabulary is the triangular
discrimination of two sources. Integer arithmetic makes the results independent of task order.

A merged stripe (see ``build_term_stripes``) holds a term's counts in all sources, so it yields that term's
contribution to every divergence without a self-join on sources. The stripes are hash-partitioned into shards
of bounded size, and each shard receives its language's totals; nothing is broadcast or collected.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.llm.term_stripes import (
    SPILL_ENTRIES,
    select_labelled_texts,
    build_term_stripes,
)
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

MIN_DOCS, TOP_TERMS = 10, 10
SCALE, PSEUDO_COUNT = 10**9, 2

# Approximate maximum size of a shard's term-by-source matrix, at eight bytes per cell.
SHARD_CELLS = 2_000_000

# Every shard emits a row for every pair of sources, so shards that are split to increase parallelism
# keep at least this many terms per source.
_TERMS_PER_SOURCE = 8

_AUDIT_SCHEMA = "lang string, source string, part string, item string, value bigint"


def scaled_probabilities(
    counts: np.ndarray, smoothed_total: np.ndarray | int
) -> np.ndarray:
    """Compute ``1 + floor(SCALE * (count + PSEUDO_COUNT) / smoothed_total)`` exactly, even if the product overflows.

    The floating-point quotient is off by at most one and is corrected using the remainder. The remainder
    is small, so it is exact even when its two terms wrap around at 64 bits.
    """
    smoothed = counts + PSEUDO_COUNT
    quotient = (smoothed / smoothed_total * SCALE).astype(np.int64)
    return (
        1 + quotient + (smoothed * SCALE - quotient * smoothed_total) // smoothed_total
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _sum_pairwise_divergence(
    p: np.ndarray, is_used: np.ndarray, unused_p: np.ndarray
) -> np.ndarray:
    """Sum the per-term divergence for every pair of sources. ``p`` has one row per term.

    Each source scans only the terms it uses. Terms that neither source uses all contribute the same amount.
    """
    doubled_sums, n_common = np.empty((2, len(unused_p), len(unused_p)), np.int64)
    for source_idx in range(len(unused_p)):
        used_terms = np.flatnonzero(is_used[:, source_idx])
        # A term used by both sources is counted from both sides, so double the other terms to match.
        doubled_sums[source_idx] = (
            _triangular_discrimination(p[used_terms, source_idx, None], p[used_terms])
            << ~is_used[used_terms]
        ).sum(axis=0)
        n_common[source_idx] = is_used[used_terms].sum(axis=0)
    n_used = n_common.diagonal()
    n_unused = len(p) - n_used[:, None] - n_used + n_common
    return (doubled_sums + doubled_sums.T) // 2 + n_unused * _triangular_discrimination(
        unused_p[:, None], unused_p
    )


def _audit_shard(stripes: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """Compute a shard's partial divergence for every pair of sources, and each source's top terms in the shard."""
    stripes = stripes.sort_by("term")
    sources = groups["source"].combine_chunks()
    totals = groups["total"].to_numpy()
    term_idx = pc.list_parent_indices(stripes["counts"]).to_numpy()
    source_idx = pc.index_in(pc.list_flatten(stripes["sources"]), sources).to_numpy()
    counts = np.zeros((stripes.num_rows, len(sources)), np.int64)
    counts[term_idx, source_idx] = pc.list_flatten(stripes["counts"]).to_numpy()
    smoothing = max(PSEUDO_COUNT * groups["n_terms"][0].as_py(), 1)
    p = scaled_probabilities(counts, totals + smoothing)

    def build_audit_rows(
        part: str, source_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        lang, parts = (
            pa.repeat(label, len(values)) for label in (groups["lang"][0], part)
        )
        return pa.table(
            {
                "lang": lang,
                "source": sources.take(source_indices),
                "part": parts,
                "item": items,
                "value": values,
            }
        )

    divergences = _sum_pairwise_divergence(
        p, counts > 0, scaled_probabilities(np.zeros_like(totals), totals + smoothing)
    )
    left, right = np.nonzero(~np.eye(len(sources), dtype=bool))

    source_p = p[term_idx, source_idx]
    lang_p = scaled_probabilities(counts.sum(axis=1), totals.sum() + smoothing)[
        term_idx
    ]
    scores = _triangular_discrimination(source_p, lang_p)
    overrepresented = np.flatnonzero(source_p > lang_p)
    ranked = overrepresented[
        np.lexsort(
            (
                term_idx[overrepresented],
                -scores[overrepresented],
                source_idx[overrepresented],
            )
        )
    ]
    top = ranked[
        np.arange(len(ranked)) - np.searchsorted(source_idx[ranked], source_idx[ranked])
        < top_terms
    ]
    pairs = build_audit_rows(
        "pair", left, sources.take(right), divergences[left, right]
    )
    return pa.concat_tables(
        [
            pairs,
            build_audit_rows(
                "term",
                source_idx[top],
                stripes["term"].take(term_idx[top]),
                scores[top],
            ),
        ]
    )


def _compute_source_stats(
    documents: DataFrame, stripes: DataFrame, shard_cells: int
) -> DataFrame:
    """Return the in-vocabulary ``total`` per ``lang`` and ``source``, with per-language ``n_terms`` and ``n_shards``."""
    zero_counts = select_labelled_texts(documents).selectExpr(
        "lang", "source", "0L AS count", "0L AS opens"
    )
    term_counts = stripes.selectExpr("lang", "posexplode(arrays_zip(sources, counts))")
    totals = scratch_table(
        zero_counts.union(
            term_counts.selectExpr(
                "lang", "col.sources", "col.counts", "bigint(pos = 0)"
            )
        )
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"), F.sum("opens").alias("opens"))
    )
    n_partitions = documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parallelism_sql = (
        f"least(sum(opens) div ({_TERMS_PER_SOURCE} * count(*)), {n_partitions})"
    )
    n_shards = F.expr(
        f"int(greatest(sum(opens) * count(*) div {int(shard_cells)} + 1, {parallelism_sql})) AS n_shards"
    )
    return with_group_totals(
        totals, ["lang"], F.sum("opens").alias("n_terms"), n_shards
    ).drop("opens")


def audit_sources(
    documents: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    spill_entries: int = SPILL_ENTRIES,
    shard_cells: int = SHARD_CELLS,
) -> DataFrame:
    """Compare each language's sources, returning ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is ``pair``, the items are all other sources of the language and the value is the divergence
    from each. Where it is ``term``, the items are the top ``top_terms`` terms that the source uses with a higher
    probability than its language does, scored by the triangular discrimination of the two probabilities.
    Ranks start at 1 in descending order of value, with ties broken by item in UTF-8 order.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Every row counts as a document, including
    duplicates, and texts are never truncated; other columns are ignored. A source with no terms still gets its
    pair rows, which are 0 if its language's vocabulary is empty. Empty input returns no rows. ``spill_entries``
    and ``shard_cells`` bound task memory, excluding one language's source pairs, and do not affect the result.
    """
    stripes = scratch_table(
        build_term_stripes(documents, min_docs, spill_entries).drop("n_docs")
    )
    source_stats = _compute_source_stats(documents, stripes, shard_cells)
    sharded_stripes = skew_join(
        stripes, source_stats.select("lang", "n_shards").distinct(), ["lang"]
    )
    sharded_stripes = sharded_stripes.selectExpr(
        *stripes.columns, "int(pmod(xxhash64(term), n_shards)) AS shard"
    )
    replicated_stats = source_stats.selectExpr(
        "lang AS lang",
        "source",
        "total",
        "n_terms",
        "explode(sequence(0, n_shards - 1)) shard",
    )
    shards = sharded_stripes.groupBy("lang", "shard").cogroup(
        replicated_stats.groupBy("lang", "shard")
    )
    audit = partial(_audit_shard, top_terms=top_terms)
    shard_results = scratch_table(
        shards.applyInArrow(lambda terms, sources: audit(terms, sources), _AUDIT_SCHEMA)
    )
    delete_scratch_tables(stripes)

    group_keys = ["lang", "source", "part"]
    order_by = [F.desc("value"), "item"]
    pairs = (
        shard_results.filter("part = 'pair'")
        .groupBy(*group_keys, "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    return pairs.unionByName(
        top_per_group(
            shard_results.filter("part = 'term'"),
            group_keys,
            order_by,
            top_terms,
            place="rank",
        )
    )


# DuckDB SQL version of the audit, run on a ``documents`` table with the default parameters.
SOURCE_DIVERGENCE_SQL = rf"""
WITH labelled AS (
    SELECT row_number() OVER () AS no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
uses AS MATERIALIZED (
    SELECT no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM labelled),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT no) >= {MIN_DOCS}),
counts AS (
    SELECT lang, source, term, count(no)::HUGEINT + {PSEUDO_COUNT} AS smoothed
    FROM kept JOIN (SELECT DISTINCT lang, source FROM labelled) USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, term, ROLLUP (source)),
shares AS (SELECT *, 1 + {SCALE} * smoothed // sum(smoothed) OVER (PARTITION BY lang, source) AS p FROM counts),
findings AS (
    SELECT lang, own.source, if(other.source IS NULL, 'term', 'pair') AS part, coalesce(other.source, term) AS item,
           sum((own.p - other.p) * (own.p - other.p) // (own.p + other.p))::BIGINT AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    WHERE own.source != other.source
       OR own.source IS NOT NULL AND other.source IS NULL AND own.smoothed > {PSEUDO_COUNT} AND own.p > other.p
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""
