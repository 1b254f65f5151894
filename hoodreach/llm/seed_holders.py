"""Co-locate each uncovered (``is_open``) seed occurrence with all earlier ones, in tasks of bounded size.

Occurrences with identical context are deduplicated, keeping the earliest. They are then partitioned by seed
into cells, where an index lookup finds the sources (see ``surroundings``). A seed too frequent for one cell
is salted, with a cell for each pair of a copy block and a source block. Where that would replicate every row
many times, as for a footer on millions of pages, the seed is first replaced by composite keys of the seed
and each trigram in its context. Neither step changes the result.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.chaining import PassageSearchConfig
from hoodreach.llm.corpus import KEY_TYPE, join_fixed_width_table
from hoodreach.llm.surroundings import END_WORDS, WORD_TYPE, pick_sources
from hoodreach.operators.skew import skew_join
from hoodreach.sources.scratch import (
    write_with_metrics,
    delete_scratch_tables,
    scratch_table,
)

PLACE = ("doc", "position", "from_byte", "to_byte")
OCCURRENCE_SCHEMA = (
    f"seed bigint, doc {KEY_TYPE}, position int, from_byte int, to_byte int,"
    " is_open boolean, n_before int, surroundings binary"
)

BLOCK_HOLDERS = 8192
CROWD_HOLDERS = 16 * BLOCK_HOLDERS


def find_candidate_occurrences(places: DataFrame) -> DataFrame:
    """Return uncovered occurrences whose ``seed`` appears in an earlier ``doc``, and all their candidate sources."""
    bounds = places.groupBy("seed").agg(
        F.expr("min(doc) AS earliest"),
        F.expr("max(doc) FILTER (WHERE is_open) AS latest"),
    )
    return (
        skew_join(places, bounds.filter("earliest < latest"), ["seed"])
        .filter("doc <= latest")
        .withColumn("is_open", F.expr("is_open AND doc != earliest"))
        .select(*places.columns)
    )


def _dedup_by_context(occurrences: DataFrame) -> DataFrame:
    """Keep all uncovered occurrences, and deduplicate the rest to the earliest per seed and context."""
    dedup_keys = ["seed", "is_open", "n_before", "surroundings"]
    location = F.struct(*PLACE)
    grouped = occurrences.groupBy(
        *dedup_keys, F.when(F.col("is_open"), F.xxhash64("doc", "position"))
    )
    return grouped.agg(F.min(location).alias("place")).select(*dedup_keys, "place.*")


def _refine_seeds_with_trigrams(
    hot_rows: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Re-key occurrences by seed and context trigram, such that a copy still shares a key with each of its sources.

    A copy does not look up trigrams in the window, shorter than a passage, where its seed's occurrences agree most.
    """
    word_bytes = WORD_TYPE.itemsize
    window_size = search.min_words - END_WORDS
    positions_sql = f"sequence(0, length(surroundings) div {word_bytes} - {END_WORDS})"
    trigrams = hot_rows.withColumn("at", F.explode(F.expr(positions_sql))).selectExpr(
        *hot_rows.columns,
        "at - n_before AS offset",
        f"xxhash64(seed, substring(surroundings, int({word_bytes} * at + 1), {word_bytes * END_WORDS})) AS finer",
    )
    window_pairs = (
        trigrams.groupBy("seed", "offset", "finer")
        .count()
        .groupBy("seed", "offset")
        .agg(F.expr("sum(pow(count, 2)) AS pairs"))
        .selectExpr(
            "seed",
            "pairs",
            f"explode(sequence(offset - {window_size - 1}, offset)) AS first",
        )
        .groupBy("seed", "first")
        .agg(F.sum("pairs").alias("pairs"))
    )
    skipped_windows = scratch_table(
        window_pairs.groupBy("seed").agg(F.expr("max_by(first, pairs) AS first"))
    )
    needs_lookup = F.expr(
        f"is_open AND (offset < first OR offset >= first + {window_size})"
    )
    rekeyed = join_fixed_width_table(trigrams, skipped_windows, "seed").withColumns(
        {"seed": F.col("finer"), "is_open": needs_lookup}
    )
    return find_candidate_occurrences(rekeyed.select(*hot_rows.columns))


def _find_skewed_seeds(occurrences: DataFrame) -> tuple[DataFrame, int]:
    """Return seeds that exceed one block, with ``n_holders`` and ``n_open``, and the maximum count (0 if none)."""
    counts = occurrences.groupBy("seed").agg(
        F.expr("count(*) AS n_holders"), F.expr("count_if(is_open) AS n_open")
    )
    skewed_seeds, max_count = write_with_metrics(
        scratch_table,
        counts.filter(F.col("n_holders") > BLOCK_HOLDERS),
        "max(n_holders)",
    )
    return skewed_seeds, max_count or 0


def _replicate_to_cells(occurrences: DataFrame, skewed_seeds: DataFrame) -> DataFrame:
    """Replicate each occurrence over its seed's grid of cells: as a copy along a row, as a source along a column."""
    n_rows_sql, n_columns_sql = (
        f"greatest(ceil({count_col} / {BLOCK_HOLDERS}), 1)"
        for count_col in ("n_open", "n_holders")
    )
    cells_sql = """array_union(transform(sequence(0, n_rows - 1), other -> other * n_columns + column),
                           if(is_open, sequence(row * n_columns, (row + 1) * n_columns - 1), array()))"""
    return (
        join_fixed_width_table(occurrences, skewed_seeds, "seed", "left")
        .selectExpr(
            "*",
            f"{n_rows_sql} AS n_rows",
            f"{n_columns_sql} AS n_columns",
            "xxhash64(doc, position) AS luck",
        )
        .selectExpr("*", "pmod(luck, n_rows) AS row", "pmod(luck, n_columns) AS column")
        .withColumn("at", F.explode(F.expr(cells_sql)))
        .selectExpr(
            "xxhash64(seed, at) AS cell",
            f"struct({', '.join(PLACE)}) AS place",
            "xxhash64(doc) AS owner",
            "is_open AND at div n_columns = row AS is_open",
            "at % n_columns = column AS is_source",
            "n_before",
            "surroundings",
        )
    )


def _reduce_seed_skew(
    occurrences: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate frequent seeds' occurrences and re-key the hottest; return them and the seeds still skewed."""
    occurrences = deduped = scratch_table(_dedup_by_context(occurrences))
    skewed_seeds, max_count = _find_skewed_seeds(occurrences)
    if max_count > CROWD_HOLDERS:
        hot_seeds = skewed_seeds.filter(F.col("n_holders") > CROWD_HOLDERS)
        hot_rows, other_rows = (
            join_fixed_width_table(deduped, hot_seeds, "seed", how)
            for how in ("left_semi", "left_anti")
        )
        occurrences = scratch_table(
            other_rows.unionByName(_refine_seeds_with_trigrams(hot_rows, search))
        )
        delete_scratch_tables(skewed_seeds, deduped)
        skewed_seeds, _ = _find_skewed_seeds(occurrences)
    return occurrences, skewed_seeds


def match_to_sources(
    places: DataFrame,
    add_context: Callable[[DataFrame], DataFrame],
    search: PassageSearchConfig,
) -> DataFrame:
    """Return the ``PLACE`` and first ``source`` of each uncovered occurrence sharing a passage with an earlier one.

    ``add_context`` converts a subset of the materialized ``places`` to ``OCCURRENCE_SCHEMA`` rows. Those rows
    are large, so the ones whose seed fits in one cell are sent directly to it, in a single shuffle.
    """
    frequent_seeds, max_count = _find_skewed_seeds(places)
    occurrences = add_context(
        join_fixed_width_table(places, frequent_seeds, "seed", "left_anti")
    )
    skewed_seeds = frequent_seeds
    temp_tables = [frequent_seeds]
    if max_count:
        deskewed, skewed_seeds = _reduce_seed_skew(
            add_context(
                join_fixed_width_table(places, frequent_seeds, "seed", "left_semi")
            ),
            search,
        )
        occurrences = occurrences.unionByName(deskewed)
        temp_tables = [frequent_seeds, deskewed, skewed_seeds]
    cells = (
        _replicate_to_cells(occurrences, skewed_seeds)
        .repartition("cell")
        .sortWithinPartitions("cell", "place")
    )
    matches = cells.mapInArrow(
        partial(pick_sources, search=search),
        cells.selectExpr("place", "place AS source").schema,
    )
    earliest = scratch_table(
        matches.groupBy("place")
        .agg(F.min("source").alias("source"))
        .select("place.*", "source")
    )
    delete_scratch_tables(*temp_tables)
    return earliest
