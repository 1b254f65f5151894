"""The four access indicators: counts, rates, nearest distances and coverage.

Indicators are reported by ``area``. Each neighbourhood has an ``areas`` array listing the areas it
rolls up to, such as itself and the whole city, or just its municipality. A single aggregation thus
covers every level, and the city total, however many rows it has, is pre-aggregated before the shuffle.

``by`` lists additional grouping columns, such as the category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodreach.functions.literals import double
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.trimming import prefilter_top_k


def _explode_areas(df: DataFrame) -> DataFrame:
    return df.withColumn("area", F.explode("areas")).drop("areas")


def sum_area_populations(hoods: DataFrame, hood_pop: DataFrame) -> DataFrame:
    """Sum the published ``total_pop`` for every area, ignoring nulls. The sum is null if no total is known."""
    totals = hoods.select("hood_id", "areas").join(
        hood_pop.select("hood_id", "total_pop"), "hood_id", "left"
    )
    return (
        _explode_areas(totals)
        .groupBy("area")
        .agg(F.sum("total_pop").alias("total_pop"))
    )


def sum_linked_populations(residents: DataFrame) -> DataFrame:
    """Sum block populations into ``linked_pop`` for each area that has blocks."""
    return (
        _explode_areas(residents).groupBy("area").agg(F.sum("pop").alias("linked_pop"))
    )


def count_nearby_facilities(
    nearby: DataFrame, radii_m: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct facilities within each radius of an area, with one column per entry in ``radii_m``.

    ``nearby`` pairs each ``mh_id`` with the ``areas`` and ``distance_m`` of each neighbourhood near it.
    """
    min_distances = (
        _explode_areas(nearby)
        .groupBy(*by, "area", "mh_id")
        .agg(F.min("distance_m").alias("distance_m"))
    )
    counts = (
        F.expr(f"count_if(distance_m <= {double(radius)})").alias(name)
        for name, radius in radii_m.items()
    )
    return min_distances.groupBy(*by, "area").agg(*counts)


def rate_per_residents(
    count_col: str, population_col: str, per_residents: int = 1000
) -> Column:
    """Return ``count_col`` as a rate per ``per_residents`` people, or null if the population is null or 0."""
    return F.expr(
        f"try_divide({double(per_residents)} * zeroifnull({count_col}), {population_col})"
    )


def min_distance_per_pair(walks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate walks to one row per routed block and facility, keeping the minimum ``distance_m``."""
    routed = walks.filter(
        "dbuid IS NOT NULL AND mh_id IS NOT NULL AND distance_m IS NOT NULL"
    )
    return routed.groupBy("dbuid", "mh_id", *by).agg(
        F.min("distance_m").alias("distance_m")
    )


def nearest_per_block(pairs: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each block's ``k`` nearest facilities with their ``nearness`` rank. Ties go to the lowest id."""
    return top_per_group(
        pairs, ["dbuid", *by], ["distance_m", "mh_id"], k, place="nearness"
    )


def distance_name(k: int) -> str:
    return f"dist_closest_{k}_popwt"


def compute_weighted_distances(
    pairs: DataFrame,
    residents: DataFrame,
    k_values: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each area's population-weighted mean walk in km to the k nearest facilities, one column per k.

    A block with fewer than k facilities averages those it has. Blocks with none are excluded, so
    ``routed_pop`` gives the population that the means represent. The ranking is computed once for all k.
    """
    return _compute_weighted_means(
        nearest_per_block(pairs, max(k_values), by), residents, k_values, by
    )


def _compute_weighted_means(
    ranked: DataFrame, residents: DataFrame, k_values: Sequence[int], by: Sequence[str]
) -> DataFrame:
    means = (
        F.expr(f"avg(IF(nearness <= {k}, distance_m, NULL)) AS _mean_{k}")
        for k in k_values
    )
    blocks = ranked.groupBy("dbuid", *by).agg(*means)
    weighted_means = (
        F.expr(
            f"try_divide(sum(pop * _mean_{k}), sum(pop) * 1000D) AS {distance_name(k)}"
        )
        for k in k_values
    )
    by_area = _explode_areas(blocks.join(residents, "dbuid")).groupBy(*by, "area")
    return by_area.agg(F.sum("pop").alias("routed_pop"), *weighted_means)


def filter_walks_by_time(walks: DataFrame, max_time_s: int) -> DataFrame:
    """Return the walks from a block to a facility that take at most ``max_time_s`` seconds."""
    return walks.filter(
        f"dbuid IS NOT NULL AND mh_id IS NOT NULL AND time_s <= {int(max_time_s)}"
    )


def sum_covered_populations(
    walks: DataFrame,
    residents: DataFrame,
    max_times_s: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum each area's population with a facility within the time limit, one column per entry in ``max_times_s``."""
    min_times = (
        filter_walks_by_time(walks, max(max_times_s.values()))
        .groupBy("dbuid", *by)
        .agg(F.min("time_s").alias("time_s"))
    )
    coverage_aggs = (
        F.expr(f"sum(IF(time_s <= {int(limit)}, pop, 0))").alias(name)
        for name, limit in max_times_s.items()
    )
    return (
        _explode_areas(min_times.join(residents, "dbuid"))
        .groupBy(*by, "area")
        .agg(*coverage_aggs)
    )


def compute_distances_and_coverage(
    walks: DataFrame,
    residents: DataFrame,
    k_values: Sequence[int],
    max_time_s: int | None,
    by: Sequence[str] = (),
    pairs_are_unique: bool = False,
    pairs_are_ranked: bool = False,
) -> DataFrame:
    """Compute weighted mean distances and, if ``max_time_s`` is set, ``covered_pop`` in one pass over ``walks``.

    The means are the same as those of ``compute_weighted_distances``.

    With ``pairs_are_unique``, the caller guarantees one complete row per block and facility, as this library's
    routing produces. A streaming top-k filter then selects each block's nearest, and the rest are never sorted.
    With ``pairs_are_ranked``, rows also have a ``nearness`` rank within block and ``by``, so the means need no sort.
    """
    if max_time_s is None:
        if pairs_are_ranked:
            ranked = walks
        elif pairs_are_unique:
            candidates = prefilter_top_k(
                walks, ["dbuid", *by], "distance_m", max(k_values)
            )
            ranked = top_per_group(
                candidates,
                ["dbuid", *by],
                ["distance_m"],
                max(k_values),
                place="nearness",
            )
        else:
            ranked = nearest_per_block(
                min_distance_per_pair(walks, by), max(k_values), by
            )
        return _compute_weighted_means(ranked, residents, k_values, by).drop(
            "routed_pop"
        )
    if not k_values:
        return sum_covered_populations(
            walks, residents, {"covered_pop": max_time_s}, by
        )
    pairs = walks
    if not pairs_are_unique:
        pairs = walks.dropna(subset=["dbuid", "mh_id"]).groupBy("dbuid", "mh_id", *by)
        pairs = pairs.agg(
            F.min("distance_m").alias("distance_m"), F.min("time_s").alias("time_s")
        )
    # The fastest walk may not be among the shortest, so rank time and distance separately.
    metrics = pairs.selectExpr(
        "dbuid", *by, "stack(2, false, distance_m, true, time_s) AS (_is_time, _figure)"
    )
    metrics = metrics.filter(
        f"IF(_is_time, _figure <= {int(max_time_s)}, _figure IS NOT NULL)"
    )
    means = (
        F.expr(
            f"avg(_figure) FILTER (WHERE NOT _is_time AND _place <= {k}) AS _mean_{k}"
        )
        for k in k_values
    )
    top_k = top_per_group(
        metrics, ["dbuid", *by, "_is_time"], ["_figure"], max(k_values), place="_place"
    )
    blocks = top_k.groupBy("dbuid", *by).agg(
        *means, F.max("_is_time").alias("_is_covered")
    )
    routed_pop = f"sum(pop) FILTER (WHERE _mean_{k_values[0]} IS NOT NULL)"
    weighted_means = (
        F.expr(
            f"try_divide(sum(pop * _mean_{k}), {routed_pop} * 1000D) AS {distance_name(k)}"
        )
        for k in k_values
    )
    by_area = _explode_areas(blocks.join(residents, "dbuid")).groupBy(*by, "area")
    return by_area.agg(
        *weighted_means, F.expr("sum(IF(_is_covered, pop, 0)) AS covered_pop")
    )


def find_unserved_blocks(
    block_pop: DataFrame, walks: DataFrame, max_time_s: int
) -> DataFrame:
    """Return the populated blocks with no facility within ``max_time_s`` seconds."""
    served = filter_walks_by_time(walks, max_time_s).select("dbuid").distinct()
    return block_pop.filter("pop > 0").join(served, "dbuid", "anti")


def compute_distance_distribution(
    blocks: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each area's ``routed_pop`` and the weighted percentiles and Gini coefficient of ``distance_m``.

    Block populations are first summed by whole metre, so the running total is over a histogram whose
    size is bounded by the longest walk, regardless of how many blocks the area has.
    """
    histogram = (
        _explode_areas(blocks.filter("pop > 0"))
        .groupBy("area", "distance_m")
        .agg(F.sum("pop").alias("pop"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(pop) OVER (PARTITION BY area ORDER BY distance_m) AS _up_to",
        "sum(pop) OVER (PARTITION BY area) AS _all",
    )
    rank_weight = "((_up_to - pop) - (_all - _up_to))"
    weighted_distance = "(double(pop) * distance_m)"
    return cumulative.groupBy("area").agg(
        F.sum("pop").alias("routed_pop"),
        *(
            F.expr(f"min(IF(100 * _up_to >= {p} * _all, distance_m, NULL)) AS p{p}_m")
            for p in percentiles
        ),
        F.expr(
            f"try_divide(sum({rank_weight} * {weighted_distance}), sum(_all * {weighted_distance})) AS gini"
        ),
    )
