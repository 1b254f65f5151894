"""Facility location for new services: greedy site selection and population-weighted clustering."""

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hoodreach.functions.literals import double
from hoodreach.functions.segments import length
from hoodreach.operators.proximity import sum_within
from hoodreach.sources.scratch import checkpoint

# Number of top candidates considered per pass. Affects the number of passes, not the result.
_MAX_CANDIDATES = 2048


def _distances_expr(points) -> str:
    """Return a SQL expression for the array of distances from ``x``, ``y`` to a small set of points."""
    return f"array({', '.join(length(f'x - {double(x)}', f'y - {double(y)}') for x, y in points)})"


def _rank(site: Row) -> tuple[int, str]:
    return -site["pop"], site.dbuid


def _suppress_non_maxima(candidates: list[Row], radius_m: float) -> list[Row]:
    """Keep the candidates with no higher-ranked candidate within ``radius_m``. The input must be sorted best first."""
    points = np.array([complex(site.x, site.y) for site in candidates])
    return [
        site
        for i, site in enumerate(candidates)
        if (abs(points[:i] - points[i]) > radius_m).all()
    ]


def select_sites_greedily(
    blocks: DataFrame, n_sites: int, radius_m: float
) -> DataFrame:
    """Greedily select the blocks with the most uncovered ``pop`` within ``radius_m``.

    Returns ``site_no``, ``dbuid``, ``gained_pop`` and ``cumulative_pop``; ties go to the lowest id.
    Marginal gains only decrease, and only within two radii of a selected site. A candidate with no better
    one that close is therefore guaranteed to be selected at its current gain, so one pass selects many
    sites, and the next only needs to rescore the candidates around them.
    """
    locations = checkpoint(
        blocks.groupBy("x", "y").agg(
            F.min("dbuid").alias("dbuid"), F.sum("pop").alias("pop")
        )
    )
    gains = initial_gains = checkpoint(
        sum_within(locations.drop("pop"), locations, "pop", radius_m)
    )
    overlap_radius_m, selected = 2.001 * radius_m, []
    while True:
        candidates = (
            gains.filter("pop > 0")
            .orderBy(F.desc("pop"), "dbuid")
            .take(_MAX_CANDIDATES)
        )
        best = sorted(
            selected + _suppress_non_maxima(candidates, overlap_radius_m), key=_rank
        )[:n_sites]
        if best == selected:
            break
        selected = best
        min_distance = (
            f"array_min({_distances_expr((site.x, site.y) for site in selected)})"
        )
        is_affected = f"{min_distance} <= {double(overlap_radius_m)}"
        uncovered = locations.filter(
            f"{min_distance} > {double(radius_m)} AND {min_distance} <= {double(1.6 * overlap_radius_m)}"
        )
        rescored = sum_within(
            locations.drop("pop").filter(is_affected), uncovered, "pop", radius_m
        )
        gains = initial_gains.filter(f"NOT {is_affected}").unionByName(rescored)

    gain_by_id = F.create_map(
        *(F.lit(value) for site in selected for value in (site.dbuid, site["pop"]))
    )
    sites = locations.select(
        "dbuid",
        gain_by_id.cast("map<string,bigint>")[F.col("dbuid")].alias("gained_pop"),
    ).dropna()
    rank_window = Window.orderBy(F.desc("gained_pop"), "dbuid")
    cumulative = F.sum("gained_pop").over(rank_window).alias("cumulative_pop")
    return sites.select(
        F.row_number().over(rank_window).alias("site_no"), "*", cumulative
    )


def _init_centres(
    blocks: DataFrame, n_zones: int, seed: int
) -> list[tuple[float, float]]:
    """Initialise centres with k-means++, sampling blocks by ``pop`` times squared distance to the nearest centre so far.

    Each block gets an exponential variate, derived from a hash of its id, with its weight as the rate.
    Taking the minimum gives an unbiased, deterministic weighted sample in a single aggregation.
    """
    centres = []
    for iteration in range(n_zones):
        weight = (
            f"pop * pow(array_min({_distances_expr(centres)}), 2)" if centres else "pop"
        )
        uniform = f"(shiftrightunsigned(xxhash64({int(seed)}L, {iteration}, dbuid), 12) + 0.5D) / pow(2, 52)"
        candidates = blocks.selectExpr(
            f"try_divide(-ln({uniform}), {weight}) AS time", "x", "y"
        ).dropna()
        (sampled,) = candidates.agg(F.min(F.struct("time", "x", "y"))).first()
        if sampled is None:
            break
        centres.append((sampled.x, sampled.y))
    return centres or [(0.0, 0.0)]


def cluster_weighted_zones(
    blocks: DataFrame, n_zones: int, seed: int = 0, tolerance: float = 0.01
) -> DataFrame:
    """Add a 1-based ``zone`` and its ``centre_x`` and ``centre_y``, using k-means weighted by ``pop``.

    Each iteration is one aggregation over all blocks. Iteration stops once the fraction of the population
    nearer to another zone's centre than to its own is at most ``tolerance``. Centres are rounded to the
    millimetre so that floating-point summation order does not change the zones.
    """

    def nearest_zone_expr(centres) -> str:
        return f"int(array_position({_distances_expr(centres)}, array_min({_distances_expr(centres)})))"

    blocks = checkpoint(blocks)
    previous, centres = None, _init_centres(blocks, n_zones, seed)
    while True:
        zones = (
            blocks.selectExpr(
                "*",
                f"{nearest_zone_expr(centres)} AS zone",
                f"{nearest_zone_expr(previous) if previous else 0} AS before",
            )
            .groupBy("zone")
            .agg(
                F.expr("sum(pop) AS people"),
                F.expr("sum(IF(zone = before, 0, pop)) AS moved"),
                *(
                    F.expr(f"round(sum(pop * {axis}) / sum(pop), 3) AS {axis}")
                    for axis in "xy"
                ),
            )
            .collect()
        )
        if previous and sum(zone.moved for zone in zones) <= tolerance * sum(
            zone.people for zone in zones
        ):
            break
        means = {zone.zone: (zone.x, zone.y) for zone in zones}
        previous, centres = centres, [
            means.get(zone_id, centre) for zone_id, centre in enumerate(centres, 1)
        ]

    xs, ys = (", ".join(map(double, values)) for values in zip(*centres))
    clustered = blocks.selectExpr("*", f"{nearest_zone_expr(previous)} AS zone")
    return clustered.selectExpr(
        "*", f"array({xs})[zone - 1] AS centre_x", f"array({ys})[zone - 1] AS centre_y"
    )
