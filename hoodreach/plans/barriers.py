"""Walking detours caused by freeways and other non-walkable segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators.network import Network
from hoodreach.operators.routing import SearchConfig, shortest_walks
from hoodreach.plans import geometry_sql
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.walking import (
    ROUTING_TABLES,
    snap_to_stored_network,
    stored_network,
)
from hoodreach.session import run_concurrently
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import resolve_output_folder


def _compute_mean_distances(
    network: Network,
    blocks: DataFrame,
    facilities: DataFrame,
    ks: Sequence[int],
    output_col: str,
) -> DataFrame:
    """Return ``dbuid`` and array ``output_col`` of mean metres to the k nearest, per k; null if fewer are reachable."""
    walks = shortest_walks(
        network,
        blocks,
        facilities,
        "mh_id",
        SearchConfig(k=max(ks), use_overlay=bool(network.overlays)),
    )
    means = (
        F.expr(
            f"IF(count(*) >= {k}, avg(length_m) FILTER (WHERE nearness <= {k}), NULL)"
        )
        for k in ks
    )
    return walks.groupBy("dbuid").agg(F.array(*means).alias(output_col))


def barrier_detours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = (1, 3, 5, 10),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the walking distance that barriers add between each block and its k nearest facilities.

    Returns one row per snapped block and k. ``walk_m`` is the mean distance over walkable segments,
    ``open_m`` is the mean over all segments (where the nearest facilities may differ), and ``detour_m``
    is their difference. A mean is null if fewer than k facilities are reachable.

    Removing barriers merges the districts into one large network. The search is limited to the k nearest,
    so cost still scales only with the block count. Both networks are saved in ``out_dir`` for reuse.
    """
    ks = sorted({int(k) for k in ks})
    if min(ks, default=0) < 1:
        raise ValueError(
            f"at least one k is needed, and every k must be at least 1, got {ks}"
        )
    inputs, out_dir = Inputs(spark, data_dir, settings), resolve_output_folder(
        spark, out_dir
    )
    inputs.check("facilities", *ROUTING_TABLES)
    (walk_network, blocks, facilities), open_network = run_concurrently(
        spark,
        lambda: snap_to_stored_network(inputs, inputs.pins, out_dir),
        lambda: stored_network(inputs, out_dir, all_open=True),
    )
    walk_distances, open_distances = run_concurrently(
        spark,
        lambda: _compute_mean_distances(walk_network, blocks, facilities, ks, "walk_m"),
        lambda: _compute_mean_distances(open_network, blocks, facilities, ks, "open_m"),
    )
    return (
        blocks.join(walk_distances, "dbuid", "left")
        .join(open_distances, "dbuid", "left")
        .select("*", F.posexplode(F.lit(ks)).alias("_at", "k"))
        .selectExpr("dbuid", "k", "walk_m[_at] AS walk_m", "open_m[_at] AS open_m")
        .withColumn("detour_m", F.expr("walk_m - open_m"))
    )


BARRIER_DETOURS_SQL = f"""
WITH blocks AS MATERIALIZED ({geometry_sql.SNAPPED_BLOCKS}),
present AS (
    SELECT dbuid, min(distance_m, 10) AS walked
    FROM ({geometry_sql.walks("FROM blocks", geometry_sql.SNAPPED_FACILITIES)}) GROUP BY ALL),
opened AS (
    SELECT dbuid, min(distance_m, 10) AS unhindered
    FROM ({geometry_sql.walks("FROM blocks", geometry_sql.SNAPPED_FACILITIES, is_open="true")}) GROUP BY ALL)
SELECT dbuid, k, if(len(walked) >= k, list_avg(walked[:k]), NULL) AS walk_m,
       if(len(unhindered) >= k, list_avg(unhindered[:k]), NULL) AS open_m, walk_m - open_m AS detour_m
FROM (SELECT *, unnest([1, 3, 5, 10]) AS k FROM blocks LEFT JOIN present USING (dbuid) LEFT JOIN opened USING (dbuid))
"""
