"""Exact many-to-many shortest walks between origins and destinations.

Costs propagate backwards from the destinations. Each task fully solves one subgraph for one batch of
destinations and one batch of origins, so its input, memory and output are bounded regardless of
data skew. The origin-destination pairs, by far the largest table, are final when the tasks emit
them and are never shuffled.

When a component has been partitioned, its subgraphs are searched twice: from their own destinations
to their boundary nodes, and from the boundary nodes' final costs to the origins. In between, costs
propagate only on the overlay graph. Overlay subgraphs, each spanning several network subgraphs,
exchange boundary costs until convergence, and each exchange reads only the zones that have updates.
A search for short walks can skip the overlay and exchange costs directly between network subgraphs.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoodreach.operators.network import EDGES_PER_PIECE, SUBGRAPH_KEYS, Network
from hoodreach.operators.ordering import top_per_group
from hoodreach.operators.overlay import PIECES_PER_GROUP, get_or_build_overlay
from hoodreach.operators.relaxation import search_pieces
from hoodreach.operators.sieve import apply_bloom_filter
from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import (
    ZonedTable,
    checkpoint,
    write_with_metrics,
    delete_scratch_tables,
    scratch_table,
)

# Subgraphs are hash-partitioned into zones. Zones outnumber subgraphs, so only very large networks put many in one zone.
_EDGES_PER_ZONE = EDGES_PER_PIECE
_MOST_ZONES = 1024
_LABEL_KEYS = ["_layer", "_destination", "node_id"]
_COST_COLUMNS = ["_cost", "_tiebreak"]


class ConvergenceError(RuntimeError):
    """Raised when costs have not converged within the maximum number of exchanges."""


@dataclass(frozen=True)
class SearchConfig:
    """Cost columns, result filters and tuning options for a shortest-path search.

    Attributes:
        cost: The edge column whose total is minimised.
        tiebreak: The edge column whose total is minimised among walks of equal cost.
        k: Keep only each origin's k lowest-cost destinations, breaking ties by lowest id.
        limit: The maximum cost of a returned walk, inclusive.
        per: A string column of the destinations, such as their category. ``k`` then maps each of
            its values to how many to keep, and destinations with other values are excluded.
        max_exchanges: The maximum number of cost exchanges between subgraphs before the search fails.
        destinations_per_task: The destination batch size.
        origins_per_task: The origin batch size.
        use_overlay: Whether to propagate costs between subgraphs on the overlay. It saves exchanges on long walks, but
            building it takes a search from every boundary node, far more work than finding the nearest few destinations.
    """

    cost: str = "length_m"
    tiebreak: str = "time_s"
    k: int | Mapping[str, int] | None = None
    limit: int | None = None
    per: str | None = None
    max_exchanges: int = 10_000
    destinations_per_task: int = 256
    origins_per_task: int = 32_768
    use_overlay: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.k, Mapping) != bool(self.per):
            raise ValueError("k must be a mapping if, and only if, per is given")
        if min(self.k_of.values(), default=1) < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")

    @property
    def k_of(self) -> dict[str, int]:
        """``k`` by layer. Destinations are ranked within a layer; without ``per`` there is a single layer."""
        if self.k is None:
            return {}
        return dict(self.k) if self.per else {"": self.k}

    @property
    def most(self) -> int | None:
        """The maximum ``k`` across layers."""
        return None if self.k is None else max(self.k_of.values(), default=1)


def _assign_subgraphs(df: DataFrame, members: DataFrame) -> DataFrame:
    """Assign rows to subgraphs by ``node_id``. An isolated node forms its own subgraph."""
    assigned = skew_join(
        df, members.select("node_id", *SUBGRAPH_KEYS), ["node_id"], "left"
    )
    return assigned.withColumns(
        {
            "_component": F.coalesce("_component", "node_id"),
            "_chunk": F.zeroifnull("_chunk"),
        }
    )


def _pack_batches(
    df: DataFrame,
    group_keys: list[str],
    hash_keys: list[str],
    n_batches_expr: str,
    output_column: str,
) -> DataFrame:
    """Collect each group's other columns into arrays, with the batch count given by the aggregate ``n_batches_expr``.

    Rows with equal ``hash_keys`` go to the same batch.
    """
    fields = [column for column in df.columns if column not in group_keys]
    return (
        with_group_totals(df, group_keys, F.expr(f"ceil({n_batches_expr}) AS _batches"))
        .groupBy(
            *group_keys,
            F.pmod(F.xxhash64(*hash_keys), "_batches").alias(f"{output_column}_batch"),
        )
        .agg(F.collect_list(F.struct(*fields)).alias(output_column))
    )


def _workplaces(
    network: Network, origins: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return one row per subgraph and origin batch, joined with the subgraph's ``edges``."""
    passthrough_columns = [
        column
        for column in origins.columns
        if column not in (*SUBGRAPH_KEYS, "node_id")
    ]
    origins = origins.select(*SUBGRAPH_KEYS, "node_id", *passthrough_columns)
    batches = _pack_batches(
        origins,
        SUBGRAPH_KEYS,
        passthrough_columns,
        f"count(*) / {search.origins_per_task}",
        "origins",
    )
    return skew_join(
        batches, network.edge_lists(search.cost, search.tiebreak), SUBGRAPH_KEYS, "left"
    )


def _batch_seeds(seeds: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per subgraph, layer and seed batch. A seed is a node with a known cost to a destination."""
    group_keys = [*SUBGRAPH_KEYS, "_layer"]
    fields = ["_destination", "node_id", *_COST_COLUMNS]
    subgraph_seeds = seeds.select(*group_keys, *fields)
    if search.most:
        # A node has at most k seeds of its own and k as a boundary node, so they all fit in one task.
        return subgraph_seeds.groupBy(*group_keys).agg(
            F.collect_list(F.struct(*fields)).alias("seeds"), F.expr("0 AS seeds_batch")
        )
    # The approximate count affects only the batch size, not the result.
    n_batches_expr = (
        f"approx_count_distinct(_destination) / {search.destinations_per_task}"
    )
    return _pack_batches(
        subgraph_seeds, group_keys, ["_destination"], n_batches_expr, "seeds"
    )


def _search_local_subgraphs(
    origin_batches: DataFrame, seeds: DataFrame, search: SearchConfig, n_tasks: int
) -> DataFrame:
    """Compute minimum costs from each subgraph's origins via the seeds assigned to that subgraph."""
    tasks = skew_join(_batch_seeds(seeds, search), origin_batches, SUBGRAPH_KEYS)
    passthrough_fields = origin_batches.schema["origins"].dataType.elementType.fields[
        1:
    ]
    schema = StructType(
        [seeds.schema["_layer"], *passthrough_fields, seeds.schema["_destination"]]
    )
    schema.add("_cost", "long").add("_tiebreak", "long")
    if search.most:
        # One task has all the seeds for an origin's subgraph and layer, so its ranking is final.
        schema.add("nearness", "integer")
    search_fn = partial(
        search_pieces, names=schema.names, k_of=search.k_of, limit=search.limit
    )
    return (
        tasks.repartition(
            n_tasks, *SUBGRAPH_KEYS, "_layer", "seeds_batch", "origins_batch"
        )
        .selectExpr("_layer", "coalesce(edges, array()) AS edges", "seeds", "origins")
        .mapInArrow(search_fn, schema.toNullable())
    )


def _search_all_subgraphs(
    network: Network, origins: DataFrame, seeds: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compute minimum costs from origins already assigned to subgraphs, replicating each seed to all its node's subgraphs."""
    origin_batches = _workplaces(network, origins, search)
    return _search_local_subgraphs(
        origin_batches,
        _assign_subgraphs(seeds, network.members),
        search,
        network.n_tasks(),
    )


def _least(costs: DataFrame, search: SearchConfig, *tiebreakers: str) -> DataFrame:
    """Keep the minimum cost per layer, node and destination, breaking ties by ``tiebreakers``, then apply any top-k limit."""
    min_costs = (
        costs.groupBy(*_LABEL_KEYS)
        .agg(F.min(F.struct(*_COST_COLUMNS, *tiebreakers)).alias("least"))
        .select(*_LABEL_KEYS, "least.*")
    )
    return (
        top_per_group(
            min_costs, ["_layer", "node_id"], ["_cost", "_destination"], search.most
        )
        if search.most
        else min_costs
    )


def _assign_boundary_node_zones(network: Network, n_zones: int) -> DataFrame:
    """Return one row per boundary node and subgraph, with the subgraph's ``_zone`` and the ``_home_zone`` storing the node's costs."""
    zone_chunks = {
        "_zone": F.col("_chunk"),
        "_home_zone": F.min("_chunk").over(Window.partitionBy("node_id")),
    }
    boundary_nodes = network.members.filter("_gate").select(
        *SUBGRAPH_KEYS, "node_id", "_home"
    )
    return boundary_nodes.withColumns(
        {
            name: F.pmod(F.xxhash64("_component", chunk), n_zones)
            for name, chunk in zone_chunks.items()
        }
    )


def _propagate_until_converged(
    network: Network, seeds: DataFrame, search: SearchConfig, edges_per_zone: int
) -> DataFrame:
    """Exchange costs until convergence and return each boundary node's final cost to its relevant destinations.

    Each exchange is incremental. It reads edges only for zones with updates, and boundary nodes and
    known costs only for their neighbouring zones. It appends only the costs that improved, and sends
    them only to subgraphs other than the one that found them.
    """
    spark = seeds.sparkSession
    n_zones = min(math.ceil(network.n_edges / edges_per_zone), _MOST_ZONES)
    boundary_nodes = scratch_table(_assign_boundary_node_zones(network, n_zones))
    # Safe to collect: at most _MOST_ZONES lists of at most _MOST_ZONES ids each.
    neighbours_by_zone = dict(
        boundary_nodes.groupBy("_zone").agg(F.collect_set("_home_zone")).collect()
    )
    batches = _workplaces(
        network,
        boundary_nodes.selectExpr(
            *SUBGRAPH_KEYS, "node_id", "node_id AS _at", "_chunk AS _found_in"
        ),
        search,
    )
    batches = batches.withColumn("_zone", F.pmod(F.xxhash64(*SUBGRAPH_KEYS), n_zones))
    with (
        ZonedTable(spark, batches.schema.toDDL(), "_zone") as origin_batches,
        ZonedTable(spark, boundary_nodes.schema.toDDL(), "_home_zone") as memberships,
        ZonedTable(
            spark, f"{seeds.schema.toDDL()}, _home_zone bigint", "_home_zone"
        ) as known_costs,
    ):
        origin_batches.append(batches)
        memberships.append(boundary_nodes)
        previous_table, updates, active_zones, n_exchanges = (
            boundary_nodes,
            _assign_subgraphs(seeds, network.members),
            list(neighbours_by_zone),
            0,
        )
        while active_zones:
            if n_exchanges == search.max_exchanges:
                raise ConvergenceError(
                    f"walks were still getting shorter after {n_exchanges} exchanges between pieces"
                )
            home_zones = {
                home_zone
                for zone in active_zones
                for home_zone in neighbours_by_zone[zone]
            }
            n_tasks = network.n_tasks(len(active_zones) / len(neighbours_by_zone))
            candidates = _search_local_subgraphs(
                origin_batches.read(active_zones), updates, search, n_tasks
            ).withColumnRenamed("_at", "node_id")
            # Known costs have a null _found_in and nulls sort first, so only a strictly better candidate replaces one.
            min_costs = _least(
                known_costs.read(home_zones).unionByName(
                    candidates, allowMissingColumns=True
                ),
                search,
                "_found_in",
            )
            messages = skew_join(
                min_costs.filter("_found_in IS NOT NULL"),
                memberships.read(home_zones),
                ["node_id"],
            )
            improved, active_zones = write_with_metrics(
                scratch_table,
                messages,
                "collect_set(IF(_chunk != _found_in, _zone, NULL))",
            )
            delete_scratch_tables(previous_table)
            if active_zones:
                known_costs.append(
                    improved.filter("_home").select(*seeds.columns, "_home_zone")
                )
            previous_table, updates, n_exchanges = (
                improved,
                improved.filter("_chunk != _found_in"),
                n_exchanges + 1,
            )
        delete_scratch_tables(previous_table)
        return scratch_table(_least(known_costs.read(range(n_zones)), search))


def _settle_gates(
    network: Network, seeds: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compute each boundary node's final cost to its relevant destinations, using the overlay if enabled."""
    if not search.use_overlay:
        return _propagate_until_converged(
            network, seeds, search, PIECES_PER_GROUP * _EDGES_PER_ZONE
        )

    def compute_node_costs(
        graph: Network, nodes: DataFrame, seed_costs: DataFrame
    ) -> DataFrame:
        costs = _search_all_subgraphs(
            graph,
            nodes.selectExpr(*SUBGRAPH_KEYS, "node_id", "node_id AS _at"),
            seed_costs,
            search,
        )
        return scratch_table(_least(costs.withColumnRenamed("_at", "node_id"), search))

    boundary_nodes = network.members.filter("_gate")
    overlay = get_or_build_overlay(network, search.cost, search.tiebreak)
    local_costs = compute_node_costs(network, boundary_nodes, seeds)
    overlay_costs = local_costs.limit(0)
    if overlay.has_gates:
        overlay_costs = _propagate_until_converged(
            overlay, local_costs, search, _EDGES_PER_ZONE
        )
    overlay_nodes = _assign_subgraphs(
        boundary_nodes.filter("_home").select("node_id"),
        overlay.members.filter("_home"),
    )
    final_costs = compute_node_costs(
        overlay, overlay_nodes, local_costs.unionByName(overlay_costs)
    )
    delete_scratch_tables(local_costs, overlay_costs)
    return final_costs


def _build_seeds(
    network: Network,
    destinations: DataFrame,
    destination_key: str,
    search: SearchConfig,
) -> DataFrame:
    """Build zero-cost seeds at the destination nodes, plus seeds with the final costs at the boundary nodes."""
    seeds = destinations.selectExpr(
        f"{search.per or repr('')} AS _layer",
        f"`{destination_key}` AS _destination",
        "node_id",
        "0L AS _cost",
        "0L AS _tiebreak",
    )
    if search.most:
        requested_seeds = seeds.filter(F.col("_layer").isin(list(search.k_of)))
        seeds = top_per_group(
            requested_seeds, ["_layer", "node_id"], ["_destination"], search.most
        )
    if network.has_gates:
        seeds = seeds.unionByName(_settle_gates(network, seeds, search))
    return seeds


def _rename_output_columns(
    walks: DataFrame, destination_key: str, search: SearchConfig
) -> DataFrame:
    walks = (
        walks.withColumnRenamed("_layer", search.per)
        if search.per
        else walks.drop("_layer")
    )
    column_mapping = {
        "_destination": destination_key,
        "_cost": search.cost,
        "_tiebreak": search.tiebreak,
    }
    return walks.withColumnsRenamed(column_mapping)


def shortest_walks(
    network: Network,
    origins: DataFrame,
    destinations: DataFrame,
    destination_key: str,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return one row per reachable origin-destination pair, subject to ``search``.

    Both inputs are joined to the network on ``node_id`` and read more than once, so they should be cheap to
    recompute or checkpointed. The origins' other columns identify them and are passed through. Total costs
    are named after the edge columns that were summed. If ``k`` is set, ``nearness`` is the 1-based rank.
    """
    seeds = _build_seeds(network, destinations, destination_key, search)
    walks = _search_all_subgraphs(
        network,
        _assign_subgraphs(origins, network.members.filter("_home")),
        seeds,
        search,
    )
    return _rename_output_columns(walks, destination_key, search)


def iter_shortest_walk_batches(
    network: Network,
    origins: DataFrame,
    destinations: DataFrame,
    destination_key: str,
    predicates: Iterable[str],
    search: SearchConfig = SearchConfig(),
) -> Iterator[DataFrame]:
    """Yield ``shortest_walks`` for the origins matching each predicate. Consume each batch before requesting the next.

    Subgraph assignments for both inputs and boundary node costs are computed once. Each batch then shuffles
    the edges and seeds of only the subgraphs that contain its origins.
    """
    seeds = scratch_table(
        _assign_subgraphs(
            _build_seeds(network, destinations, destination_key, search),
            network.members,
        )
    )
    assigned_origins = scratch_table(
        _assign_subgraphs(origins, network.members.filter("_home"))
    )
    for predicate in predicates:
        subset = assigned_origins.filter(predicate)
        origin_batches = _workplaces(
            replace(
                network, edges=apply_bloom_filter(network.edges, subset, SUBGRAPH_KEYS)
            ),
            subset,
            search,
        )
        walks = _search_local_subgraphs(
            origin_batches,
            apply_bloom_filter(seeds, subset, SUBGRAPH_KEYS),
            search,
            network.n_tasks(),
        )
        yield _rename_output_columns(walks, destination_key, search)
    delete_scratch_tables(seeds, assigned_origins)


def _reconstruct_routes(steps: DataFrame, max_steps: int) -> DataFrame:
    """Expand each node's ``_next`` pointer into its full ``route`` by pointer jumping, tripling the length each pass."""
    routes = scratch_table(
        steps.selectExpr("node_id", "array(node_id) AS route", "_next")
    )
    route_length = 1
    while route_length <= max_steps:
        suffixes = routes.selectExpr(
            "node_id AS _next", "route AS _rest", "_next AS _after"
        )
        incomplete = routes.filter("_next IS NOT NULL")
        for _ in range(2):
            incomplete = incomplete.join(suffixes, "_next", "left").selectExpr(
                "node_id",
                "IF(_next IS NULL, route, concat(route, _rest)) AS route",
                "_after AS _next",
            )
        extended = scratch_table(routes.filter("_next IS NULL").unionByName(incomplete))
        delete_scratch_tables(routes)
        routes, route_length = extended, 3 * route_length
    return routes.drop("_next")


def find_nearest_routes(
    network: Network,
    origins: DataFrame,
    destinations: DataFrame,
    destination_key: str,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each origin's nearest destination, the cost of reaching it and the ``route`` as node ids.

    Ties between equally short walks are broken by hop count. Each hop then reduces the remaining
    count by one, so routes cannot contain cycles, even over zero-length edges.
    """
    network = replace(network, edges=network.edges.withColumn("_steps", F.lit(1)))
    nodes = (
        network.members.select("node_id")
        .union(destinations.select("node_id"))
        .distinct()
    )
    search = replace(search, tiebreak="_steps", k=1, per=None)
    walks = shortest_walks(
        network,
        nodes.selectExpr("*", "node_id AS _at"),
        destinations,
        destination_key,
        search,
    )
    nearest = checkpoint(
        walks.selectExpr("_at AS node_id", destination_key, search.cost, "_steps")
    )

    def select_nearest_for(endpoint: str) -> DataFrame:
        return nearest.selectExpr(
            f"node_id AS {endpoint}",
            f"struct({destination_key}, {search.cost}, _steps) AS from_{endpoint}",
        )

    is_on_shortest_path = f"""
        from_src.{destination_key} = from_dst.{destination_key}
        AND from_src.{search.cost} = from_dst.{search.cost} + {search.cost}
        AND from_src._steps = from_dst._steps + 1"""
    steps = (
        network.edges.join(select_nearest_for("src"), "src")
        .join(select_nearest_for("dst"), "dst")
        .filter(is_on_shortest_path)
        .groupBy(F.col("src").alias("node_id"))
        .agg(F.min("dst").alias("_next"))
        .unionByName(
            nearest.filter("_steps = 0").select("node_id"), allowMissingColumns=True
        )
    )
    routes = _reconstruct_routes(steps, nearest.agg(F.max("_steps")).first()[0] or 0)
    return skew_join(origins, nearest.join(routes, "node_id"), ["node_id"]).drop(
        "node_id", "_steps"
    )
