"""Build walking distance tables in resumable tranches (batches of blocks) and update them incrementally."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodreach.operators import deliveries
from hoodreach.operators.geocoding import geocode
from hoodreach.operators.network import Network
from hoodreach.operators.ordering import number_rows
from hoodreach.operators.routing import shortest_walks, iter_shortest_walk_batches
from hoodreach.plans.inputs import Inputs
from hoodreach.plans.walking import snap_to_stored_network, routing_fingerprint
from hoodreach.settings import DEFAULTS, Settings
from hoodreach.sources.scratch import (
    checkpoint,
    resolve_output_folder,
    delete_scratch_tables,
    scratch_table,
)
from hoodreach.sources.stores import read_or_empty, store_partitions
from hoodreach.sources.table_log import LoggedTable, TableLog

_MAX_JOBS = 20
_TRANCHES_PER_CORE = 8

_TRANCHE_WALKS_SCHEMA = (
    "dbuid string, mh_id bigint, distance_m bigint, time_s bigint, tranche int"
)
_TRANCHE_LEDGER_SCHEMA = """tranche int, first_dbuid string, last_dbuid string, n_blocks bigint,
    n_pairs bigint, total_distance_m bigint, total_time_s bigint"""

# A walk is valid only while ROUTED_ADDRESSES lists its address with the same routed_in version. Deleting an
# address therefore takes a single tombstone row, and re-adding it does not restore its stale walks.
ADDRESS_WALKS = LoggedTable(
    "walks",
    "dbuid string, address_id bigint, distance_m bigint, time_s bigint, routed_in bigint",
)
ROUTED_ADDRESSES = LoggedTable(
    "destinations",
    "address_id bigint, routed_in bigint",
    key=("address_id",),
    keep="routed_in IS NOT NULL",
)


class TrancheStore:
    """Storage for walks partitioned by tranche, with a ledger of completed tranches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._walks = f"{folder}/walk_distances"
        self._ledger = f"{folder}/finished"

    def walks(self) -> DataFrame:
        """Read the walks from all tranches as one DataFrame."""
        return read_or_empty(self._spark, self._walks, _TRANCHE_WALKS_SCHEMA)

    def finished(self) -> DataFrame:
        return read_or_empty(self._spark, self._ledger, _TRANCHE_LEDGER_SCHEMA)

    def add(self, blocks: DataFrame, walks: DataFrame, tranche_filter: str) -> None:
        """Write the tranches' walks, overwriting any partial output, and only then mark them complete.

        ``tranche_filter`` is a predicate on ``tranche`` that matches those tranches, used for partition pruning.
        """
        store_partitions(walks, self._walks, "tranche")
        walks_by_tranche = self.walks().filter(tranche_filter).groupBy("tranche")
        totals = walks_by_tranche.agg(
            F.count("*").alias("n_pairs"),
            F.sum("distance_m").alias("total_distance_m"),
            F.sum("time_s").alias("total_time_s"),
        )
        tranches = blocks.groupBy("tranche").agg(
            F.min("dbuid").alias("first_dbuid"),
            F.max("dbuid").alias("last_dbuid"),
            F.count("*").alias("n_blocks"),
        )
        tranches.join(totals, "tranche", "left").fillna(0).write.mode("append").parquet(
            self._ledger
        )


def resumable_walk_distances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tranche_size: int = 4000,
    tranches_at_once: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ``block_walk_distances`` rows in tranches of blocks and return the ledger of completed tranches.

    A rerun with the same ``out_dir`` reuses the network stored there and routes only incomplete tranches.
    If the inputs change, results go to a separate directory so they are never mixed with earlier ones.

    An interruption loses at most the ``tranches_at_once`` tranches in one Spark job. Each job scans the whole
    network for the parts containing its blocks, so the default is a few jobs, each large enough to use all cores.
    """
    if tranche_size < 1 or (tranches_at_once is not None and tranches_at_once < 1):
        raise ValueError("tranche_size and tranches_at_once must be at least 1")
    inputs = Inputs(spark, data_dir, settings)
    out_dir = resolve_output_folder(spark, out_dir)
    fingerprint = routing_fingerprint(
        inputs, inputs.fingerprint(["facilities"]), tranche_size
    )
    tranche_store = TrancheStore(spark, f"{out_dir}/tranches-{fingerprint}")

    numbered = number_rows(inputs["census_blocks"].select("dbuid"), ["dbuid"], "no")
    blocks = numbered.selectExpr(
        "dbuid", f"int((no - 1) div {int(tranche_size)} + 1) AS tranche"
    )
    pending = checkpoint(blocks.join(tranche_store.finished(), "tranche", "anti"))
    min_tranche, max_tranche = pending.selectExpr(
        "min(tranche)", "max(tranche)"
    ).first()
    if min_tranche is not None:
        network, origins, facilities = snap_to_stored_network(
            inputs, inputs.pins, out_dir
        )
        num_cores = spark.sparkContext.defaultParallelism
        tranches_per_job = tranches_at_once or max(
            _TRANCHES_PER_CORE * num_cores, math.ceil(max_tranche / _MAX_JOBS)
        )
        tranche_filters = [
            f"tranche >= {start} AND tranche < {start + tranches_per_job}"
            for start in range(min_tranche, max_tranche + 1, tranches_per_job)
        ]
        walk_batches = iter_shortest_walk_batches(
            network,
            origins.join(pending, "dbuid"),
            facilities,
            "mh_id",
            tranche_filters,
        )
        for tranche_filter, walks in zip(tranche_filters, walk_batches, strict=True):
            tranche_store.add(
                pending.filter(tranche_filter),
                walks.withColumnRenamed("length_m", "distance_m"),
                tranche_filter,
            )
    return tranche_store.finished()


class AddressWalkLog(TableLog):
    """Table log of routed addresses and the walks to them. Compaction permanently deletes stale walks."""

    def __init__(self, spark: SparkSession, folder: str, **options: int) -> None:
        super().__init__(spark, folder, ADDRESS_WALKS, ROUTED_ADDRESSES, **options)

    def read(self, table: LoggedTable, matching: DataFrame | None = None) -> DataFrame:
        df = super().read(table, matching)
        if table is ADDRESS_WALKS:
            df = df.join(
                self.read(ROUTED_ADDRESSES), ["address_id", "routed_in"], "semi"
            ).select(*df.columns)
        return df


def sync_destinations(
    log: AddressWalkLog, network: Network, blocks: DataFrame, destinations: DataFrame
) -> None:
    """Sync the stored walks to exactly the addresses in ``destinations``, routing only the new ones.

    ``destinations`` has ``address_id`` and ``node_id``, which is null for addresses off the network. One
    commit appends the walks for new addresses and writes tombstones for removed ones. Files for the other
    walks are not rewritten, and nothing is written if the stored addresses already match. ``blocks`` and
    ``network`` must be the same ones used to build the store.
    """
    stored = log.read(ROUTED_ADDRESSES)
    added = destinations.join(stored, "address_id", "anti")
    removed = stored.join(destinations, "address_id", "anti")
    changes = scratch_table(
        added.withColumn("is_added", F.lit(True)).unionByName(
            removed, allowMissingColumns=True
        )
    )
    version = log.next_version()
    if version > 0 and changes.isEmpty():
        return
    new_walks = shortest_walks(
        network, blocks, changes.filter("node_id IS NOT NULL"), "address_id"
    )
    version_column = F.lit(version).cast("bigint")
    log.write(
        ADDRESS_WALKS,
        version,
        new_walks.withColumnRenamed("length_m", "distance_m").withColumn(
            "routed_in", version_column
        ),
    )
    log.write(
        ROUTED_ADDRESSES,
        version,
        changes.withColumn("routed_in", F.when(F.col("is_added"), version_column)),
    )
    log.commit(version)
    delete_scratch_tables(changes)


def update_walk_distances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the stored walks to match the addresses in the agencies' latest workbooks.

    An empty store is initialised from the agencies' first workbooks. Changes to the blocks or paths
    start a new store; otherwise the partitioned network and snapped blocks are reused.

    Returns each address with its ``action`` (added, kept or removed) and the count and total
    distance of the walks now stored for it.
    """
    inputs = Inputs(spark, data_dir, settings)
    out_dir = resolve_output_folder(spark, out_dir)
    listings = deliveries.get_first_and_latest_workbooks(inputs.deliveries).selectExpr(
        "is_first", "is_latest", "inline(listed)"
    )
    addresses = checkpoint(
        geocode(listings, inputs.addresses)
        .filter("matched")
        .groupBy("address_id", "lat", "lon")
        .agg(F.max("is_first").alias("is_first"), F.max("is_latest").alias("is_latest"))
    )
    network, blocks, address_nodes = snap_to_stored_network(
        inputs, inputs.points(addresses, "address_id"), out_dir
    )
    snapped = addresses.join(address_nodes, "address_id", "left")

    fingerprint = routing_fingerprint(inputs, ADDRESS_WALKS.schema)
    log = AddressWalkLog(spark, f"{out_dir}/address_walks-{fingerprint}")
    if log.next_version() == 0:
        sync_destinations(log, network, blocks, snapped.filter("is_first"))
    sync_destinations(log, network, blocks, snapped.filter("is_latest"))

    totals = (
        log.read(ADDRESS_WALKS)
        .groupBy("address_id")
        .agg(F.count("*").alias("n"), F.sum("distance_m").alias("m"))
    )
    return addresses.join(totals, "address_id", "left").selectExpr(
        "address_id",
        "CASE WHEN NOT is_first THEN 'added' WHEN is_latest THEN 'kept' ELSE 'removed' END AS action",
        "zeroifnull(n) AS n_blocks",
        "zeroifnull(m) AS total_distance_m",
    )
