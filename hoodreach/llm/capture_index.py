"""Build a single capture index across many archives, sorted by URL and capture time.

Each task sorts its captures into a run. The runs are range-partitioned on the sort key, and each
partition does a k-way merge of its run segments with a loser tree (Knuth, "The Art of Computer
Programming", section 5.4.1). Partition size is bounded, so one URL's captures may span several partitions.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodreach.operators.skew import skew_join, with_group_totals
from hoodreach.sources.scratch import delete_scratch_tables, scratch_table

CAPTURES_PER_RANGE = 200_000

# Archive and offset are the final tiebreakers, which guarantees a total order.
_SORT_COLUMNS = ("url_key", "captured_at", "page_id", "archive", "offset")
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(?::80|:443|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together: ``org,example,blog)/post?a=1&b=2``.

    Case, scheme, user info, a leading ``www``, default ports, query parameter order and the fragment
    are ignored.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        F.greatest(path, F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs with a loser tree, using one comparison per item per level. Ties go to the earlier run.

    Leaf ``k + r`` represents run ``r``, and each internal node stores the run that lost its comparison.
    After the winning run emits an item, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or (heads[run_a], run_a) < (heads[run_b], run_b)
        )

    if not k:
        return
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs in one range partition. Rows must be grouped by run and sorted within each run."""
    if not (buffered_batches := list(batches)):
        return
    captures = pa.Table.from_batches(buffered_batches).combine_chunks()

    def to_sort_values(values: pa.ChunkedArray) -> list:
        is_string = values.type in (pa.string(), pa.large_string())
        return (
            values if is_string else values.cast(pa.int64()).fill_null(-(2**63))
        ).to_pylist()

    sort_keys = list(
        zip(
            *(to_sort_values(captures[name]) for name in _SORT_COLUMNS),
            range(captures.num_rows),
            strict=True,
        )
    )
    run_offsets = [
        0,
        *(np.flatnonzero(np.diff(captures["run"].to_numpy())) + 1),
        captures.num_rows,
    ]
    order = [
        key[-1]
        for key in merge_runs(
            [sort_keys[start:end] for start, end in pairwise(run_offsets)]
        )
    ]
    yield from captures.drop_columns(["run", "step"]).take(order).to_batches(10_000)


def build_capture_index(
    records: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add ``url_key`` and index positions to the records returned by ``read_warc``.

    ``position`` is the 0-based global row number, ordered by URL key and then capture time. ``capture_no``
    numbers each URL's captures from 1 to ``n_captures``. Timestamp ties are broken by page id (nulls
    first), then by archive and offset.
    """
    keyed_df = records.withColumn("url_key", url_key(F.col("url")))
    run_cols = {"run": F.spark_partition_id(), "step": F.monotonically_increasing_id()}
    runs_df = scratch_table(
        keyed_df.sortWithinPartitions(*_SORT_COLUMNS).withColumns(run_cols)
    )
    n_ranges = max(
        math.ceil(runs_df.count() / range_captures),
        records.sparkSession.sparkContext.defaultParallelism,
    )
    merged_df = scratch_table(
        runs_df.repartitionByRange(n_ranges, *_SORT_COLUMNS)
        .sortWithinPartitions("step")
        .mapInArrow(_merge_range, runs_df.drop(*run_cols).schema)
        .withColumns(
            {"range": F.spark_partition_id(), "step": F.monotonically_increasing_id()}
        )
    )
    delete_scratch_tables(runs_df)
    range_stats_df = merged_df.groupBy("range").agg(
        F.count("*").alias("size"), F.max("step").alias("last")
    )
    position_offset = F.sum("size").over(Window.orderBy("range")) - 1 - F.col("last")
    joined_df = skew_join(
        merged_df,
        range_stats_df.select("range", position_offset.alias("shift")),
        ["range"],
    )
    indexed_df = joined_df.withColumn("position", F.expr("step + shift"))
    url_aggs = F.min("position").alias("oldest"), F.count("*").alias("n_captures")
    with_totals_df = with_group_totals(indexed_df, ["url_key"], *url_aggs)
    return with_totals_df.select(
        *keyed_df.columns,
        "position",
        F.expr("position - oldest + 1 AS capture_no"),
        "n_captures",
    )
