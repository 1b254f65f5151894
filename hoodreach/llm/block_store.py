"""Materialize the packed blocks produced by each task and assign them contiguous ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodreach.llm.corpus import join_fixed_width_table
from hoodreach.sources.scratch import scratch_table


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Write blocks to a scratch table with their partition id (``task``) and index within it (``serial``)."""
    position_cols = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id() % 2**33,
    }
    return scratch_table(blocks.withColumns(position_cols))


def assign_block_ids(
    stored_blocks: DataFrame, size_col: str
) -> tuple[DataFrame, int, int]:
    """Replace ``task`` and ``serial`` with a contiguous, zero-based ``block`` id.

    Returns the indexed blocks, their count and the sum of ``size_col``.
    """
    task_stats = stored_blocks.groupBy("task").agg(
        F.count("*").alias("n_blocks"), F.sum(size_col).alias("size")
    )
    # There is only one row per task, so an unpartitioned window is safe.
    task_stats = scratch_table(
        task_stats.selectExpr(
            "*", "sum(n_blocks) OVER (ORDER BY task) - n_blocks AS n_before"
        )
    )
    n_blocks, total_size = task_stats.agg(F.sum("n_blocks"), F.sum("size")).first()
    indexed_df = join_fixed_width_table(
        stored_blocks, task_stats.select("task", "n_before"), "task"
    )
    indexed_df = indexed_df.withColumn("block", F.expr("int(n_before + serial)")).drop(
        "task", "serial", "n_before"
    )
    return indexed_df, n_blocks or 0, total_size or 0
