"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hoodreach.sources.table_log import TableLog

# Enough files to saturate a large cluster, but few enough to limit reprocessing after a restart.
FILES_PER_BATCH = 4096

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Call ``handler`` on each new micro-batch. After a restart, the last batch may be replayed with the same id."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/_stream"
    ).trigger(availableNow=True)
    query = writer.foreachBatch(handler).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_into(
    stream_df: DataFrame, log: TableLog, write_changes: BatchHandler
) -> None:
    """Apply each micro-batch to the log exactly once, using the batch id as the commit version."""

    def commit_batch_if_new(batch_df: DataFrame, version: int) -> None:
        if version >= log.next_version():
            write_changes(batch_df, version)
            log.commit(version)

    process_available_batches(stream_df, log.folder, commit_batch_if_new)
