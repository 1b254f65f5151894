"""Map-side top-k prefiltering to reduce the number of rows that a ranking has to sort."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _top_k_per_batch(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        *keys, values = batch.columns
        key_codes = [key.dictionary_encode("encode").indices.to_numpy() for key in keys]
        values = values.to_numpy()
        # Downcast the sort columns, since NumPy sorts the narrowest integer types in linear time.
        columns = [(values - values.min()).astype(np.uint64), *key_codes]
        order = np.lexsort(
            [column.astype(np.min_scalar_type(column.max())) for column in columns]
        )
        sorted_keys = np.array(key_codes)[:, order]
        is_top_k = np.ones(len(order), bool)
        is_top_k[k:] = (sorted_keys[:, k:] != sorted_keys[:, :-k]).any(axis=0)
        yield batch.take(order[is_top_k])


def prefilter_top_k(
    df: DataFrame, group_by: Sequence[str], value_column: str, k: int
) -> DataFrame:
    """Return ``group_by`` and ``value_column`` for a superset of the ``k`` lowest-valued rows in each group.

    ``value_column`` must hold non-null integers. Each Arrow batch keeps its own ``k`` lowest per group, with no
    shuffle. The result is correct for any row order, but input clustered by group leaves fewer rows.
    """
    df = df.select(*group_by, value_column)
    return df.mapInArrow(partial(_top_k_per_batch, k=k), df.schema)
