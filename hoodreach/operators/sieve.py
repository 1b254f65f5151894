"""Bloom filtering to keep rows with no matching join key out of a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast bitmap, in 64-bit words. A million keys set 3% of its bits.
WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may occur in ``keys_df`` and rows whose keys definitely do not.

    Each key in ``keys_df`` hashes to one bit, so more keys raise the false positive rate while memory stays bounded.
    The keys must have the same types in both tables, and ``keys_df`` should be cheap to read.
    """
    key_hash = F.xxhash64(*keys)
    bit_position = {
        "_word": F.pmod(F.shiftright(key_hash, 6), WORDS),
        "_bit": F.pmod(key_hash, 64).cast("int"),
    }
    bitmap = (
        keys_df.withColumns(bit_position)
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _bits"))
    )
    joined = df.withColumns(bit_position).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.expr("getbit(zeroifnull(_bits), _bit) = 1")
    return joined.filter(is_set).select(*df.columns), joined.filter(~is_set).select(
        *df.columns
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in ``keys_df``, plus any false positives."""
    return split_by_bloom_filter(df, keys_df, keys)[0]
