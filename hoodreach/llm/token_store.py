"""Write a corpus as token ids to ORC files, and read it back.

A store is a directory with two ORC tables. ``tokens`` has one row per document, in ascending ``doc_id``
order within and across its files. Its stripes hold the ids run-length encoded and can be read in
parallel; their row indexes and Bloom filters on ``doc_id`` let a lookup skip all but a few
rows. ``shards`` holds each file's starting token offset in the corpus, and is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hoodreach.llm.corpus import select_id_and_text, join_fixed_width_table
from hoodreach.llm.tokenizing import (
    ENCODE_BYTES,
    END_ID,
    EncodeFn,
    compute_checksums,
    create_shared_encoder,
)
from hoodreach.llm.words import rebatch_by_size, to_list_array
from hoodreach.sources.scratch import dropping_shuffle_files

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings.

    A stripe is the smallest unit a task reads. Each index entry and its Bloom filter cover ``index_rows`` documents.
    """

    stripe_bytes: int = 16 * 2**20
    index_rows: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # This file version supports the improved integer run-length encoding (RLEv2).
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Rows are whole documents, so the writer must check the stripe size far more often than by default.
            "orc.rows.between.memory.checks": 16,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in rebatch_by_size(batches, "text", size=ENCODE_BYTES):
        ids, offsets = encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "start_in_shard": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(offsets, ids),
            }
        )
        token_offset += len(ids)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each row's text, append ``end_id`` and write it to ``path``, which must not already contain a store.

    A null or empty text is stored as ``end_id`` alone. Null ids sort first, texts with the same id are
    ordered by their hash, and duplicate rows are preserved. An empty table produces an empty store.
    One file is written per shuffle partition.
    """
    spark = documents.sparkSession
    encode = partial(
        _encode_shard, encode=create_shared_encoder(spark, tokenizer_path, end_id)
    )
    # The input partition id lets range partitioning split a long run of duplicates, and is stable across task retries.
    tiebreakers = {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    ordered = (
        select_id_and_text(documents)
        .withColumns(tiebreakers)
        .orderBy("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    encoded = ordered.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    with dropping_shuffle_files(spark):
        encoded.write.options(**layout.options()).orc(f"{path}/tokens")
    shard_sizes = (
        _read_stored_tokens(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{path}/tokens")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the stripe statistics, row indexes and Bloom filters.
    """
    shards = spark.read.schema("shard int, shard_start bigint").orc(f"{path}/shards")
    with_offsets = join_fixed_width_table(
        _read_stored_tokens(spark, path), shards, "shard"
    )
    return with_offsets.select(
        "doc_id",
        F.expr("shard_start + start_in_shard").alias("start"),
        "n_tokens",
        "ids",
    )


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        crc = compute_checksums(
            batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", crc)


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, so two stores can be compared without shuffling their tokens."""
    schema = StructType(
        [*tokens.drop("ids").schema, StructField("ids_crc32", LongType())]
    )
    return tokens.mapInArrow(_checksum_ids, schema)
