import os
import struct
import zlib
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from hoodreach.llm import queries
from hoodreach.llm.token_store import OrcLayout, read_token_store, write_token_store
from hoodreach.llm.tokenizing import DEFAULT_VOCABULARY, CachingEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents, random_text


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [(DEFAULT_VOCABULARY, True), ("byte_bpe_50k.json", False)],
)
def test_encoder_matches_tokenizer_despite_cache_eviction(vocabulary, by_word):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder = CachingEncoder(tokenizer.to_str(), remembered_words=300)
    rng = Random(0)
    parts = [*"aAbZsÉßÿ×.,!?;:'1-é日😀Σİ \n\t\x0b\x1c\x85\u00a0\u0301\u2028\x00"]
    parts += ["'re", "'LL", "  ", "<|endoftext|>", "the"]
    assert encoder.by_word == by_word
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(100)]
        ids, offsets = encoder.encode(pa.array(texts), 1)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_round_trip_preserves_token_ids_and_order(
    spark, configured, tmp_path, token_ids
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *EDGE_CASE_ROWS,
        *((i, random_text(i, i)) for i in range(40)),
        *[(20, "hot row")] * 40,
    ]
    write_token_store(documents(spark, rows), str(tmp_path))
    stored_df = read_token_store(spark, str(tmp_path))
    assert_rows(
        stored_df.select("doc_id", "ids"),
        [(doc_id, token_ids(text)) for doc_id, text in rows],
    )
    sorted_rows = stored_df.orderBy("start").collect()
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.ids) for row in sorted_rows),
    ][:-1]
    assert [row.doc_id for row in sorted_rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )

    files = sorted((tmp_path / "tokens").glob("*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row.ids for row in sorted_rows]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, rows), str(tmp_path))


def rows_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_lookups_skip_most_rows(
    spark, configured, tmp_path
):
    rows = [(2 * i, random_text(i, 8)) for i in range(20_000)]
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        layout=OrcLayout(2**18, false_positive_rate=1e-4),
    )
    files = [orc.ORCFile(file) for file in (tmp_path / "tokens").glob("*.orc")]
    assert all(
        file.nstripes > 1
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
        for file in files
    )

    configured({"spark.sql.files.maxPartitionBytes": str(2**16)})
    tokens_df = spark.read.orc(str(tmp_path / "tokens"))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(files)
    assert 0 < rows_scanned(tokens_df.filter("doc_id = 2500")) <= 1000
    # An odd id lies within its row group's min/max range, so only the Bloom filter can rule it out.
    assert rows_scanned(tokens_df.filter("doc_id = 2501")) == 0


def test_empty_input(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_job_matches_brute_force(spark, small_tables, stored_rows, token_ids):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows):
        ids = token_ids(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(queries.orc_token_ids(spark, small_tables), expected)
