import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import chain, groupby
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from hoodreach.llm import queries
from hoodreach.llm.capture_index import build_capture_index, merge_runs, url_key
from hoodreach.llm.warc import read_warc, resolve_revisits, write_warc
from hoodreach.llm.warc_records import fetch_record
from tests.llm.corpora import CONFLICTING_COLUMNS, assert_rows, random_text

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

# Synthetic pages.
PAGES = [
    (5, "http://example.com/a", "<p>é😀</p>"),
    (2, "http://example.com/b", "<p>é😀</p>"),
    (2, "http://example.com/b", "<p>é😀</p>"),
    (None, "http://example.com/c", "<p>é😀</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://example.com/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (None, "http://example.org/ü", random_text("long", 40_000)),
    *(
        (100 + i, f"http://example.net/{i}", "hot" if i % 3 else f"page {i}")
        for i in range(60)
    ),
]


def pages(spark, rows, extra_schema=""):
    df = spark.createDataFrame(
        rows, f"page_id bigint, url string, html string{extra_schema}"
    )
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, "payload", "original")
        ],
    )


def expected_warc_records(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        yield page_id, len(payload), digest, *(
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_deduplicates_identical_payloads(spark, tmp_path, min_revisit_bytes):
    output_dir = str(tmp_path / "a folder")
    write_warc(pages(spark, PAGES), output_dir, min_revisit_bytes, archive_bytes=4000)
    records = read_warc(spark, output_dir)
    assert_rows(
        resolve_revisits(records).select(COLUMNS),
        expected_warc_records(PAGES, min_revisit_bytes),
    )
    n_archives, n_ids = records.agg(
        F.count_distinct("archive"), F.count_distinct("record_id")
    ).first()
    assert n_archives > 5 and n_ids == len(PAGES)


def test_fetches_records_by_offset_and_length(spark, tmp_path):
    write_warc(pages(spark, PAGES), str(tmp_path / "out"))
    responses = (
        read_warc(spark, str(tmp_path / "out"), with_payloads=True)
        .filter("record_type = 'response'")
        .collect()
    )
    assert {bytes(row.payload) for row in responses} == {
        (html or "").encode() for _, _, html in PAGES
    }
    assert all(
        fetch_record(row.archive, row.offset, row.length)["payload"] == row.payload
        for row in responses
    )


def test_archive_is_plain_gzip_with_standard_warc_framing(spark, tmp_path):
    write_warc(
        pages(spark, PAGES[:1]),
        str(tmp_path / "out"),
        crawl_time=datetime(2024, 3, 4, 5, 6, tzinfo=UTC),
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    _, warcinfo, record = gzip.decompress(archive.read_bytes()).split(b"WARC/1.1\r\n")
    header, block = record.split(b"\r\n\r\n", 1)
    assert warcinfo.startswith(b"WARC-Type: warcinfo\r\n")
    assert {
        b"WARC-Date: 2024-03-04T05:06:00Z",
        b"Content-Length: %d" % (len(block) - 4),
    } <= set(header.split(b"\r\n"))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\n<p>é😀</p>\r\n\r\n".encode()
    )


def test_rejects_existing_output_corrupt_archives_and_missing_success_marker(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    write_warc(pages(spark, PAGES[:1]), str(output_dir))
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, PAGES[:1]), str(output_dir))
    (archive,) = output_dir.glob("*.warc.gz")
    original_bytes = archive.read_bytes()
    # Corrupt the archive in two ways: truncate it, and modify its payload.
    record = b"WARC/" + gzip.decompress(original_bytes).split(b"WARC/")[2]
    for corrupt_bytes in (
        original_bytes[:-9],
        gzip.compress(record.replace(b"<p", b"<b")),
    ):
        archive.write_bytes(corrupt_bytes)
        with pytest.raises(PythonException, match="DamagedArchiveError"):
            read_warc(spark, str(output_dir)).collect()
    (output_dir / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(output_dir))


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 8, 33])
def test_loser_tree_merge_matches_full_sort(n_runs):
    rng = Random(n_runs)
    runs = [
        sorted((rng.randrange(30),) for _ in range(rng.randrange(12)))
        for _ in range(n_runs)
    ]
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_url_keys(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/Path?b=2&a=1#top": "com,example)/path?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "example.net?x": "net,example)/?x",
        "about:blank": "about:blank)/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows(urls_df.select("url", url_key(F.col("url"))), expected_keys.items())


def test_capture_index_is_globally_sorted_when_url_spans_multiple_ranges(
    spark, tmp_path
):
    rng = Random(0)
    urls = [
        "http://example.com/hot",
        "https://www.example.com/hot#x",
        *(f"http://{c}.example.org/é" for c in "abcd"),
    ]
    timestamps = [None, *(datetime(2024, 1, day, tzinfo=UTC) for day in range(1, 20))]
    rows = [
        (i or None, rng.choice(urls), str(i % 50), rng.choice(timestamps))
        for i in range(300)
    ]
    write_warc(
        pages(spark, rows, ", seen timestamp"),
        str(tmp_path / "out"),
        time_column="seen",
        archive_bytes=20_000,
    )
    index = (
        build_capture_index(read_warc(spark, str(tmp_path / "out")), range_captures=25)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in index] == list(range(300))
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.captured_at, row.page_id or 0)
    )
    histories = [
        list(history) for _, history in groupby(index, lambda row: row.url_key)
    ]
    assert len(histories) == 5
    for history in histories:
        assert all(
            (row.capture_no, row.n_captures) == (i, len(history))
            for i, row in enumerate(history, 1)
        )


def test_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert build_capture_index(
        resolve_revisits(read_warc(spark, str(tmp_path / "out")))
    ).isEmpty()


def test_job_matches_brute_force(spark, small_tables):
    rows = (
        spark.read.parquet(f"{small_tables}/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_rows(
        queries.warc_round_trip(spark, small_tables).select(COLUMNS),
        expected_warc_records(rows),
    )
