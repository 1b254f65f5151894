"""Writing and parsing WARC 1.1 files (ISO 28500) inside tasks.

Each record is a gzip member of its own, so it can be fetched by offset and length alone.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 32 * 2**10
_BATCH_BYTES = 8 * 2**20


class DamagedArchiveError(ValueError):
    """An archive is cut off, or one of its records contradicts its own headers."""


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    record = (
        _encode_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(seconds: int) -> str:
    return datetime.fromtimestamp(seconds, UTC).isoformat().replace("+00:00", "Z")


def _serialize_capture(capture: dict, place: str) -> bytes:
    """A response if the capture comes with its payload, else a revisit of its ``original``."""
    digest = capture["digest"]
    original = capture["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        # The id of a response that can be revisited follows from its digest, so no revisit has to look it up.
        "WARC-Record-ID": _make_record_id(digest if capture["is_original"] else place),
        "WARC-Date": _format_warc_date(capture["seconds"]),
        "WARC-Target-URI": quote(capture["url"], safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        }
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["payload_bytes"],
    }
    return _compress_record(
        fields, _encode_headers("HTTP/1.1 200 OK", http) + (capture["payload"] or b"")
    )


def write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's captures and name each finished ``archive``.

    A file is written under a hidden name and renamed when whole. Its final name and content follow
    from the partition alone, so a repeated task only replaces it with the same bytes.
    """
    file_system, path = _resolve_filesystem(folder)
    parts = (
        batch.slice(at, 256)
        for batch in batches
        for at in range(0, batch.num_rows, 256)
    )
    captures = (capture for part in parts for capture in part.to_pylist())
    for serial, first in enumerate(captures):
        name = f"part-{TaskContext.get().partitionId():06}-{serial:04}{SUFFIX}"
        unfinished = f"{path}/_unfinished-{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            unfinished, compression=None, buffer_size=2**20
        ) as archive:
            about = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _make_record_id(f"{folder}/{name}"),
                "WARC-Date": _format_warc_date(first["seconds"]),
                "WARC-Filename": name,
                "Content-Type": "application/warc-fields",
            }
            size = archive.write(
                _compress_record(
                    about, b"software: hoodreach\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            for capture in chain([first], captures):
                size += archive.write(
                    _serialize_capture(capture, f"{folder}/{name}#{size}")
                )
                if size >= archive_bytes:
                    break
        file_system.move(unfinished, f"{path}/{name}")
        yield pa.record_batch({"archive": [name]})


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """The offset, stored length and content of each gzip member."""
    offset, pending = 0, b""
    while pending or (pending := stream.read(_READ_BYTES)):
        inflater = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not inflater.eof:
            if not (pending or (pending := stream.read(_READ_BYTES))):
                raise ValueError(f"the record at byte {offset} is cut off")
            parts.append(inflater.decompress(pending))
            length += len(pending) - len(inflater.unused_data)
            pending = inflater.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def parse_record(record: bytes) -> dict | None:
    """The fields of a response or revisit, with a response's payload checked against its digest; else None."""
    head, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *lines = head.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(rest) != int(
        fields["content-length"]
    ) + len(_HEADER_TERMINATOR):
        raise ValueError("a gzip member is not one whole record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == "response":
        payload = rest[: -len(_HEADER_TERMINATOR)].partition(_HEADER_TERMINATOR)[2]
        stated = digest
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and stated != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _read_captures(archive: str) -> Iterator[tuple[dict, int]]:
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        try:
            for offset, length, record in _iter_gzip_members(stream):
                if capture := parse_record(record):
                    yield capture | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                    }, len(record)
        except (KeyError, ValueError, zlib.error) as problem:
            raise DamagedArchiveError(f"{archive}: {problem!r}") from problem


def read_archives(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream the captures of each ``path``, holding only a few megabytes of them at a time."""
    held, held_bytes = [], 0
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        for capture, size in _read_captures(archive):
            held.append(capture)
            held_bytes += size
            if held_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def fetch_record(archive: str, offset: int, length: int) -> dict | None:
    """One record, from its place in the capture index, without reading the rest of its archive."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as stream:
        return parse_record(
            zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)
        )
