"""Write and read records in the WARC 1.1 format (ISO 28500:2017)."""

import gzip
import hashlib
import re
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.llm.archives.streams import (
    ArchiveError,
    map_files,
    read_exactly,
    reading,
)

HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = """
    path string, record_id string, record_type string, url string, captured_at string, refers_to string,
    headers map<string, string>, http_headers string, payload binary, payload_bytes long, payload_digest string,
    is_intact boolean
"""


def format_sha1_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return f"sha1:{b32encode(sha1).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the status line and trailing blank line) and payload."""
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member to allow random access. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block), level, mtime=0
    )


def read_warc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC files in the ``path`` column into one row per record, ignoring null and duplicate paths.

    ``payload_bytes`` is the size of the stored payload, which is zero for a revisit. ``payload_digest``
    is the declared SHA-1 in hex. ``is_intact`` indicates whether the block and payload match their
    declared SHA-1 digests. If ``payloads`` is false, ``payload`` is null and its bytes never leave the
    task. A malformed file fails the job.
    """
    return map_files(
        archives.select("path").dropna().distinct(),
        partial(_read_rows, payloads=payloads),
        _RECORD_SCHEMA,
    )


def _read_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    with reading(path) as stream:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ArchiveError(f"{line[:200]!r} does not begin a record of {path}")
            headers, name = {}, None
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t" and name:
                    headers[name] += f" {line.strip()}"
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip()
            if not headers.get("content-length", "").isdecimal():
                raise ArchiveError(f"a record of {path} declares no length")
            yield headers, read_exactly(stream, int(headers["content-length"]))


def _read_rows(path: str, payloads: bool) -> Iterator[dict]:
    for headers, block in _read_records(path):
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        block_digest, payload_digest = (
            _parse_sha1(headers.get(f"warc-{part}-digest", ""))
            for part in ("block", "payload")
        )
        is_intact = block_digest in (None, hashlib.sha1(block).digest()) and (
            headers.get("warc-type") == "revisit"
            or payload_digest in (None, hashlib.sha1(payload).digest())
        )
        yield dict(
            path=path,
            record_id=headers.get("warc-record-id"),
            record_type=headers.get("warc-type"),
            url=headers.get("warc-target-uri"),
            captured_at=headers.get("warc-date"),
            refers_to=headers.get("warc-refers-to"),
            headers=headers,
            http_headers=http_headers.decode("latin-1"),
            payload=payload if payloads else None,
            payload_bytes=len(payload),
            payload_digest=payload_digest and payload_digest.hex(),
            is_intact=is_intact,
        )


def _parse_sha1(header_value: str) -> bytes | None:
    algorithm, _, value = header_value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return bytes.fromhex(value) if len(value) == 40 else b32decode(value, casefold=True)
