"""Convert ARC files to WARC, deduplicating identical payloads.

Conversion takes two passes. The first indexes records by payload digest so Spark can identify
revisits. The second writes one WARC file per input file, using that file's revisits. Only record
metadata is shuffled, never payloads.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.archives import warc
from tallyhouse.llm.archives.arc import ArcRecord, read_records
from tallyhouse.llm.archives.streams import (
    ArchiveError,
    map_files,
    qualify_path,
    reading,
    writing,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

MIN_REVISIT_BYTES = 1000

_CAPTURE_SCHEMA = """
    path string, number long, record_id string, url string, captured_at string, http_headers string,
    payload_digest binary
"""
_REPORT_SCHEMA = (
    "source string, path string, n_records long, n_revisits long, error string"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(slots=True)
class _Capture:
    """An ARC record and its derived WARC metadata."""

    arc: ArcRecord
    number: int
    record_id: str
    record_type: str
    http_headers: bytes
    payload: bytes

    @property
    def url(self) -> str:
        return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), self.arc.url)

    @property
    def captured_at(self) -> str:
        return f"{self.arc.captured_at.isoformat()}Z"

    @property
    def payload_digest(self) -> bytes:
        return hashlib.sha1(self.payload).digest()


def convert_to_warc(
    archives: DataFrame,
    folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each plain or gzipped ARC file in the ``path`` column to a WARC file in ``folder``.

    A ``filedesc`` record maps to ``warcinfo``, an HTTP response to ``response``, and anything else to
    ``resource``. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    one is kept, and the rest become ``revisit`` records that refer to it. The one kept is the earliest
    capture or, if ``precedence`` is given, the one with its highest value. ``precedence`` is an expression
    over ``url``, ``captured_at`` and ``http_headers``. Ties are broken by record id. Ids and file names
    depend only on the input, so reruns and task retries are idempotent.

    Returns one row per ``source`` with the output ``path``, ``n_records``, ``n_revisits`` and ``error``.
    A corrupt file is converted up to the first bad record, which is reported in ``error``. An empty input
    file produces an empty output file. Null paths, duplicate paths and other columns are ignored.
    """
    scratch = Scratch(archives.sparkSession, "archives")
    sources = scratch.store(archives.select("path").dropna().distinct())
    captures = scratch.store(
        map_files(
            sources,
            partial(_read_large_responses, least=min_revisit_bytes),
            _CAPTURE_SCHEMA,
        )
    )
    earliest_first = -F.regexp_replace("captured_at", r"\D", "").cast("long")
    rank = earliest_first if precedence is None else precedence
    top_capture = F.max(
        F.struct(rank.alias("rank"), "record_id", "url", "captured_at")
    ).alias("original")
    originals = (
        captures.groupBy("payload_digest")
        .agg(top_capture, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        lookup_join(captures, originals, "payload_digest", how="inner")
        .filter("record_id != original.record_id")
        .select(
            "path",
            F.struct(
                "number", "original.record_id", "original.url", "original.captured_at"
            ).alias("visit"),
        )
        .groupBy("path")
        .agg(F.collect_list("visit").alias("revisits"))
    )
    convert = partial(
        _convert_file,
        folder=qualify_path(archives.sparkSession, folder),
        level=compression_level,
    )
    return scratch.finish(
        map_files(sources.join(revisits, "path", "left"), convert, _REPORT_SCHEMA)
    )


def _read_captures(path: str) -> Iterator[_Capture]:
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, path)
    with reading(path) as stream:
        for index, record in enumerate(read_records(stream)):
            record_id = (
                f"<{uuid.uuid5(namespace, f'{index} {record.header_line}').urn}>"
            )
            if record.url.lower().startswith(
                ("http:", "https:")
            ) and record.content.startswith(b"HTTP/"):
                yield _Capture(
                    record,
                    index,
                    record_id,
                    "response",
                    *warc.split_http(record.content),
                )
            else:
                record_type = "warcinfo" if record.describes_file else "resource"
                yield _Capture(
                    record, index, record_id, record_type, b"", record.content
                )


def _read_large_responses(path: str, least: int) -> Iterator[dict]:
    try:
        for capture in _read_captures(path):
            if capture.record_type == "response" and len(capture.payload) >= least:
                field_names = (
                    "number",
                    "record_id",
                    "url",
                    "captured_at",
                    "payload_digest",
                )
                values = {name: getattr(capture, name) for name in field_names}
                yield dict(
                    values,
                    path=path,
                    http_headers=capture.http_headers.decode("latin-1"),
                )
    except ArchiveError:
        # The second pass stops at the same record and reports the error.
        return


def _convert_file(
    path: str, revisits: list[dict] | None, folder: str, level: int
) -> Iterator[dict]:
    originals = {revisit["number"]: revisit for revisit in revisits or []}
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".arc")
    file_name = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    report = dict(
        source=path,
        path=f"{folder}/{file_name}",
        n_records=0,
        n_revisits=len(originals),
        error=None,
    )
    warcinfo_id = None
    with writing(report["path"]) as file:
        try:
            for capture in _read_captures(path):
                if capture.record_type == "warcinfo":
                    warcinfo_id, (headers, block) = (
                        capture.record_id,
                        _build_warcinfo_record(capture, file_name),
                    )
                else:
                    headers, block = _build_capture_record(
                        capture, warcinfo_id, originals.get(capture.number)
                    )
                file.write(warc.serialize_record(headers, block, level))
                report["n_records"] += 1
        except ArchiveError as error:
            report["error"] = f"Record {report['n_records']}: {error}"
    yield report


def _base_headers(capture: _Capture) -> dict[str, str]:
    return {
        "WARC-Type": capture.record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.captured_at,
    }


def _build_warcinfo_record(capture: _Capture, file_name: str) -> tuple[dict, bytes]:
    fields = (
        "format: WARC File Format 1.1\r\n"
        f"description: Converted from ARC version {capture.arc.version}\r\n"
        f"source: {capture.url}\r\n"
    )
    return (
        _base_headers(capture)
        | {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"},
        fields.encode(),
    )


def _build_capture_record(
    capture: _Capture, warcinfo_id: str, original: dict | None
) -> tuple[dict, bytes]:
    record = capture.arc
    declared_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers = _base_headers(capture) | {
        "WARC-Target-URI": capture.url,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-IP-Address": (
            None if record.ip_address in ("-", "0", "0.0.0.0") else record.ip_address
        ),
        "WARC-Payload-Digest": warc.format_sha1_digest(capture.payload_digest),
        "Content-Type": (
            warc.HTTP_RESPONSE if capture.record_type == "response" else declared_type
        ),
    }
    if original is None:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": warc.IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Truncated": "length",
    }
    return headers | revisit_headers, capture.http_headers
