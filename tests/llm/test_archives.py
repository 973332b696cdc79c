"""Tests for ARC and WARC handling. All archives are synthetic, and some are intentionally corrupted."""

import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.archives.arc import read_records
from tallyhouse.llm.archives.conversion import convert_to_warc
from tallyhouse.llm.archives.streams import ArchiveError, list_archives, map_files
from tallyhouse.llm.archives.warc import read_warc
from tests.llm.support import collect_by_id, with_extra_columns
from tests.support import make_df, collect_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Binary data plus header-like lines that would be misparsed by a reader that ignores the content length.
ADVERSARIAL_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://inner.example/ 1.2.3.4 19990101000000 text/html 3\nabc\n"


def make_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 sample.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def description(version: int) -> bytes:
    return make_record(
        version,
        "filedesc://sample.arc",
        b"%d 0 Sample\nURL IP-address\n" % version,
        kind="text/plain",
    )


def write(path: Path, *records: bytes) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        b"".join(map(gzip.compress, records) if path.suffix == ".gz" else records)
    )
    return str(path)


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_for_each_arc_version(version):
    edge_case_record = make_record(
        version, "http://a.example/a b 1", b"", "19970203", "text/html; charset=x"
    )
    archive = (
        description(version)
        + make_record(version, "http://a.example/", ADVERSARIAL_PAYLOAD)
        + edge_case_record
        + description(3 - version)
    )
    archive += make_record(3 - version, "dns:a", b"x", "20010203040506789")
    _, plain, with_spaces, _, last = read_records(io.BytesIO(archive))
    assert (plain.ip_address, plain.content_type, plain.content) == (
        "192.0.2.7",
        "text/html",
        ADVERSARIAL_PAYLOAD,
    )
    assert (with_spaces.url, with_spaces.content_type, with_spaces.content) == (
        "http://a.example/a b 1",
        "text/html; charset=x",
        b"",
    )
    timestamps = [str(record.captured_at) for record in (plain, with_spaces, last)]
    assert timestamps == [
        "1996-11-04 14:21:03",
        "1997-02-03 00:00:00",
        "2001-02-03 04:05:06",
    ]
    assert (plain.version, last.version) == (version, 3 - version)


@pytest.mark.parametrize(
    "archive",
    [
        make_record(1, "http://a.example/", b"no description"),
        description(3),
        description(2) + make_record(1, "http://a.example/", b"too few fields"),
        description(1) + make_record(1, "http://a.example/", b"cut off")[:-4],
        description(1) + make_record(1, "http://a.example/", b"", "19961399000000"),
    ],
)
def test_malformed_archives_raise_archive_error(archive):
    with pytest.raises(ArchiveError):
        list(read_records(io.BytesIO(archive)))


def test_conversion_round_trip(spark, tmp_path, as_if_large):
    large = ADVERSARIAL_PAYLOAD.ljust(1000, b".")
    small = ADVERSARIAL_PAYLOAD.ljust(999, b".")
    v1_captures = [
        ("http://late.example/", large, "20000101000000"),
        ("http://small.example/1", small, "19990101000000"),
    ]
    v2_captures = [
        ("http://early.example/a b", large, "19980101"),
        ("http://small.example/2", small, "19990101000000"),
    ]
    for version, name, captures in [
        (1, "one.arc", v1_captures),
        (2, "two.arc.gz", v2_captures),
    ]:
        responses = (
            make_record(version, url, HTTP_HEADERS + payload, date)
            for url, payload, date in captures
        )
        ftp_record = make_record(
            version, f"ftp://files.example/{version}", bytes(3_000_000), kind="no-type"
        )
        write(
            tmp_path / "old files" / name, description(version), *responses, ftp_record
        )
    sources = list_archives(spark, str(tmp_path / "old files"), "*.arc*")
    output_dir = tmp_path / "new 100%"

    report = convert_to_warc(sources, str(output_dir))
    assert collect_rows(report, "n_records", "n_revisits", "error") == [
        (4, 0, None),
        (4, 1, None),
    ]
    records = read_warc(list_archives(spark, str(output_dir), "*.warc.gz"))
    assert records.filter("is_intact").select("record_id").distinct().count() == 8
    rows = collect_by_id(records.filter("record_type != 'warcinfo'"), "url")
    original = rows["http://early.example/a%20b"]
    revisit = rows["http://late.example/"]
    assert (original["record_type"], original["payload"]) == ("response", large)
    assert original["captured_at"] == "1998-01-01T00:00:00Z"
    assert (revisit["record_type"], revisit["refers_to"], revisit["payload"]) == (
        "revisit",
        original["record_id"],
        b"",
    )
    assert (revisit["payload_digest"], revisit["http_headers"]) == (
        hashlib.sha1(large).hexdigest(),
        HTTP_HEADERS.decode(),
    )
    assert [rows[f"http://small.example/{i}"]["payload"] for i in (1, 2)] == [
        small,
        small,
    ]
    download = rows["ftp://files.example/2"]
    assert (download["record_type"], download["payload_bytes"]) == (
        "resource",
        3_000_000,
    )

    first_run_output = {path: path.read_bytes() for path in output_dir.iterdir()}
    gzip_member = zlib.decompressobj(31).decompress(
        next(iter(first_run_output.values()))
    )
    assert (
        gzip_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and gzip_member.count(b"WARC-Type") == 1
    )
    convert_to_warc(sources, str(output_dir))
    assert {
        path: path.read_bytes() for path in output_dir.iterdir()
    } == first_run_output

    url_precedence_df = read_warc(
        convert_to_warc(sources, str(tmp_path / "by url"), precedence=F.col("url"))
    )
    assert collect_rows(url_precedence_df.filter("record_type = 'revisit'"), "url") == [
        ("http://early.example/a%20b",)
    ]


def test_conversion_handles_truncated_empty_and_duplicate_input(
    spark, tmp_path, target
):
    duplicates = [make_record(1, "http://a.example/", HTTP_HEADERS + bytes(1000))] * 2
    truncated_path = Path(
        write(
            tmp_path / "damaged.arc.gz",
            description(1),
            *duplicates,
            make_record(1, "http://b.example/", ADVERSARIAL_PAYLOAD),
        )
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-30])
    paths = [
        str(truncated_path),
        str(truncated_path),
        None,
        write(tmp_path / "empty.arc"),
    ]
    report = convert_to_warc(
        with_extra_columns(
            make_df(spark, "path string", zip(paths)), "revisits number"
        ),
        target,
    )
    empty_result, truncated_result = collect_rows(
        report, "n_records", "n_revisits", "error"
    )
    assert empty_result == (0, 0, None)
    assert truncated_result[:2] == (3, 1) and truncated_result[2].startswith(
        "Record 3: "
    )
    assert collect_rows(read_warc(report), "record_type") == [
        ("response",),
        ("revisit",),
        ("warcinfo",),
    ]


def test_small_file_listing_uses_all_shuffle_partitions(spark, tmp_path):
    paths = [write(tmp_path / f"{i}.arc") for i in range(40)]
    listing = make_df(spark, "path string", zip(paths)).repartition(2).distinct()
    result_df = map_files(listing, lambda path: [dict(path=path)], "path string")
    assert len(set(collect_rows(result_df.select(F.spark_partition_id())))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_no_archives(spark, target):
    assert (
        read_warc(convert_to_warc(make_df(spark, "path string", []), target)).count()
        == 0
    )
