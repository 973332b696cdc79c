"""Read the ARC format (Burner and Kahle, 1996).

Each record is a header line followed by content of the declared length. The first record (``filedesc``)
specifies the format version, which determines the fields in subsequent header lines.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

from tallyhouse.llm.archives.streams import ArchiveError, read_exactly

# Header field patterns. Old crawlers left spaces in URLs and media types, so splitting on whitespace is unsafe.
_START = r"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
_VERSION_2_FIELDS = r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>.+) (?P<offset>\d+) (?P<filename>\S+)"
_END = r" (?P<length>\d{1,18})"
_HEADERS = {
    1: re.compile(_START + _END, re.ASCII),
    2: re.compile(_START + _VERSION_2_FIELDS + _END, re.ASCII),
}
_FILEDESC_PREFIX = "filedesc:"
_MAX_LINE_BYTES = 1 << 20


@dataclass(frozen=True, slots=True)
class ArcRecord:
    header_line: str
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    version: int
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_PREFIX)


def read_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all records, including ``filedesc`` records, from one or more concatenated ARC files."""
    version = None
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line := _decode_line(line.rstrip(b"\r\n")):
                is_filedesc = line.startswith(_FILEDESC_PREFIX)
                if version is None and not is_filedesc:
                    raise ArchiveError("the file does not begin with its description")
                # The version 1 pattern matches a filedesc header of either version and captures its length.
                fields = _fields(line, 1 if is_filedesc else version)
                content = read_exactly(stream, int(fields["length"]))
                if is_filedesc:
                    version = _parse_version(content)
                    fields = _fields(line, version)
                url, ip_address, content_type = fields.group(
                    "url", "ip_address", "content_type"
                )
                yield ArcRecord(
                    line,
                    url,
                    ip_address,
                    _time(fields["date"]),
                    content_type,
                    version,
                    content,
                )
    except (EOFError, BadGzipFile, zlib.error) as error:
        raise ArchiveError(f"the compressed data is damaged: {error}") from error


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _fields(line: str, version: int) -> re.Match:
    if not (fields := _HEADERS[version].fullmatch(line)):
        raise ArchiveError(f"{line[:200]!r} is not a header line of version {version}")
    return fields


def _parse_version(filedesc: bytes) -> int:
    if not (version_match := re.match(rb"\s*([12])\s", filedesc)):
        raise ArchiveError(f"{filedesc[:20]!r} does not name version 1 or 2")
    return int(version_match[1])


def _time(digits: str) -> datetime:
    """Parse an ARC timestamp. Some crawlers omit the seconds or the time of day; others append milliseconds."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError as error:
        raise ArchiveError(f"{digits} is not a time") from error
