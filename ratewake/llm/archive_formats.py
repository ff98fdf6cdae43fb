"""Web archive record formats: ARC versions 1 and 2, and WARC (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import BinaryIO

from ratewake.llm.gzip_members import GZIP_MAGIC, ValidMemberReader

# ARC header patterns, keyed by the version declared in the file's first record. Legacy crawlers
# left spaces in URLs and content types, so the date anchors the match.
_URL_IP_DATE = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17})"
_HEADER_PATTERNS = {
    1: _URL_IP_DATE + rb" (?P<type>.*) (?P<length>\d+)\r?\n",
    2: _URL_IP_DATE
    + rb" (?P<type>.*) (?P<code>\S+) (?P<checksum>\S+) (?P<location>\S+)"
    rb" (?P<offset>\d+|-) (?P<file>\S+) (?P<length>\d+)\r?\n",
}
_MAX_LINE = 1 << 16
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by web archives."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers, including the terminating blank line, and payload.

    Non-HTTP content is returned entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\n\r?\n", block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _is_gzipped(file: BinaryIO) -> bool:
    magic = file.read(len(GZIP_MAGIC))
    file.seek(0)
    return magic == GZIP_MAGIC


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return an uncompressed stream over a seekable plain or (multi-member) gzip file."""
    return (
        gzip.GzipFile(fileobj=file, mode="rb")
        if _is_gzipped(file)
        else io.BufferedReader(file)
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid preallocating for an untrusted length."""
    chunks = []
    while chunk_size := min(length, 1 << 24):
        chunks.append(stream.read(chunk_size))
        length = length - chunk_size if len(chunks[-1]) == chunk_size else 0
    return b"".join(chunks)


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``skipped_bytes`` counts the unparseable bytes preceding it."""

    version: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    truncated: bool
    skipped_bytes: int

    @property
    def describes_file(self) -> bool:
        """Whether this is a version block rather than a capture."""
        return self.url.startswith("filedesc:")

    @cached_property
    def http(self) -> tuple[bytes, bytes]:
        """The block split into HTTP headers and payload."""
        return split_http(self.block)


class ArcFile:
    """Single-pass iterable over the records of a seekable plain or gzipped ARC file.

    Corrupt gzip members are skipped, losing only the records they contain. After iteration,
    ``lost_bytes`` holds the total size of those members.
    """

    def __init__(self, file: BinaryIO):
        self._file, self.lost_bytes = file, 0

    def __iter__(self) -> Iterator[ArcRecord]:
        if not _is_gzipped(self._file):
            yield from iter_arc_records(io.BufferedReader(self._file))
            return
        member_reader = ValidMemberReader(self._file)
        stream = io.BufferedReader(member_reader)
        version = None
        while not member_reader.ended:
            for record in iter_arc_records(stream, version):
                version = record.version
                yield record
        self.lost_bytes = member_reader.lost_bytes


def iter_arc_records(
    stream: BinaryIO, version: int | None = None
) -> Iterator[ArcRecord]:
    """Read records by declared length, so blocks may contain any bytes, including header lines.

    Each version block sets the format of subsequent headers; if it is missing, the version is
    inferred from the first header. After corrupt data, parsing resumes at the next header line.
    A block that is incomplete at EOF is marked as truncated.
    """
    patterns = {
        version: re.compile(pattern) for version, pattern in _HEADER_PATTERNS.items()
    }
    skipped_bytes = 0
    while line := stream.readline(_MAX_LINE):
        is_version_block = line.startswith(b"filedesc:")
        for candidate_version in (
            (2, 1) if is_version_block or version is None else (version,)
        ):
            if header := patterns[candidate_version].fullmatch(line):
                version = candidate_version
                break
        else:
            skipped_bytes += len(line) if line.strip() else 0
            continue
        length = int(header["length"])
        block = _read_up_to(stream, length)
        if is_version_block:
            version = 2 if block.startswith(b"2 ") else 1
        url, ip, content_type = (
            header[name].decode(errors="replace") for name in ("url", "ip", "type")
        )
        date = _to_iso_date(header["date"].decode())
        yield ArcRecord(
            version,
            url,
            ip,
            date,
            content_type,
            block,
            len(block) < length,
            skipped_bytes,
        )
        skipped_bytes = 0


def _to_iso_date(digits: str) -> str:
    """Convert ``YYYYMMDDhhmmss`` to a WARC date, zero-padding short input; the epoch if invalid."""
    digits = digits.ljust(14, "0")
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
    except ValueError:
        return _UNKNOWN_DATE


def encode_warc_member(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a WARC record as a standalone gzip member, omitting null or empty fields."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = (
        f"{name}: {value}".replace("\r", " ") for name, value in fields.items() if value
    )
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), level, wbits=31
    )


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record with lowercase field names. Raise on malformed records."""
    while line := stream.readline(_MAX_LINE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:60]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = int(fields["content-length"])
        if len(block := _read_up_to(stream, length)) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block
