"""Tests for reading corrupted archives. The archives and their corruption are synthetic."""

import gzip
import io
import random

import pytest

from ratewake.llm import gzip_members
from ratewake.llm.archive_formats import ArcFile
from ratewake.llm.web_archives import convert_arc_to_warc, read_warc
from ratewake.sources.tables import load_table

HTTP_HEADER = b"HTTP/1.0 200 OK\r\n\r\n"
PAYLOADS = [random.Random(seed).randbytes(150).hex().encode() for seed in range(4)]


def record(url: str, block: bytes) -> bytes:
    header_line = (
        f"{url} 0.0.0.0 20010203040506 text/html 200 - - 0 a.arc {len(block)}\n"
    )
    return header_line.encode() + block + b"\n"


RECORDS = [record("filedesc://a.arc", b"2 0 test\n")] + [
    record(f"http://a.example/{index}", HTTP_HEADER + payload)
    for index, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(raw_record, mtime=0) for raw_record in RECORDS]


def flip_byte(member: bytes, offset: int) -> bytes:
    return member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]


def read(*members: bytes) -> tuple[list, int]:
    archive = ArcFile(io.BytesIO(b"".join(members)))
    return [rec for rec in archive if not rec.describes_file], archive.lost_bytes


@pytest.mark.parametrize("held_bytes", [0, 1 << 20])
def test_corrupt_gzip_member_loses_only_its_own_record(monkeypatch, held_bytes):
    monkeypatch.setattr(gzip_members, "_HELD_BYTES", held_bytes)
    monkeypatch.setattr(gzip_members, "_STEP_BYTES", 7)
    for offset in (0, 1, 2, 3, *range(10, len(GZIP_MEMBERS[2]))):
        records, lost_bytes = read(
            *GZIP_MEMBERS[:2], flip_byte(GZIP_MEMBERS[2], offset), *GZIP_MEMBERS[3:]
        )
        assert [rec.http[1] for rec in records] == [PAYLOADS[0], *PAYLOADS[2:]]
        assert lost_bytes == len(GZIP_MEMBERS[2]) and not any(
            rec.truncated for rec in records
        )


@pytest.mark.parametrize("one_member", [False, True])
def test_truncated_file_yields_records_up_to_truncation_point(one_member):
    archive_bytes = (
        gzip.compress(b"".join(RECORDS)) if one_member else b"".join(GZIP_MEMBERS)
    )
    for size in range(len(archive_bytes) + 1):
        records, _ = read(archive_bytes[:size])
        for rec, payload in zip(records, PAYLOADS):
            assert (HTTP_HEADER + payload).startswith(rec.block)
            assert rec.truncated == (rec.block != HTTP_HEADER + payload)
    assert [rec.truncated for rec in read(archive_bytes[:-50])[0]] == [
        False,
        False,
        False,
        True,
    ]


def test_records_are_not_merged_across_corrupt_member():
    parts = [gzip.compress(part) for part in (RECORDS[1][:150], RECORDS[1][150:])]
    records, _ = read(
        GZIP_MEMBERS[0], parts[0], flip_byte(parts[1], 30), *GZIP_MEMBERS[2:]
    )
    assert records[0].truncated and [rec.http[1] for rec in records[1:]] == PAYLOADS[1:]


def test_infers_version_from_header_lines_when_version_block_is_corrupt():
    records, _ = read(flip_byte(GZIP_MEMBERS[0], 30), *GZIP_MEMBERS[1:])
    assert [(rec.version, rec.content_type) for rec in records] == [
        (2, "text/html")
    ] * 4


def test_converter_reports_corruption_and_continues(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    members = [
        *GZIP_MEMBERS[:2],
        flip_byte(GZIP_MEMBERS[2], 99),
        GZIP_MEMBERS[3],
        GZIP_MEMBERS[4][:-50],
    ]
    (tmp_path / "arc" / "a.arc.gz").write_bytes(b"".join(members))
    output_dir = convert_arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path))
    [report] = load_table(spark, output_dir, "report").collect()
    assert (report.records, report.truncated, report.skipped_bytes) == (
        4,
        1,
        len(GZIP_MEMBERS[2]),
    )
    first, second, truncated = (
        read_warc(spark, output_dir).filter("record_type = 'response'").collect()
    )
    assert [first.payload, second.payload] == PAYLOADS[::2] and PAYLOADS[3].startswith(
        truncated.payload
    )
