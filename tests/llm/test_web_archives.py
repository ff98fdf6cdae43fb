import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql.functions import col, unix_seconds

from ratewake.llm.archive_formats import (
    iter_arc_records,
    encode_warc_member,
    iter_warc_records,
)
from ratewake.llm.web_archives import convert_arc_to_warc, read_warc
from ratewake.sources.tables import load_table

HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Synthetic payload containing lines that resemble ARC and WARC record headers.
PAYLOAD_WITH_FAKE_HEADERS = b"a\n\nhttp://x.example/ 1.1.1.1 19990101000000 text/html 3\nWARC/1.1\r\n\r\n\xff\x00"


def record(
    version: int, url: str, date: str, block: bytes, content_type: str = "text/html"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    file_header = f"{version} 0 Example Crawl\nURL IP-address Archive-date\n".encode()
    return record(
        version, "filedesc://old.arc", "19960923142103", file_header, "text/plain"
    )


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def arc_dir(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("arc") / "old crawl [1] 100%"
    (crawl_dir / "more").mkdir(parents=True)
    v1_records = [
        make_version_block(1),
        record(
            1,
            "http://a.example/with space",
            "19961104142103",
            HEAD + PAYLOAD_WITH_FAKE_HEADERS,
        ),
        record(1, "http://a.example/empty", "199611051200", b"HTTP/1.0 204 OK\n\n"),
        record(
            1, "dns:a.example", "19961104142100", PAYLOAD_WITH_FAKE_HEADERS, "text/dns"
        ),
        record(1, "http://a.example/large", "19961104142109", HEAD + b"x" * 3_000_000),
    ]
    v2_records = [
        make_version_block(2),
        record(
            2,
            "http://b.example/",
            "19990101000000",
            HEAD + PAYLOAD_WITH_FAKE_HEADERS,
            "text/html; charset=x",
        ),
        *[record(2, "http://b.example/empty", "19990102000000", HEAD)] * 2,
    ]
    (crawl_dir / "old.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "more" / "old.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return str(crawl_dir.parent)


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, arc_dir, tmp_path):
    warc_dir = convert_arc_to_warc(spark, arc_dir, str(tmp_path))
    rows = read_warc(spark, warc_dir).collect()
    assert len({row.record_id for row in rows}) == len(rows) == 9 and all(
        r.intact for r in rows
    )
    urls_by_id = {row.record_id: row.url for row in rows}
    assert {
        (r.url, r.record_type, r.date, urls_by_id.get(r.refers_to)) for r in rows
    } == {
        (None, "warcinfo", "1996-09-23T14:21:03Z", None),
        ("http://a.example/with%20space", "response", "1996-11-04T14:21:03Z", None),
        ("http://a.example/empty", "response", "1996-11-05T12:00:00Z", None),
        ("dns:a.example", "resource", "1996-11-04T14:21:00Z", None),
        ("http://a.example/large", "response", "1996-11-04T14:21:09Z", None),
        (
            "http://b.example/",
            "revisit",
            "1999-01-01T00:00:00Z",
            "http://a.example/with%20space",
        ),
        (
            "http://b.example/empty",
            "revisit",
            "1999-01-02T00:00:00Z",
            "http://a.example/empty",
        ),
    }
    rows_by_url = {row.url: row for row in rows}
    original = rows_by_url["http://a.example/with%20space"]
    revisit = rows_by_url["http://b.example/"]
    assert (original.payload, original.ip, revisit.payload) == (
        PAYLOAD_WITH_FAKE_HEADERS,
        "192.0.2.7",
        None,
    )
    assert (
        original.payload_digest
        == revisit.payload_digest
        == digest(PAYLOAD_WITH_FAKE_HEADERS)
    )
    assert rows_by_url["http://a.example/large"].payload_bytes == 3_000_000
    report_df = load_table(spark, warc_dir, "report").select("records", "revisits")
    assert sorted(map(tuple, report_df.collect())) == [(4, 3), (5, 0)]

    convert_arc_to_warc(spark, arc_dir, str(tmp_path), "again")
    for path in (tmp_path / "warc").glob("*.warc.gz"):
        assert path.read_bytes() == (tmp_path / "again" / path.name).read_bytes()


def test_precedence_and_min_payload_size_determine_revisit_records(
    spark, arc_dir, tmp_path
):
    latest_first = -unix_seconds(col("date").cast("timestamp"))
    warc_dir = convert_arc_to_warc(
        spark, arc_dir, str(tmp_path), "warc", latest_first, 1
    )
    revisits_df = read_warc(spark, warc_dir, payloads=False).filter(
        "record_type = 'revisit'"
    )
    assert [row.url for row in revisits_df.collect()] == [
        "http://a.example/with%20space"
    ]


def test_conversion_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    warc_dir = convert_arc_to_warc(spark, str(tmp_path / "in"), str(tmp_path))
    assert (
        read_warc(spark, warc_dir).count()
        == load_table(spark, warc_dir, "report").count()
        == 0
    )


def test_arc_reader_recovers_from_corruption_and_handles_version_change():
    # Simulate corruption with a garbage line, an invalid date and a truncated record.
    data = (
        make_version_block(1)
        + b"rubbish\n"
        + record(1, "http://a.example/", "19961399000000", b"a")
    )
    data += (
        make_version_block(2)
        + record(2, "http://b.example/", "19990101000000", b"whole")[:-3]
    )
    records = [r for r in iter_arc_records(io.BytesIO(data)) if not r.describes_file]
    assert [
        (r.version, r.content_type, r.block, r.truncated, r.skipped_bytes)
        for r in records
    ] == [
        (1, "text/html", b"a", False, 8),
        (2, "text/html", b"who", True, 0),
    ]
    assert records[0].date == "1970-01-01T00:00:00Z"


def test_detects_corrupted_or_truncated_warc_records(spark, tmp_path):
    data = gzip.decompress(encode_warc_member({"WARC-Type": "resource"}, b"content", 1))
    (tmp_path / "changed.warc").write_bytes(
        data + data.replace(b"\ncontent", b"\ncontenT")
    )
    assert [row.intact for row in read_warc(spark, str(tmp_path)).collect()] == [
        True,
        False,
    ]
    with pytest.raises(ValueError, match="cut short"):
        list(iter_warc_records(io.BytesIO(data[:-6])))
