"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

The converter reads its input twice to avoid shuffling payloads. The first pass lists every capture
with its digest, Spark picks one original per digest, and the second pass streams each ARC file
into one WARC file, writing duplicate captures as ``revisit`` records.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from ratewake.llm.archive_formats import (
    ArcFile,
    ArcRecord,
    sha1_base32,
    split_http,
    open_decompressed,
    encode_warc_member,
    iter_warc_records,
)
from ratewake.llm.files import create_file, list_files, create_directory, open_file
from ratewake.llm.frames import SLICE_BYTES, OutputSchema, workspace
from ratewake.sources.folders import Folder
from ratewake.sources.tables import save_table

CAPTURE_COLUMNS = (
    "path string, number long, record_id string, url string, date string, content_type string, "
    "http_head string, payload_bytes long, payload_digest string"
)
RECORD_COLUMNS = (
    "path string, record_id string, record_type string, url string, date string, ip string, "
    "refers_to string, http_head string, payload_bytes long, payload_digest string, "
    "intact boolean"
)
_REPORT_COLUMNS = "source string, path string, records long, revisits long, truncated long, skipped_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    out_dir: str,
    name: str = "warc",
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> str:
    """Convert all ``.arc`` and ``.arc.gz`` files under ``arc_dir`` into ``<out_dir>/<name>``.

    Returns the path of the output directory, which must not already exist. Its ``report`` table has
    one row per file and is written last. Version blocks become ``warcinfo`` records, HTTP captures
    become ``response`` records, and other captures become ``resource`` records. Record ids are
    derived from each record's location and content, so reruns and retries produce identical bytes.
    Corrupt lines and gzip members are skipped and reported as ``skipped_bytes``; truncated records
    are kept and flagged.

    Complete HTTP captures with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the lowest ``precedence`` value stays a response and the rest become
    revisits. ``precedence`` is an expression over ``CAPTURE_COLUMNS`` and defaults to the date;
    ties go to the first file and record. Empty payloads get no special treatment, and an empty
    input directory produces an empty report.
    """
    arc_root = Folder(spark, arc_dir).address()
    warc_dir = create_directory(spark, out_dir, name)
    files = list_files(spark, arc_root, "*.{arc,arc.gz}")
    report_schema = OutputSchema(_REPORT_COLUMNS)

    def convert_group(key: tuple, _: pa.Table, revisits: pa.Table) -> pa.Table:
        originals = dict(
            zip(revisits["number"].to_pylist(), revisits["original"].to_pylist())
        )
        row = _convert_file(key[0].as_py(), arc_root, warc_dir, originals, gzip_level)
        return pa.Table.from_batches([report_schema.rows([row])])

    with workspace(spark) as materialize:
        captures = _flat_map_files(
            files, CAPTURE_COLUMNS, lambda path: _read_captures(path, arc_root)
        )
        sort_key = struct(
            col("date") if precedence is None else precedence, "path", "number"
        )
        identity = struct("record_id", "url", "date").alias("identity")
        captures = captures.filter(col("payload_bytes") >= min_revisit_bytes)
        captures = materialize(
            captures.select("payload_digest", sort_key.alias("rank"), identity)
        )
        originals = captures.groupBy("payload_digest").agg(
            min_by("identity", "rank").alias("original"), count("*").alias("copies")
        )
        revisits = (
            captures.join(materialize(originals.filter("copies > 1")), "payload_digest")
            .filter("identity.record_id != original.record_id")
            .select("rank.path", "rank.number", "original")
        )
        # There are few rows, but each represents a whole file, so partitions must not be coalesced.
        num_partitions = max(files.count(), 1)
        by_file = (
            df.repartition(num_partitions, "path").groupBy("path")
            for df in (files, revisits)
        )
        report = (
            next(by_file)
            .cogroup(next(by_file))
            .applyInArrow(convert_group, report_schema.spark)
        )
        save_table(report, warc_dir, "report")
    return warc_dir


def read_warc(spark: SparkSession, warc_dir: str, payloads: bool = True) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files as one ``RECORD_COLUMNS`` row per record.

    If ``payloads`` is true, a ``payload`` column is appended. Size and digest are computed from the
    stored payload. Revisit records have no payload, so they get a null size and the declared
    digest. ``intact`` is false if a declared SHA-1 digest does not match.
    """
    schema_ddl = RECORD_COLUMNS + ", payload binary" * payloads
    return _flat_map_files(
        list_files(spark, warc_dir, "*.{warc,warc.gz}"), schema_ddl, _read_warc_file
    )


def _flat_map_files(
    files: DataFrame, schema_ddl: str, read_rows: Callable[[str], Iterable]
) -> DataFrame:
    schema = OutputSchema(schema_ddl)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in read_rows(path):
                buffer.append(row)
                buffered_bytes += (
                    len(row.get("payload") or b"") + len(row["http_head"]) + 512
                )
                if buffered_bytes > SLICE_BYTES:
                    yield schema.rows(buffer)
                    buffer, buffered_bytes = [], 0
        yield schema.rows(buffer)

    return files.mapInArrow(read_partition, schema.spark)


def _iter_records_with_ids(
    archive: ArcFile, relative_path: str
) -> Iterator[tuple[int, str, str, ArcRecord]]:
    """Yield ``(record number, WARC id, payload digest, record)`` for each record in an ARC file."""
    for record_number, record in enumerate(archive):
        digest = sha1_base32(record.http[1])
        record_key = (
            f"{relative_path} {record_number} {record.url} {record.date} {digest}"
        )
        yield record_number, f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", digest, record


def _read_captures(path: str, arc_root: str) -> Iterator[dict]:
    with open_file(path) as file:
        records = _iter_records_with_ids(ArcFile(file), path.removeprefix(arc_root))
        for record_number, record_id, digest, record in records:
            http_head, payload = record.http
            if not http_head or record.truncated:
                continue
            yield {
                "path": path,
                "number": record_number,
                "record_id": record_id,
                "url": _escape_uri(record.url),
                "date": record.date,
                "content_type": record.content_type,
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload_digest": digest,
            }


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url)


def _convert_file(
    path: str, arc_root: str, warc_dir: str, originals: dict, compression_level: int
) -> dict:
    stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(path))
    name = f"{stem}-{sha1_base32(path.removeprefix(arc_root).encode())[:16].lower()}.warc.gz"
    counts = {
        "records": 0,
        "revisits": len(originals),
        "truncated": 0,
        "skipped_bytes": 0,
    }
    with open_file(path) as file, create_file(f"{warc_dir}/{name}") as output:
        archive = ArcFile(file)
        for record_number, record_id, digest, record in _iter_records_with_ids(
            archive, path.removeprefix(arc_root)
        ):
            headers, block = _to_warc_record(
                record, digest, originals.get(record_number), name
            )
            headers = {"WARC-Record-ID": record_id, "WARC-Date": record.date, **headers}
            output.write(encode_warc_member(headers, block, compression_level))
            counts["records"] += 1
            counts["truncated"] += record.truncated
            counts["skipped_bytes"] += record.skipped_bytes
    counts["skipped_bytes"] += archive.lost_bytes
    return {"source": path, "path": f"{warc_dir}/{name}", **counts}


def _to_warc_record(
    record: ArcRecord, digest: str, original: dict | None, name: str
) -> tuple[dict, bytes]:
    if record.describes_file:
        info = f"format: WARC File Format 1.1\r\nconverted-from: {_escape_uri(record.url)}\r\n"
        info += f"arc-version: {record.version}\r\n"
        headers = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        return {"WARC-Type": "warcinfo", **headers}, info.encode()
    http_head, _ = record.http
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": _escape_uri(record.url),
        "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            "application/http; msgtype=response" if http_head else content_type
        ),
    }
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_head,
    )


def _read_warc_file(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        for headers, block in iter_warc_records(open_decompressed(file)):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            is_revisit = headers.get("warc-type") == "revisit"
            declared_digest = headers.get("warc-payload-digest", "")
            digest = (
                declared_digest.partition(":")[2]
                if is_revisit
                else sha1_base32(payload)
            )
            digest_pairs = (
                (declared_digest, digest),
                (headers.get("warc-block-digest", ""), sha1_base32(block)),
            )
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "ip": headers.get("warc-ip-address"),
                "refers_to": headers.get("warc-refers-to"),
                "http_head": http_head.decode("latin-1"),
                "payload_bytes": None if is_revisit else len(payload),
                "payload_digest": digest,
                "intact": all(
                    expected[5:] == actual
                    for expected, actual in digest_pairs
                    if expected.startswith("sha1:")
                ),
                "payload": None if is_revisit else payload,
            }
