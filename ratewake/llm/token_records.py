"""Read and write token ids as checksummed binary records, with an offset index for shuffled reads.

A dataset is a directory containing:

- ``part-*.tfrecord``: one record per document (see ``framing``), sorted by document id across
  files in file name order. Each payload holds the document id (8 bytes, signed), a flag that is 1
  if the id is not null (1 byte), the bytes per token (1 byte, 2 or 4), and the tokens.
- ``part-*.index``: the ``offset``, ``length`` and ``n_tokens`` of each record in the matching
  file, 8 bytes each.
- ``manifest``: a Parquet table listing the files, written last. Unlisted files are ignored.
"""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64

from ratewake.llm.arrays import changes, to_list_array, lengths_to_offsets, pack_binary
from ratewake.llm.byte_pairs import BytePairEncoder
from ratewake.llm.files import create_file, create_directory, open_file
from ratewake.llm.frames import (
    SLICE_BYTES,
    Columns,
    OutputSchema,
    quoted_col,
    broadcast_model,
    slice_batches,
)
from ratewake.llm.framing import CorruptRecordError, frame_records, unframe_records
from ratewake.sources.folders import Folder
from ratewake.sources.tables import load_table, save_table

INDEX_ENTRY = np.dtype([("offset", "<i8"), ("length", "<i8"), ("n_tokens", "<i8")])
RECORD_COLUMNS = (
    "doc_id long, start long, n_tokens long, ids array<int>, id_bytes binary"
)

_PAYLOAD_HEADER_FORMAT = "<q?B"


def load_encoder(path: str | None = None) -> BytePairEncoder:
    """Read a ``tokenizers`` file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return BytePairEncoder(Path(path).read_text(encoding="utf-8"))


def write_token_records(
    docs: DataFrame,
    encoder: BytePairEncoder,
    out_dir: str,
    name: str = "tokens",
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_bytes: int = 256 << 20,
) -> str:
    """Tokenize each document in full, append ``end_id``, and write to ``<out_dir>/<name>``.

    Returns the path of the output directory, which must not already exist. Documents are
    range-partitioned by id in a single shuffle, and each task rolls over to a new file after about
    ``file_bytes``.

    A null or empty text produces only the end id. Rows with a null id come first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored, and an empty input
    produces a dataset with no part files.
    """
    spark = docs.sparkSession
    dataset_dir = create_directory(spark, out_dir, name)
    broadcast_encoder = broadcast_model(spark, encoder)
    token_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )
    schema = OutputSchema("name string, n_records long, n_tokens long")

    def encode_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        bytes_written = 0
        for batch in slice_batches(batches, "text", SLICE_BYTES // 4):
            token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            bodies = pack_binary(
                token_ids, lengths_to_offsets(token_counts)
            ).to_pylist()
            headers = (
                struct.pack(
                    _PAYLOAD_HEADER_FORMAT,
                    doc_id or 0,
                    doc_id is not None,
                    token_dtype.itemsize,
                )
                for doc_id in batch["doc_id"].to_pylist()
            )
            records = frame_records(
                [header + body for header, body in zip(headers, bodies)]
            )
            yield bytes_written // file_bytes, records, token_counts
            bytes_written += sum(map(len, records))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, chunks in groupby(
            encode_records(batches), key=lambda chunk: chunk[0]
        ):
            stem = f"part-{TaskContext.get().partitionId():07d}-{file_number:05d}"
            yield schema.rows(
                [_write_file(dataset_dir, stem, (chunk[1:] for chunk in chunks))]
            )

    sorted_docs = docs.select(
        quoted_col(id_col).cast("long").alias("doc_id"),
        quoted_col(text_col).alias("text"),
    )
    sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files = sorted_docs.mapInArrow(write_partition, schema.spark)
    token_offset = F.sum("n_tokens").over(Window.orderBy("name")) - col("n_tokens")
    save_table(files.withColumn("start", token_offset), dataset_dir, "manifest")
    return dataset_dir


def _write_file(
    dataset_dir: str, stem: str, chunks: Iterable[tuple[list[bytes], np.ndarray]]
) -> dict:
    lengths, token_counts = [], []
    with create_file(f"{dataset_dir}/{stem}.tfrecord") as stream:
        for records, counts in chunks:
            stream.write(b"".join(records))
            lengths.extend(map(len, records))
            token_counts.extend(counts.tolist())
    index = np.rec.fromarrays(
        [lengths_to_offsets(lengths)[:-1], lengths, token_counts], INDEX_ENTRY
    )
    with create_file(f"{dataset_dir}/{stem}.index") as stream:
        stream.write(index.tobytes())
    return {"name": stem, "n_records": len(lengths), "n_tokens": sum(token_counts)}


def read_token_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read a dataset file by file, verifying every record.

    Returns ``doc_id``, ``start`` (the number of tokens before the document), ``n_tokens``, and
    the tokens both as ``ids`` and as ``id_bytes`` (little-endian unsigned 32-bit integers).
    Corrupt data fails the read with an error.
    """
    schema = OutputSchema(RECORD_COLUMNS)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, index, token_offsets in _read_indexes(batches):
            chunk_starts = np.flatnonzero(changes(index["offset"] // SLICE_BYTES))
            with open_file(path) as stream:
                for start, end in pairwise([*chunk_starts, len(index)]):
                    byte_offsets = lengths_to_offsets(
                        index["length"][start:end]
                    ).tolist()
                    data = stream.read_at(byte_offsets[-1], index["offset"][start])
                    records = [data[lo:hi] for lo, hi in pairwise(byte_offsets)]
                    yield schema.batch(
                        {"start": token_offsets[start:end], **_decode_records(records)}
                    )

    return _read_manifest(spark, dataset_dir).mapInArrow(read_partition, schema.spark)


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Like ``read_token_records``, but in a global random order determined by ``seed``.

    Only the index is shuffled. Tasks then fetch each record by its offset.
    """
    index_schema = OutputSchema("path string, offset long, length long, start long")
    record_schema = OutputSchema(RECORD_COLUMNS)

    def read_index_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, index, token_offsets in _read_indexes(batches):
            byte_ranges = {name: index[name].copy() for name in ("offset", "length")}
            yield index_schema.batch(
                {"path": [path] * len(index), "start": token_offsets, **byte_ranges}
            )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(batch["length"].to_numpy())[:-1]
            for start, end in pairwise(
                [*np.flatnonzero(changes(byte_offsets >> 24)), len(batch)]
            ):
                entries = batch[start:end]
                yield record_schema.batch(
                    {
                        "start": entries["start"],
                        **_decode_records(_fetch_records(entries)),
                    }
                )

    index_df = _read_manifest(spark, dataset_dir).mapInArrow(
        read_index_entries, index_schema.spark
    )
    return index_df.orderBy(xxhash64("start", lit(seed)), "start").mapInArrow(
        fetch_partition, record_schema.spark
    )


def _read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Load the manifest, repartitioned to roughly one file per task."""
    dataset_dir = Folder(spark, dataset_dir).address()
    manifest = load_table(spark, dataset_dir, "manifest")
    files = manifest.withColumn("stem", concat(lit(f"{dataset_dir}/"), "name"))
    return files.repartition(max(manifest.count(), 1))


def _read_indexes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{file['stem']}.index") as stream:
            index = np.frombuffer(stream.read(), INDEX_ENTRY)
        if (len(index), index["n_tokens"].sum()) != (
            file["n_records"],
            file["n_tokens"],
        ):
            raise CorruptRecordError(
                f"the index of {file['stem']} does not match the manifest"
            )
        yield f"{file['stem']}.tfrecord", index, file["start"] + lengths_to_offsets(
            index["n_tokens"]
        )[:-1]


def _fetch_records(entries: pa.RecordBatch) -> list[bytes]:
    records = [b""] * len(entries)
    sorted_entries = sorted(
        enumerate(entries.to_pylist()), key=lambda item: item[1]["path"]
    )
    for path, file_entries in groupby(sorted_entries, key=lambda item: item[1]["path"]):
        with open_file(path) as stream:
            for position, entry in file_entries:
                records[position] = stream.read_at(entry["length"], entry["offset"])
    return records


def _decode_records(records: list[bytes]) -> Columns:
    doc_ids = []
    sequences = []
    header_size = struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    for payload in unframe_records(records):
        doc_id, has_id, bytes_per_token = struct.unpack_from(
            _PAYLOAD_HEADER_FORMAT, payload
        )
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{bytes_per_token}", offset=header_size)
        )
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    token_ids = np.concatenate(sequences, dtype="<u4")
    return {
        "doc_id": doc_ids,
        "n_tokens": np.diff(offsets),
        "ids": to_list_array(token_ids.view("<i4"), offsets),
        "id_bytes": pack_binary(token_ids, offsets),
    }
