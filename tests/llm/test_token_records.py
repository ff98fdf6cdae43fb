import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ratewake.llm.byte_pairs import BytePairEncoder
from ratewake.llm.files import create_file
from ratewake.llm.framing import crc32c
from ratewake.llm.queries import token_files
from ratewake.llm.token_records import (
    INDEX_ENTRY,
    load_encoder,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import get_sample_data_dir

FRAGMENTS = [
    *" \n\t\xa0 　\x85\x1c'aé1.漢🙂",
    "'s",
    " '",
    "  ",
    " the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return BytePairEncoder(tokenizer_file().read_text(encoding="utf-8"), cache_words=50)


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_check_value_and_bitwise_reference():
    assert crc32c([b"123456789"])[0] == 0xE3069283
    messages = [
        np.random.default_rng(size).bytes(size)
        for size in (0, 1, 63, 64, 65, 128, 5000)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
)
def test_per_word_encoding_matches_reference_tokenizer(
    library, forgetful_encoder, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(library, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = str(tokenizer_file("word_bpe_49k.json"))
    ids, _ = load_encoder(path).encode(pa.array(["Two  Words", None]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Two  Words", None, False, False).ids
    )


def test_sample_corpus_token_records_match_reference_tokenizer(spark, library):
    expected, start = [], 0
    for row in sorted(sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, token_files(spark, get_sample_data_dir("sf0.01")).collect()))
        == expected
    )


def test_edge_cases_round_trip_with_sequential_and_shuffled_reads(
    spark, library, tmp_path
):
    rows = [(None, "no id"), (-3, "twice"), (-3, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + n, "long text " * 150_000) for n in range(4)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    output_dir = str(tmp_path / "a b%20")
    records_dir = write_token_records(
        docs_df, load_encoder(), output_dir, end_id=70_000, file_bytes=1
    )
    records = (
        read_token_records(spark, records_dir).toArrow().sort_by("start").to_pylist()
    )
    expected_ids = {
        text: [*library(text), 70_000] for text in {text for _, text in rows}
    }
    assert [(r["doc_id"], r["ids"]) for r in records] == [
        (doc_id, expected_ids[t]) for doc_id, t in rows
    ]

    shuffled, same_seed, other_seed = (
        read_shuffled(spark, records_dir, seed).toArrow() for seed in (1, 1, 2)
    )
    assert shuffled["start"].equals(same_seed["start"]) and not shuffled[
        "start"
    ].equals(other_seed["start"])
    assert shuffled.sort_by("start").to_pylist() == records
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, load_encoder(), output_dir)
    empty_dir = write_token_records(
        docs_df.limit(0), load_encoder(), output_dir, "none"
    )
    assert read_token_records(spark, empty_dir).count() == 0


def test_tfrecord_byte_layout_and_corruption_detection(spark, library, tmp_path):
    records_dir = write_token_records(
        documents(spark, [(7, "Hi there")]), load_encoder(), str(tmp_path)
    )
    [path] = (tmp_path / "tokens").glob("*.tfrecord")
    payload = struct.pack("<q?B3H", 7, True, 2, *library("Hi there"), 0)
    length = struct.pack("<Q", len(payload))
    assert path.read_bytes() == length + masked_crc(length) + payload + masked_crc(
        payload
    )
    assert np.fromfile(path.with_suffix(".index"), INDEX_ENTRY).tolist() == [(0, 32, 3)]

    # Simulate corruption by overwriting the last payload byte.
    path.write_bytes(path.read_bytes().replace(payload, payload[:-1] + b"\x01"))
    with pytest.raises(PythonException, match="checksums"):
        read_token_records(spark, records_dir).collect()


def test_failed_write_leaves_no_visible_file(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(ConnectionError), create_file(f"file:{target}") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not target.exists()
    for _ in range(2):
        with create_file(f"file:{target}") as stream:
            stream.write(b"whole")
    assert target.read_bytes() == b"whole"
