"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewake.llm.blocks import BlockPartitioner
from ratewake.llm.frames import OutputSchema
from ratewake.llm.words import WORD_PATTERN
from tests.support import get_sample_data_dir

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block shard row words host html score n_words kept ids sample carried_0".split()
)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstué"
    return ["".join(rng.choices(letters, k=rng.randint(3, 12))) for _ in range(count)]


def replace_every_nth_word(words: list[str], step: int, start: int = 0) -> list[str]:
    """Return a copy with every ``step``-th word replaced, beginning at ``start``."""
    replaced_indices = set(range(start, len(words), step))
    return [
        f"x{start}x{i}" if i in replaced_indices else word
        for i, word in enumerate(words)
    ]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    pairs = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(pairs[::-1], "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names could collide with an operator's own columns."""
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def spy_on_block_sizes(monkeypatch) -> list[int]:
    """Patch ``BlockPartitioner`` to record each new block's row count in the returned list."""
    sizes = []
    original_init = BlockPartitioner.__init__

    def init_and_record_sizes(partitioner: BlockPartitioner, *args) -> None:
        original_init(partitioner, *args)
        counts_df = partitioner.each_block(
            lambda block: {"n": [len(block)]}, OutputSchema("n long")
        )
        sizes.extend(row.n for row in counts_df.collect())

    monkeypatch.setattr(BlockPartitioner, "__init__", init_and_record_sizes)
    return sizes


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pylist()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  two\twords\n",
    "12 34 -- !!",
    "no\xa0break em\x85next \x1c \x00nul",
    "Ünï çödé İstanbul Kelvin 漢字かな 🙂🙂 русский текст",
    "it's 'tis  x  \n\n y \xa0z <|endoftext|> end ",
    "w" * 5_000,
    "again " * 3_000,
    " ".join(generate_words(99, 40_000)),
]
