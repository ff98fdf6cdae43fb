import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from ratewake.llm.pieces import decode_pieces, load_vocabulary
from ratewake.sources.tables import save_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_every_nth_word,
    generate_words,
    with_conflicting_columns,
)

ORIGINAL = generate_words(1, 400)
PASSAGE = generate_words(2, 60)
ITEM = generate_words(3, 30)
ROWS = [
    (0, ORIGINAL),
    (1, ORIGINAL),
    (2, replace_every_nth_word(ORIGINAL, 200, 50)),
    (3, generate_words(4, 100) + PASSAGE),
    (4, generate_words(5, 50) + PASSAGE + generate_words(6, 50)),
    (
        5,
        generate_words(7, 50) + replace_every_nth_word(ITEM, 6) + generate_words(8, 50),
    ),
    (6, PASSAGE),
    (7, None),
    (8, ""),
    (9, "1234 5678"),
    (10, generate_words(9, 20_000)),
    (11, generate_words(10, 30)),
    (11, generate_words(10, 30)),
    (12, "слова на другом языке"),
    (None, generate_words(11, 30)),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    lang = when(~col("doc_id").isin(3, 12), "xx")
    extra_columns = {"lang": lang, "n_chars": length("text").cast("long")}
    docs_df = with_conflicting_columns(
        documents(spark, ROWS).withColumns(extra_columns)
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir, tmp_path):
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    remaining_ids = {doc_id for doc_id, _ in ROWS}
    for (name, stage), removed_ids in zip(
        cleaning_stages, [{7, 8, 9, 12}, {1, 2}, {6}, {5}], strict=True
    ):
        docs_df = save_table(stage(spark, docs_df, data_dir), str(tmp_path), name)
        rows, remaining_ids = docs_df.collect(), remaining_ids - removed_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in rows} == remaining_ids
        )
        assert all(row.n_chars == len(row.text) for row in rows)
        assert all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMNS
        )

    expected = {
        doc_id: " ".join(words) for doc_id, words in ROWS if doc_id in remaining_ids
    }
    expected[4] = " ".join(generate_words(5, 50) + generate_words(6, 50))
    decoded = decode_pieces(
        encode(spark, docs_df, data_dir), load_vocabulary()
    ).collect()
    assert len(decoded) == 3 * len(expected) and set(map(tuple, decoded)) == set(
        expected.items()
    )


def test_pipeline_handles_empty_input(spark, data_dir, tmp_path):
    for table in ("documents", "benchmark"):
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert result_df.count() == 0 and (tmp_path / "out" / "sentencepiece").is_dir()


def test_language_filter_on_unlabeled_data_drops_only_texts_without_letters(
    spark, data_dir
):
    docs_df = documents(spark, ["words", "123", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [0]
