"""Five-stage pipeline from raw documents to token IDs. Each stage reads the previous full output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder. Every stage
except the last preserves the columns of ``docs``. See each stage's operator for how it handles
nulls, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratewake.llm.decontamination import drop_contaminated
from ratewake.llm.frames import numbered
from ratewake.llm.language import fit_language_model, identify_languages
from ratewake.llm.near_duplicates import drop_near_duplicates
from ratewake.llm.pieces import load_vocabulary, sample_segmentations
from ratewake.llm.queries import read_table
from ratewake.llm.substrings import remove_repeated_passages
from ratewake.sources.folders import ManagedFolder
from ratewake.sources.scratch import resolve_output_folder, create_scratch_folder
from ratewake.sources.tables import save_table

# Below 0.5 so that a document split evenly between two languages is retained.
MIN_LANGUAGE_SHARE = 0.4
MIN_FAMILIARITY_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a known script where one language accounts for at least 40% of the words.

    The model is trained on the ``lang`` labels. Documents with null text or no letters are dropped.
    If no document is labelled, no language can be ruled out, so all other documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    aliased_df, aliases = numbered(docs)
    labelled_df = identify_languages(
        aliased_df, model, aliases["text"], keep=aliased_df.columns
    )
    is_confident = (col("score") >= MIN_LANGUAGE_SHARE) & (
        col("familiarity") >= MIN_FAMILIARITY_SCORE
    )
    return (
        labelled_df.filter(is_confident).select(*aliased_df.columns).toDF(*docs.columns)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of at least 20 words and update ``n_chars``.

    Documents with every word removed are dropped; those with none removed are unchanged.
    """
    aliased_df, aliases = numbered(docs)
    text_col = aliases["text"]
    other_cols = [name for name in aliased_df.columns if name != text_col]
    deduped_df = remove_repeated_passages(
        aliased_df, id_col=aliases["doc_id"], text_col=text_col, keep=other_cols
    )
    deduped_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").withColumn(
        text_col, col("text")
    )
    if length_col := aliases.get("n_chars"):
        length = F.length("text").cast(aliased_df.schema[length_col].dataType)
        deduped_df = deduped_df.withColumn(
            length_col, when(col("n_removed") > 0, length).otherwise(col(length_col))
        )
    return deduped_df.select(*aliased_df.columns).toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample three distinct tokenizations per document, each verified by round-trip decoding."""
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each to Parquet.

    Each intermediate table is deleted once the next is written. The final table is returned and,
    if ``out_dir`` is given, saved there under its stage name.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    staging_folders = [
        ManagedFolder(spark, scratch_dir, name) for name, _ in STAGES[:-1]
    ]
    output_dirs = [
        *(folder.path for folder in staging_folders),
        resolve_output_folder(spark, out_dir),
    ]
    for (name, stage), stage_dir, previous_folder in zip(
        STAGES, output_dirs, [None, *staging_folders]
    ):
        docs = save_table(stage(spark, docs, sf_dir), stage_dir, name)
        if previous_folder:
            previous_folder.remove()
    return docs
