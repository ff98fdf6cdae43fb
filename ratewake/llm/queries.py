"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ratewake.llm.decontamination import flag_contaminated
from ratewake.llm.language import fit_language_model, identify_languages
from ratewake.llm.licenses import scan_licenses
from ratewake.llm.main_text import extract_main_text
from ratewake.llm.near_duplicates import near_duplicate_classes
from ratewake.llm.pieces import load_vocabulary, sample_segmentations
from ratewake.llm.quality import clean_lines
from ratewake.llm.substrings import remove_repeated_passages
from ratewake.llm.token_records import (
    load_encoder,
    read_token_records,
    write_token_records,
)
from ratewake.sources.inputs import input_path
from ratewake.sources.scratch import resolve_output_folder


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) or ``benchmark``."""
    return spark.read.parquet(input_path(data_dir, table))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, each with a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing an exact or edited benchmark item and report the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a hash of each remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the ``held_out`` third from model training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(held_out, lit(False)).alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs, model, keep=("doc_id", "held_out"))
    return predictions.withColumn("n_spans", size("spans").cast("long")).drop("spans")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts per rule and ``kept`` flag."""
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    rules = cleaned.schema["removed_lines"].dataType.names
    removed_cols = {f"{rule}_lines": col("removed_lines")[rule] for rule in rules}
    return cleaned.withColumns(removed_cols).drop("text", "removed_lines")


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as binary records, then read them back and checksum them."""
    docs = read_table(spark, data_dir, "documents")
    folder = write_token_records(
        docs, load_encoder(), resolve_output_folder(spark, out_dir)
    )
    records = read_token_records(spark, folder)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("id_bytes").alias("ids_crc32")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using its host's template."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return scanned.withColumns(label_cols)
