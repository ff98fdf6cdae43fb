"""Licence detection with a positional index of rare words, using only built-in Spark functions.

1. A single pass over the documents indexes the positions of words that occur in any template.
2. Corpus-wide IDF selects each template's rare words and the rarest word of each key phrase.
3. Each occurrence of those words is joined to the template postings and votes for the start
   position it implies for that template. A key phrase only votes if it matches exactly.
4. Votes for nearby start positions are aggregated. A template matches if they cover all its key
   phrases and enough of its rare words' IDF weight.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ratewake.llm.frames import PassthroughColumns, quoted_col
from ratewake.llm.license_templates import TEMPLATES, LicenseTemplate
from ratewake.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT_COLUMNS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, "
    "matches array<struct<first_word: long, label: string, score: double>>"
)
_TEMPLATE_TYPE = (
    "array<struct<template: int, label: string, base: boolean, words: array<string>, "
    "phrases: array<struct<at: int, size: int>>>>"
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    rare_words: int = 16,
    min_score: float = 0.6,
    slop: int = 8,
) -> DataFrame:
    """Match licence templates against the full text of each document.

    Words are runs of digits, lower-cased A to Z and non-ASCII characters, indexed from 0. A
    match's score is the IDF-weighted fraction of the template's ``rare_words`` found at their
    expected positions, allowing a shift of ``slop`` words for insertions and deletions. Of the
    non-base templates that start at the same word, only the longest is reported; base templates
    are always reported.

    Returns one row per input row: the ``keep`` columns, ``n_words``, the ordered ``matches``, their
    distinct sorted ``labels`` and best ``score``, and for the base templates ``n_base`` (the match
    count), ``first_word``, ``last_word`` and ``base_labels``.

    Texts with no match, including null or empty ones, get empty arrays, null positions and score
    0. Duplicate rows are scanned independently, result columns overwrite ``keep`` columns of the
    same name, and empty input gives empty output.
    """
    if not templates or not 1 <= rare_words < 64:
        raise ValueError("a scan needs templates, and 1 to 63 rare words for each")
    definitions = [
        _compile_template(i, template) for i, template in enumerate(templates)
    ]
    passthrough = PassthroughColumns(docs, keep, RESULT_COLUMNS)
    vocabulary = sorted(
        {word for definition in definitions for word in definition["words"]}
    )
    index = materialize(
        _build_positional_index(docs, text_col, passthrough, vocabulary)
    )
    postings = materialize(_postings(docs.sparkSession, definitions, index, rare_words))
    matches = _find_matches(index, postings, slop).filter(col("score") >= min_score)

    longest = expr("max(if(base, 0, size))").over(
        Window.partitionBy("row", "first_word")
    )
    matches = matches.withColumn("longest", longest).filter("base OR size = longest")
    base_start = when(col("base"), col("first_word"))
    doc_matches = matches.groupBy("row").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_set(when(col("base"), col("label"))).alias("base_labels"),
        collect_set("label").alias("labels"),
        F.max("score").alias("score"),
        collect_set(struct("first_word", "label", "score")).alias("matches"),
    )
    array_cols = ("base_labels", "labels", "matches")
    result = index.join(doc_matches, "row", "left").fillna({"n_base": 0, "score": 0.0})
    return passthrough.restore(
        result.withColumns(
            {name: sort_array(coalesce(name, array())) for name in array_cols}
        )
    )


def _compile_template(template_id: int, template: LicenseTemplate) -> dict:
    def tokenize(text: str) -> list[str]:
        return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))

    words, phrases = tokenize(template.text), []
    for phrase in map(tokenize, template.key_phrases or [template.text]):
        positions = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not (phrase and positions):
            raise ValueError(f"a key phrase of {template.label} is not in its text")
        phrases.append({"at": positions[0], "size": len(phrase)})
    metadata = {"template": template_id, "label": template.label, "base": template.base}
    return {**metadata, "words": words, "phrases": phrases}


def _build_positional_index(
    docs: DataFrame,
    text_col: str,
    passthrough: PassthroughColumns,
    vocabulary: list[str],
) -> DataFrame:
    """Index each document: ``row`` key, ``n_words``, vocabulary ``terms`` and their positions."""
    text = coalesce(quoted_col(text_col), lit(""))
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(WORD_PATTERN), 0).alias("words")
    positions = transform("words", lambda word, pos: when(word.isin(vocabulary), pos))
    return (
        docs.select(*passthrough.columns, words)
        .withColumn("places", array_compact(positions))
        .select(
            *passthrough.aliases,
            monotonically_increasing_id().alias("row"),
            F.size("words").cast("long").alias("n_words"),
            "places",
            transform("places", lambda pos: get("words", pos)).alias("terms"),
        )
    )


def _postings(
    spark: SparkSession, definitions: list[dict], index: DataFrame, rare_words: int
) -> DataFrame:
    """Build postings for key-phrase anchors and rare words, each with its template ``offset``."""
    templates = spark.range(1).select(
        inline(from_json(lit(json.dumps(definitions)), _TEMPLATE_TYPE))
    )
    doc_freqs = (
        index.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log((index.count() + 1) / (coalesce("count", lit(0)) + 0.5))
    words = templates.select("*", posexplode("words").alias("offset", "term"))
    words = words.join(doc_freqs, "term", "left").withColumn("idf", idf)

    # Break IDF ties by offset hash to spread the selected words across the template.
    rarest_first = (desc("idf"), xxhash64("offset"))
    by_template = Window.partitionBy("template")
    words = words.withColumns(
        {
            "rank": row_number().over(by_template.orderBy(*rarest_first)) - 1,
            "top": F.max("idf").over(by_template),
        }
    ).withColumn("rare", (col("rank") < rare_words) & (2 * col("idf") >= col("top")))
    weights = collect_list(when(col("rare"), struct("rank", "idf"))).over(by_template)
    words = words.withColumn("weights", sort_array(weights))

    common_cols = ["term", "offset", "template", "label", "base", "weights"]
    common_cols += [F.size("words").alias("size"), F.size("phrases").alias("n_phrases")]
    common_cols += [(col("phrases")[0]["size"] == F.size("words")).alias("verbatim")]
    anchors = (
        words.select("*", posexplode("phrases").alias("phrase", "span"))
        .withColumn("lead", col("offset") - col("span.at"))
        .filter("lead >= 0 AND lead < span.size")
        .withColumn(
            "best", F.min("rank").over(Window.partitionBy("template", "phrase"))
        )
        .filter("rank = best")
    )
    phrase_words = F.slice("words", col("span.at") + 1, col("span.size")).alias(
        "phrase_words"
    )
    return anchors.select(*common_cols, "phrase", "lead", phrase_words).unionByName(
        words.filter("rare").select(*common_cols, "rank").filter("NOT verbatim"),
        allowMissingColumns=True,
    )


def _find_matches(index: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Find and score every position where all key phrases of a template match."""
    hits = index.select(
        "row", "places", "terms", posexplode("terms").alias("entry", "term")
    )
    # Safe to broadcast: the postings have a few rows per template, regardless of corpus size.
    hits = hits.join(broadcast(postings), "term")

    first = col("entry") - col("lead")
    size = F.size("phrase_words")
    is_contiguous = get("places", first + size - 1) - get("places", first) == size - 1
    is_phrase_match = when(
        is_contiguous, F.slice("terms", first + 1, size) == col("phrase_words")
    )
    start = (get("places", col("entry")) - col("offset")).cast("long")

    # Use overlapping bands of width 2 * slop so starts up to slop apart share at least one band.
    band = floor(start / slop)
    bands = when(col("verbatim"), array(start)).otherwise(array(band, band + 1))
    votes = hits.filter(col("phrase").isNull() | is_phrase_match).select(
        "row",
        "template",
        when(col("phrase") == 0, start).alias("start"),
        _bit_mask("phrase").alias("phrases"),
        _bit_mask("rank").alias("ranks"),
        bands.alias("bands"),
    )
    band_votes = (
        votes.withColumn("band", explode("bands"))
        .groupBy("row", "template", "band")
        .agg(
            bit_or("phrases").alias("phrases"),
            bit_or("ranks").alias("ranks"),
            F.min("start").alias("start"),
        )
    )
    templates = postings.filter("phrase = 0").drop("term", "offset", "phrase", "rank")
    candidates = band_votes.join(broadcast(templates), "template")
    candidates = candidates.filter("bit_count(phrases) = n_phrases")

    def sum_idf(indicator) -> Column:
        return aggregate(
            "weights", lit(0.0), lambda acc, w: acc + w["idf"] * indicator(w)
        )

    coverage = sum_idf(lambda w: getbit("ranks", w["rank"])) / sum_idf(lambda _: 1)
    score = when(col("verbatim"), 1.0).otherwise(coverage)
    first_word = greatest("start", lit(0)).alias("first_word")
    return (
        candidates.repartition("row")
        .groupBy("row", "template", "label", "base", "size", first_word)
        .agg(F.max(score).alias("score"))
    )


def _bit_mask(name: str) -> Column:
    return expr(f"coalesce(shiftleft(1L, {name}), 0)")
