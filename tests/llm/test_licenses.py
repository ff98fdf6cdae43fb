import duckdb
import pyarrow as pa
import pytest

from ratewake.llm.license_templates import TEMPLATES, LicenseTemplate
from ratewake.llm.licenses import scan_licenses
from ratewake.llm.queries import license_labels, read_table
from ratewake.plans.definitions import get_sql_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_data_dir

NOTICES = {
    template.label: template.text for template in TEMPLATES if template.key_phrases
}


def assert_base_columns(result_df, docs_df) -> None:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = pa.table(connection.sql(get_sql_definition("license_phrases")))
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_sample_corpus_matches_sql_definition(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result_df = license_labels(spark, data_dir)
    assert_base_columns(result_df, read_table(spark, data_dir, "documents"))
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.6 <= row.score <= 1 if row.labels else row.score == 0


def test_edge_case_texts_match_sql_definition(spark, tmp_path):
    texts = [
        "CC-BY cc by by cc cc_by",
        "ALL RIGHTS\nRESERVED; general public license: GNU General Public License, version 3",
        "all rights not reserved, cc x by, général public license, cc\xa0by, cc by2, by cc",
        "rights reserved all rights",
        "cc by " * 5_000,
    ]
    documents(spark, texts + EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs_df = read_table(spark, str(tmp_path), "documents")
    assert_base_columns(license_labels(spark, str(tmp_path)), docs_df)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    mit = NOTICES["mit"]
    filler = " ".join(generate_words(1, 50))
    cases = {
        **{
            f"{filler} {text}": [label]
            for label, text in NOTICES.items()
            if "gpl" not in label
        },
        NOTICES["gpl-2.0"]: ["gpl", "gpl-2.0"],
        mit.replace("any person", "any natural or legal person").replace(
            "merge, ", ""
        ): ["mit"],
        mit.replace("free of charge", "for a fee"): [],
        f"free of charge {filler} without restriction": [],
        " ".join(mit.split()[::-1]): [],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
        "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["cc-by-nc-nd"],
        "Creative Commons Attribution Non-Commercial Share Alike": ["cc-by-nc-sa"],
        "Under GPLv3 or GPL v2": ["gpl-2.0", "gpl-3.0"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "mit dem License": [],
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*cases, *(generate_words(n, 9) for n in range(200))])
    )
    results = collect_by_id(scan_licenses(docs_df, keep=docs_df.columns))
    assert [results[doc_id].labels for doc_id in range(len(cases))] == list(
        cases.values()
    )
    notice_match, name_match = results[0].matches
    assert (tuple(notice_match), tuple(name_match)) == (
        (50, "apache-2.0", 1.0),
        (53, "apache-2.0", 1.0),
    )
    assert results[0]["row"] == "mine"


def test_duplicate_rows_empty_table_and_invalid_template(spark):
    docs_df = documents(
        spark, [(None, "cc by"), (None, "cc by"), (1, "cc by"), (1, None)]
    )
    assert sorted(row.n_base for row in scan_licenses(docs_df).collect()) == [
        0,
        1,
        1,
        1,
    ]
    assert scan_licenses(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs_df, [LicenseTemplate("own", "some terms", ["other terms"])])
