import numpy as np
import pytest
from pyspark.sql.functions import array_join

from freehold.llm import queries
from freehold.llm.licenses import (
    UNKNOWN,
    fit_license_model,
    find_license_paragraphs,
    scan_licenses,
)
from freehold.llm.linear import SparseMatrix, fit_logistic
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tests.rows import values

# Phrasings that are not in the training data. The copyright holders and the last two licenses are fictional.
HELD_OUT_EXAMPLES = {
    "Our little parser is LICENSED UNDER THE MIT LICENSE; enjoy.": "MIT",
    'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may not use\nthis file otherwise.': "Apache",
    "The game is distributed under the GNU General Public License v3.": "GPL",
    "This library is available under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Server code is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC-SA 2.0.": "CC-BY-NC",
    "Maps are licensed under CC BY 4.0.": "CC-BY",
    "© 2024 Sample Homes. All Rights Reserved.": "proprietary",
    "He has a license to fish and a degree from MIT.": UNKNOWN,
    "All tables were reserved.": UNKNOWN,
    "Licensed under the Teapot Source License, Version 2.0.": UNKNOWN,
    "Released under the Quarry Public License.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_license_model(queries.read(spark, data_dir, "documents"))


def test_held_out_examples_are_classified_by_family_or_as_unknown(spark, model):
    result = scan_licenses(documents(spark, enumerate(HELD_OUT_EXAMPLES)), model)
    assert (
        dict(
            zip(HELD_OUT_EXAMPLES, values(result, "license", by="doc_id"), strict=True)
        )
        == HELD_OUT_EXAMPLES
    )


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    result = find_license_paragraphs(
        documents(spark, [(1, "Plain words.\nMozilla Public License MPL")]), model
    )
    assert values(result, "paragraph", "family", "confirmed") == [(1, "MPL", False)]


def test_edge_case_rows_are_classified_independently(spark, model):
    notice = "Released under the MIT License."
    long_text = max((text or "" for _, text in make_edge_case_rows()), key=len)
    mit_rows = [
        (None, notice),
        (7, f"{long_text} {notice}"),
        (8, notice),
        (8, notice),
        (9, f"{notice}\n" * 3),
    ]
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            *mit_rows,
            (8, "other"),
            (10, f"All rights reserved.\n\n{notice}"),
        ],
    )
    expected = [(doc_id, "") for doc_id, _ in make_edge_case_rows()] + [
        (doc_id, "MIT") for doc_id, _ in mit_rows
    ]
    result = scan_licenses(docs, model).select("doc_id", array_join("licenses", "+"))
    assert_same_rows(result, [*expected, (8, ""), (10, "MIT+proprietary")])


def test_sample_corpus_scan_matches_keyword_search_and_uses_no_python_udfs(
    spark, data_dir, model
):
    docs = queries.read(spark, data_dir, "documents")
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT L",
        "proprietary": "rights reserved",
    }
    expected = [
        [name for name in keywords if keywords[name] in text]
        for text in values(docs, "text", by="doc_id")
    ]
    result = scan_licenses(docs, model)
    assert values(result, "licenses", by="doc_id") == expected and any(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas", "RDD"))


def test_logistic_regression_recovers_class_frequencies():
    labels = np.array([0] * 60 + [1] * 30 + [2] * 10 + [0] * 10 + [1] * 10 + [2] * 80)
    second_half_indicator = SparseMatrix(
        np.arange(100, 200), np.zeros(100, int), np.ones(100), (200, 1)
    )
    weights, intercepts = fit_logistic(
        second_half_indicator, labels, classes=3, penalty=1e-6
    )
    assert np.exp([intercepts, intercepts + weights[0]]) == pytest.approx(
        np.array([[1 / 2, 1 / 6], [1, 8]]), rel=0.05
    )
