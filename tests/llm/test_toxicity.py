"""Tests for the toxicity classifier chain. The insults and threats used here are made-up words."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from freehold.llm import queries, toxicity
from freehold.llm.toxicity import drop_toxic, fit_chain, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, random_text
from tests.rows import values

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe boolean"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. `severe` means both an insult and a threat, and is null for the second insult."""
    rng, rows, labels = Random(1), [], []
    for doc_id in range(2400):
        insult = rng.choice(["", "", "", "grumbold", "snarfle"])
        threat = rng.choice(["", "", "Zonk!"])
        rows.append(
            (doc_id, f"{random_text(rng, 30)} {insult} {random_text(rng, 5)} {threat}")
        )
        severe = None if insult == "snarfle" else bool(insult and threat)
        labels.append((doc_id, int(bool(insult)), int(bool(threat)), severe))
    edge_case_labels = [
        labels[0],
        (None, 1, 1, True),
        (-5, 1, 1, True),
        (1, None, None, None),
    ]
    return documents(spark, rows + rows[:2]), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(labelled):
    return fit_chain(*labelled, CATEGORIES)


def test_later_classifier_uses_earlier_predictions(spark, chain):
    texts = ["w1 w2", "w1 GRUMBOLD", "zonk w2", "grumbold, zonk", "snarfle zonk"]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), chain)
    probabilities = np.array(
        values(scored_df, *(f"{name}_probability" for name in CATEGORIES), by="doc_id")
    )
    assert (probabilities[:4] > 0.5).tolist() == [
        [0, 0, 0],
        [1, 0, 0],
        [0, 1, 0],
        [1, 1, 1],
    ]
    # The last classifier was not trained on the second insult, so the signal can only come from the first classifier.
    assert probabilities[4, 2] > 3 * probabilities[2, 2]


def test_memorized_labels_do_not_leak_into_later_classifier(spark, monkeypatch):
    rng = Random(2)
    pair_labels = [int(rng.random() < 0.05) for _ in range(600)]
    rows = [
        (doc_id, " ".join(f"pair{doc_id // 2}x{i} own{doc_id}x{i}" for i in range(9)))
        for doc_id in range(1200)
    ]
    labels = spark.createDataFrame(
        [
            (doc_id, pair_labels[doc_id // 2], pair_labels[doc_id // 2], None)
            for doc_id, _ in rows
        ],
        LABELS_SCHEMA,
    )
    monkeypatch.setattr(
        toxicity, "_fit_link", fit_spy := Mock(wraps=toxicity._fit_link)
    )
    chain = fit_chain(documents(spark, rows), labels, CATEGORIES[:2])
    train_predictions = values(
        score_toxicity(documents(spark, rows), chain, ["insult"]), "toxic", by="doc_id"
    )
    assert sum(train_predictions) > 0.7 * 2 * sum(pair_labels)
    chained_features = fit_spy.call_args.args[1]
    assert chained_features.size > 1100 and 0 < chained_features.max() < 0.1


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, chain):
    long_text = random_text(Random(3), 60_000, 50_000)
    toxic_rows = [
        (None, "grumbold"),
        (5, f"{long_text} snarfle"),
        (5, f"{long_text} snarfle"),
    ]
    docs = documents(spark, [*make_edge_case_rows(), (6, long_text), *toxic_rows])
    expected = [(doc_id, False) for doc_id, _ in [*make_edge_case_rows(), (6, "")]] + [
        (doc_id, True) for doc_id, _ in toxic_rows
    ]
    assert_same_rows(score_toxicity(docs, chain).select("doc_id", "toxic"), expected)
    non_toxic_df = drop_toxic(docs, chain)
    assert non_toxic_df.dtypes == docs.dtypes
    assert_same_rows(
        non_toxic_df.select("doc_id", "toxic"),
        [(doc_id, "extra") for doc_id, is_toxic in expected if not is_toxic],
    )


def test_capped_training_sample_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    baseline, repartitioned = (
        fit_chain(df, labels, ["insult"], max_examples=300)
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(baseline.links[0].weights, repartitioned.links[0].weights)


def test_predicts_non_toxic_without_positive_examples(spark, labelled):
    docs, labels = labelled
    for train_labels in (labels.limit(0), labels.filter("insult = 0")):
        scored_df = score_toxicity(
            documents(spark, [(1, "grumbold")]),
            fit_chain(docs, train_labels, ["insult", "severe"]),
        )
        assert_same_rows(scored_df, [(1, 0.0, 0.0, False)])


def test_held_out_sample_meets_recall_and_false_positive_thresholds(spark, data_root):
    docs, labels = (
        queries.read(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    train_labels = labels.filter(~is_held_out).withColumn(
        "low_quality", 1 - col("quality")
    )
    scored_df = score_toxicity(
        docs.filter(is_held_out),
        fit_chain(docs, train_labels, ["low_quality", "toxic"]),
        ["toxic"],
    )
    y_pred, y_true = np.array(
        values(
            scored_df.join(labels.toDF("doc_id", "q", "truth"), "doc_id"),
            "toxic",
            "truth",
        )
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.005
