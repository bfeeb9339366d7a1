"""License notice detection with a trained paragraph classifier.

A logistic regression over word unigrams and bigrams gives each paragraph a probability for every license
family and for ``unknown``, calibrated on a holdout set. A predicted family is confirmed if the paragraph
also contains most of one of that family's templates. The scan uses only the DataFrame API: n-grams are
joined to a broadcast table of weights, so only the few that have a weight are shuffled.
"""

import json
import random
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from freehold.llm import license_texts
from freehold.llm.corpus import ROW_KEY, bounded_sample, row_key, text_or_empty
from freehold.llm.linear import SparseMatrix, fit_logistic, log_loss, minimize
from freehold.operators.execution import store
from freehold.operators.joins import lookup

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at a newline after a complete sentence. Other newlines are line wraps.
_PARAGRAPH_END_PATTERN = r"\n(?:[^\S\n]*\n|(?<=[.!?]\r?\n))\s*"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_PARAGRAPH_KEY = (*ROW_KEY, "paragraph")

# N-grams in more than this fraction of background paragraphs are uninformative and dropped from the vocabulary.
_COMMON_SHARE = 0.01
# A sampled paragraph containing this fraction of a template may be a notice, so it is not used as a negative.
_SUSPECT_SHARE = 0.6
_VARIANTS_PER_TEMPLATE = 8
_HOLDOUT_FRACTION = 0.25
_L2_PENALTY = 0.05


class LicenseModel(NamedTuple):
    """A fitted license classifier. Its size is bounded by its vocabulary, regardless of corpus size."""

    families: list[str]
    intercepts: list[float]
    weights: dict[int, list[float]]
    templates: dict[str, list[dict]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``confidence``, ``licenses`` and ``notices`` for every input row.

    ``notices`` holds the document's results from ``find_license_paragraphs``, ``licenses`` the confirmed
    families among them, and ``license`` the most probable of those, with ties going to the name that sorts
    last. If none is confirmed, as for null or empty text, ``license`` is ``unknown`` and ``confidence`` is
    null. Every paragraph is scanned, regardless of text length. Rows with null or duplicate ids are each
    classified by their own text. Other columns are ignored, and empty input returns no rows.
    """
    notice = struct(
        "paragraph", "family", "probability", "template", "overlap", "confirmed"
    )
    findings = (
        find_license_paragraphs(docs, model, min_probability, min_overlap)
        .groupBy(*ROW_KEY)
        .agg(
            F.max(when(col("confirmed"), struct("probability", "family"))).alias(
                "best"
            ),
            sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
                "licenses"
            ),
            sort_array(collect_list(notice)).alias("notices"),
        )
    )
    return lookup(docs.select(*row_key()), findings, ROW_KEY).select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        col("best.probability").alias("confidence"),
        *(coalesce(name, array()).alias(name) for name in ("licenses", "notices")),
    )


def find_license_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
) -> DataFrame:
    """Return the paragraphs, indexed from 0, whose predicted ``family`` reaches ``min_probability``.

    ``overlap`` is the largest fraction of any ``template`` of that family found in the paragraph, and the
    prediction is ``confirmed`` if it is at least ``min_overlap``. Paragraphs with no n-gram in the model's
    vocabulary are treated as unknown.
    """
    spark = docs.sparkSession
    weights = broadcast(
        _create_small_table(
            spark, list(model.weights.items()), "gram bigint, weights array<double>"
        )
    )
    template_schema = (
        "family string, templates array<struct<template: string, grams: array<bigint>>>"
    )
    templates = broadcast(
        _create_small_table(spark, list(model.templates.items()), template_schema)
    )

    scores = [
        F.sum(col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    scored = (
        _hash_ngrams(_split_paragraphs(docs), _PARAGRAPH_KEY)
        .join(weights, "gram", "left_semi")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(collect_set("gram").alias("grams"))
        .select(*_PARAGRAPH_KEY, explode("grams").alias("gram"))
        .join(weights, "gram")
        .groupBy(*_PARAGRAPH_KEY)
        .agg(array(*scores).alias("scores"), collect_list("gram").alias("grams"))
        .withColumn("top", array_max("scores"))
    )
    normalizer = aggregate(
        "scores", exp(-col("top")), lambda acc, score: acc + exp(score - col("top"))
    )
    family = element_at(
        lit(model.families), array_position("scores", col("top")).cast("int")
    )
    # Round to mask floating-point differences caused by summation order.
    predictions = scored.withColumns(
        {"family": family, "probability": F.round(1 / normalizer, 9)}
    )
    overlaps = transform(
        "templates",
        lambda candidate: struct(
            (
                size(array_intersect(candidate.grams, "grams")) / size(candidate.grams)
            ).alias("overlap"),
            candidate.template.alias("template"),
        ),
    )
    return (
        predictions.filter(col("probability") >= min_probability)
        .join(templates, "family", "left")
        .withColumn("nearest", array_max(overlaps))
        .select(
            *_PARAGRAPH_KEY,
            "family",
            "probability",
            "nearest.template",
            "nearest.overlap",
        )
        .withColumn("confirmed", coalesce(col("overlap") >= min_overlap, lit(False)))
    )


def fit_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_examples: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on ``templates``, (family, notice) pairs that default to those of common licenses.

    Positive examples are the templates, augmented by adding and dropping words. The ``unknown`` class is
    trained on built-in negative examples and on one paragraph from each of at most ``max_examples`` ``docs``.
    """
    templates = templates or license_texts.templates()
    families = sorted({family for family, _ in templates})
    rng = random.Random(seed)
    labeled = [
        *templates,
        *((UNKNOWN, negative) for negative in license_texts.build_negative_examples()),
    ]
    labeled += [
        (family, _augment_text(text, rng))
        for family, text in labeled
        for _ in range(_VARIANTS_PER_TEMPLATE)
    ]
    indexed_texts = [(key, text) for key, (_, text) in enumerate(labeled)]
    examples = _collect_ngram_sets(
        _create_small_table(docs.sparkSession, indexed_texts, "key int, text string")
    )
    template_ngrams = examples[: len(templates)]

    background = [
        ngrams
        for ngrams in _collect_ngram_sets(_sample_paragraphs(docs, max_examples))
        if all(
            len(ngrams & template) < _SUSPECT_SHARE * len(template)
            for template in template_ngrams
        )
    ]
    vocabulary = set().union(*examples)
    ngram_counts = Counter(
        ngram for ngrams in background for ngram in ngrams & vocabulary
    )
    vocabulary -= {
        ngram
        for ngram, count in ngram_counts.items()
        if count > max(_COMMON_SHARE * len(background), 5)
    }

    class_ids = {family: i for i, family in enumerate([UNKNOWN, *families])}
    labels = np.array(
        [class_ids[family] for family, _ in labeled] + [0] * len(background)
    )
    is_holdout = np.array(
        [
            i >= len(templates) and rng.random() < _HOLDOUT_FRACTION
            for i in range(len(labels))
        ]
    )
    weights, intercepts = _fit_calibrated(
        examples + background, sorted(vocabulary), labels, is_holdout, len(class_ids)
    )

    by_family = {family: [] for family in families}
    for (family, text), ngrams in zip(templates, template_ngrams, strict=True):
        if ngrams & vocabulary:
            by_family[family].append(
                {"template": text, "grams": sorted(ngrams & vocabulary)}
            )
    return LicenseModel(
        families,
        intercepts.tolist(),
        dict(zip(sorted(vocabulary), weights.tolist())),
        by_family,
    )


def _fit_calibrated(
    examples: list[set[int]],
    vocabulary: list[int],
    labels: np.ndarray,
    is_holdout: np.ndarray,
    num_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the training split, then calibrate the scores' scale and bias against ``unknown`` on the holdout."""
    feature_index = {ngram: i for i, ngram in enumerate(vocabulary)}

    def build_features(mask: np.ndarray) -> SparseMatrix:
        rows = [
            sorted(examples[i] & feature_index.keys()) for i in np.flatnonzero(mask)
        ]
        entries = np.array(
            [
                (row, feature_index[ngram])
                for row, ngrams in enumerate(rows)
                for ngram in ngrams
            ]
        ).reshape(-1, 2)
        return SparseMatrix(
            *entries.T.copy(), np.ones(len(entries)), (len(rows), len(feature_index))
        )

    weights, intercepts = fit_logistic(
        build_features(~is_holdout), labels[~is_holdout], num_classes, _L2_PENALTY
    )
    scores = build_features(is_holdout).times(weights) + intercepts
    prior = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(params[0] * scores + params[1], labels[is_holdout])
        deviation = params - prior
        return (
            loss + deviation @ deviation / 2,
            np.array([(errors * scores).sum(), errors.sum()]) + deviation,
        )

    scale, bias = minimize(objective, prior)
    return scale * weights, scale * intercepts + bias


def _augment_text(text: str, rng: random.Random) -> str:
    """Drop about 10% of the words if the text is long, and randomly add a prefix and a suffix."""
    words = text.split()
    retained_words = [word for word in words if len(words) < 12 or rng.random() > 0.1]
    prefix = rng.choices(license_texts.NOTICE_PREFIXES, k=rng.randint(0, 1))
    suffix = rng.choices(license_texts.NOTICE_SUFFIXES, k=rng.randint(0, 1))
    return " ".join(prefix + retained_words + suffix)


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    texts = docs.select(*row_key(), text_or_empty().alias("text"))
    return texts.select(
        *ROW_KEY,
        posexplode(F.split("text", _PARAGRAPH_END_PATTERN)).alias("paragraph", "text"),
    )


def _sample_paragraphs(docs: DataFrame, sample_size: int) -> DataFrame:
    sample = bounded_sample(
        docs.select(*row_key(), text_or_empty().alias("text")), sample_size, *ROW_KEY
    )
    split = sample.select(
        col("text_hash").alias("key"),
        F.split("text", _PARAGRAPH_END_PATTERN).alias("paragraphs"),
    )
    return split.select(
        "key",
        get("paragraphs", pmod("key", size("paragraphs")).cast("int")).alias("text"),
    )


def _hash_ngrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of every lowercased word unigram and bigram in each ``text``."""
    tokenized = texts.select(
        *keys,
        array_remove(F.split(lower("text"), _NON_WORD_PATTERN), "").alias("words"),
    )
    # posexplode_outer keeps Catalyst from splitting the text a second time to check for an empty array.
    words = tokenized.select(
        *keys, "words", posexplode_outer("words").alias("place", "word")
    )
    ngrams = array(xxhash64("word"), xxhash64("word", get("words", col("place") + 1)))
    return words.select(*keys, explode(ngrams).alias("gram"))


def _collect_ngram_sets(texts: DataFrame) -> list[set[int]]:
    """Collect each text's n-gram set to the driver, ordered by ``key``. The input must be bounded in size."""
    rows = (
        _hash_ngrams(texts, ["key"]).groupBy("key").agg(collect_set("gram")).collect()
    )
    return [set(ngrams) for _, ngrams in sorted(rows)]


def _create_small_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Materialize a small table in shared storage without starting Python workers on the executors."""
    column_names = StructType.fromDDL(schema).names
    literal = lit(
        json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    )
    return store(
        spark.range(1, numPartitions=1).select(
            inline(from_json(literal, f"array<struct<{schema}>>"))
        )
    )
