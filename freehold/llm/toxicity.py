"""Toxicity scoring with a classifier chain (Read et al., 2009).

Categories are predicted sequentially by logistic regression models over bag-of-words features. Each model
also takes the probabilities of the preceding categories as features. Training uses out-of-fold predictions
for these, so later models weight them by how well they generalise to unseen texts. The chain is fitted on a
bounded sample of labelled rows, then scores every document in a single pass without a shuffle.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from freehold.llm.corpus import bounded_sample, doc_id, each, utf8_bytes
from freehold.llm.linear import SparseMatrix, fit_logistic, log_probabilities

_TOKEN_PATTERN = re.compile(r"\w+")
_TEXT_BATCH_SIZE = 1000
# Minimum G-test statistic for a word to be selected as a feature (p = 0.001).
_MIN_SIGNIFICANCE_SCORE = 10.83
_L2_PENALTY = 1.0
# Scale earlier categories' probabilities to match a highly predictive word's log ratio, so they are not over-regularised.
_CHAIN_SCALE = 5.0
# Bottom-k sketch size: texts whose k smallest word hashes match are treated as duplicates or near-duplicates.
_SKETCH_WORDS = 3


class _WordFeatures(NamedTuple):
    """The distinct words of ``size`` texts, stored as parallel arrays of text indices and word hashes."""

    texts: np.ndarray
    hashes: np.ndarray
    size: int

    @classmethod
    def of(cls, hash_lists: pa.Array | pa.ChunkedArray) -> Self:
        text_indices = np.repeat(
            np.arange(len(hash_lists), dtype=np.int32),
            pc.list_value_length(hash_lists).to_numpy(),
        )
        return cls(
            text_indices, pc.list_flatten(hash_lists).to_numpy(), len(hash_lists)
        )

    def subset(self, text_mask: np.ndarray) -> Self:
        word_mask = text_mask[self.texts]
        return _WordFeatures(
            text_mask.cumsum(dtype=np.int32)[self.texts[word_mask]] - 1,
            self.hashes[word_mask],
            int(text_mask.sum()),
        )

    def matrix(self, vocabulary: np.ndarray, values: np.ndarray) -> SparseMatrix:
        columns = (
            pc.index_in(pa.array(self.hashes), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocabulary = columns >= 0
        return SparseMatrix(
            self.texts[in_vocabulary],
            columns[in_vocabulary],
            values[columns[in_vocabulary]],
            (self.size, len(vocabulary)),
        )


class CategoryModel(NamedTuple):
    """Logistic model for one category. ``weights`` has one row per word, followed by one per earlier category."""

    vocabulary: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def predict(self, words: _WordFeatures, earlier: np.ndarray) -> np.ndarray:
        features = words.matrix(self.vocabulary, self.ratios).beside(
            _CHAIN_SCALE * earlier
        )
        return np.exp(
            log_probabilities(features.times(self.weights) + self.intercept)[:, 1]
        )


class ClassifierChain(NamedTuple):
    """A fitted classifier chain returned by ``fit_chain``. Each category's vocabulary is capped at ``max_words``."""

    categories: Sequence[str]
    links: Sequence[CategoryModel]

    def probabilities(self, text: Column) -> Column:
        """Return a struct column with each category's probability for a UTF-8 text."""
        categories = list(self.categories)
        models = list(self.links)

        @arrow_udf(", ".join(f"`{category}` double" for category in categories))
        def chain_probabilities(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(models)))
            for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                batch_slice = slice(start, start + _TEXT_BATCH_SIZE)
                words = _WordFeatures.of(_hash_words(texts[batch_slice]))
                for i, model in enumerate(models):
                    scores[batch_slice, i] = model.predict(
                        words, scores[batch_slice, :i]
                    )
            return pa.StructArray.from_arrays(list(scores.T), categories)

        return chain_probabilities(text)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_words: int = 5000,
    num_folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 or boolean column for each of the ``categories``, in chain order.
    A null label excludes the row from that category's training set. If duplicate labels conflict, the
    positive one takes precedence. Labels with a null id or no matching document are ignored. Near-duplicates
    with identical labels are deduplicated, so a frequently copied text cannot inflate the significance of
    its words. A category with no positive examples always gets probability 0.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    binary_labels = [
        (col(category).cast("double") > 0).cast("double") for category in categories
    ]
    max_label_aggs = [F.max(label_col).alias(label_col) for label_col in label_cols]
    deduped_labels_df = (
        labels.select(doc_id(), *binary_labels)
        .toDF("doc_id", *label_cols)
        .groupBy("doc_id")
        .agg(*max_label_aggs)
    )
    sampled_labels_df = bounded_sample(
        deduped_labels_df.join(docs.select(doc_id()), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
    )
    examples = (
        docs.select(doc_id(), utf8_bytes().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .select(
            "doc_id",
            arrow_udf(_hash_words, "array<int>")("text").alias("words"),
            *label_cols,
        )
        .groupBy("doc_id")
        .agg(F.max("words").alias("words"), *max_label_aggs)
        .groupBy(
            xxhash64(F.slice("words", 1, _SKETCH_WORDS)).alias("sketch"), *label_cols
        )
        .agg(F.min("doc_id").alias("doc_id"), min_by("words", "doc_id").alias("words"))
        .withColumn("fold", pmod("sketch", lit(num_folds)))
        .toArrow()
        .sort_by("doc_id")
    )

    words = _WordFeatures.of(examples["words"])
    fold_ids = examples["fold"].to_numpy()
    out_of_fold_scores = np.zeros((words.size, len(categories)))
    models = []
    for i, label_col in enumerate(label_cols):
        truth = examples[label_col].to_numpy()
        earlier = out_of_fold_scores[:, :i]
        is_labelled = ~np.isnan(truth)
        models.append(_fit_link(words, earlier, truth, is_labelled, max_words))
        for holdout_mask in (
            fold_ids == fold_id
            for fold_id in range(num_folds)
            if label_col != label_cols[-1]
        ):
            fold_model = _fit_link(
                words, earlier, truth, is_labelled & ~holdout_mask, max_words
            )
            out_of_fold_scores[holdout_mask, i] = fold_model.predict(
                words.subset(holdout_mask), earlier[holdout_mask]
            )
    return ClassifierChain(tuple(categories), models)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``doc_id``, a ``<category>_probability`` per category and a ``toxic`` flag for every row.

    A row is toxic if its probability exceeds ``threshold`` for any of ``reject_categories`` (all categories
    by default). Texts are never truncated. A null or empty text is scored as having no words. Rows are scored
    independently, including those with null or duplicate ids. Other columns are ignored, and empty input
    returns no rows.
    """
    scores = col("scores")
    return docs.select(
        doc_id(), chain.probabilities(utf8_bytes()).alias("scores")
    ).select(
        "doc_id",
        *(
            scores[category].alias(f"{category}_probability")
            for category in chain.categories
        ),
        _exceeds_threshold(
            scores, reject_categories or chain.categories, threshold
        ).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return docs.filter(
        ~_exceeds_threshold(
            chain.probabilities(utf8_bytes()),
            reject_categories or chain.categories,
            threshold,
        )
    )


def _exceeds_threshold(
    scores: Column, categories: Sequence[str], threshold: float
) -> Column:
    return array_max(array(*(scores[category] for category in categories))) > threshold


def _hash_words(texts: pa.Array) -> pa.Array:
    """Return the sorted 32-bit hashes of each text's distinct lowercased words."""
    word_sets = (
        set(_TOKEN_PATTERN.findall(text.decode(errors="replace").lower()))
        for text in each(texts)
    )
    hash_arrays = (
        np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
        for words in word_sets
    )
    return pa.array(
        [np.sort(hashes).view(np.int32) for hashes in hash_arrays], pa.list_(pa.int32())
    )


def _fit_link(
    words: _WordFeatures,
    earlier: np.ndarray,
    truth: np.ndarray,
    train_mask: np.ndarray,
    max_words: int,
) -> CategoryModel:
    """Fit one category's model on the examples selected by ``train_mask``.

    Each word's feature value is its log-count ratio between the classes (Wang and Manning, 2012), so a long
    benign text does not accumulate a high score. Its weight is the sum of a shared weight and a per-word
    weight, so a rare toxic word still contributes even if it only co-occurred with common ones in training.
    """
    words = words.subset(train_mask)
    earlier = earlier[train_mask]
    is_positive = truth[train_mask] > 0
    if not is_positive.any():
        return CategoryModel(
            np.zeros(0, np.int32),
            np.zeros(0),
            np.zeros((earlier.shape[1], 1)),
            np.array([-np.inf]),
        )
    vocabulary, log_ratios = _select_word_features(words, is_positive, max_words)
    word_matrix = words.matrix(vocabulary, log_ratios)
    log_ratio_sums = word_matrix.times(np.ones((len(vocabulary), 1)))
    features = word_matrix.beside(np.hstack([_CHAIN_SCALE * earlier, log_ratio_sums]))
    weights, intercept = fit_logistic(features, is_positive.astype(int), 2, _L2_PENALTY)
    weights[: len(vocabulary)] += weights[-1]
    return CategoryModel(vocabulary, log_ratios, weights[:-1], intercept)


def _select_word_features(
    words: _WordFeatures, is_positive: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most significant words by G-test and return their hashes and smoothed log-count ratios."""
    vocabulary, doc_counts = np.unique(words.hashes, return_counts=True)
    vocabulary, doc_counts = vocabulary[doc_counts > 1], doc_counts[doc_counts > 1]
    positive_hashes = np.sort(words.hashes[is_positive[words.texts]])
    positive_counts = np.searchsorted(
        positive_hashes, vocabulary, "right"
    ) - np.searchsorted(positive_hashes, vocabulary, "left")
    positive_rate = (len(positive_hashes) + 1) / (len(words.hashes) + 2)
    g_scores = sum(
        2 * count * np.log(np.maximum(count, 1) / (doc_counts * expected_rate))
        for count, expected_rate in (
            (positive_counts, positive_rate),
            (doc_counts - positive_counts, 1 - positive_rate),
        )
    )
    selected = np.flatnonzero(g_scores >= _MIN_SIGNIFICANCE_SCORE)
    selected = selected[np.argsort(-g_scores[selected], kind="stable")[:max_words]]
    return vocabulary[selected], np.log(
        (positive_counts[selected] / positive_rate + 1)
        / ((doc_counts - positive_counts)[selected] / (1 - positive_rate) + 1)
    )
