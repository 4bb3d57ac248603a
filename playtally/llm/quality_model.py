"""A logistic regression classifier that scores document quality from text features alone."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from playtally.llm.batches import flatten_bytes, map_texts
from playtally.llm.selection import bounded_sample
from playtally.llm.shingles import shingle_set, hash_words

WORD_BUCKETS = 128
REPEAT_WIDTHS = (1, 2, 5)
FEATURES = 256 + WORD_BUCKETS + len(REPEAT_WIDTHS) + 2
MAX_NEWTON_STEPS = 40
FIT_BLOCK_ROWS = 512


class QualityModel(NamedTuple):
    """Feature weights and the log odds of a good document in the training set."""

    weights: np.ndarray
    base_log_odds: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return log P(text | good) - log P(text | bad), which can be added to any prior log odds."""
        return (extract_text_features(texts) * self.weights).sum(
            axis=1
        ) - self.base_log_odds


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 10_000,
    l2_penalty: float = 0.01,
) -> QualityModel:
    """Train the classifier on at most `sample_docs` documents that have a `quality` in `labels`.

    Labels are 1 or 0. Null labels are ignored, and multiple labels for one id are averaged. If
    either class is missing from the sample, the model returns zero evidence for every text.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = broadcast(bounded_sample(valid_labels, sample_docs))

    def featurize(texts: pa.Array) -> list:
        return [[row.tobytes() for row in extract_text_features(texts)]]

    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    featurized_docs = map_texts(
        examples, featurize, "features binary", ["doc_id", "quality"]
    )
    rows = (
        featurized_docs.distinct()
        .orderBy("doc_id", "features")
        .limit(sample_docs)
        .collect()
    )
    targets = np.array([row.quality for row in rows])
    if not 0 < targets.sum() < len(rows):
        return QualityModel(np.zeros(FEATURES), 0.0)
    features = np.array([np.frombuffer(row.features, np.float32) for row in rows])
    base_log_odds = math.log(targets.sum() / (len(rows) - targets.sum()))
    return QualityModel(_fit_logistic(features, targets, l2_penalty), base_log_odds)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    The features are the square roots of byte and hashed word frequencies, n-gram repetition ratios,
    the scaled log word count and an intercept term.
    """
    data, bounds = flatten_bytes(texts)
    features = np.empty((len(texts), FEATURES), np.float32)
    for row, (start, end), words in zip(features, pairwise(bounds), hash_words(texts)):
        repetition_ratios = (_repetition_ratio(words, width) for width in REPEAT_WIDTHS)
        row[:] = np.concatenate(
            [
                _sqrt_frequencies(data[start:end], 256),
                _sqrt_frequencies((words % WORD_BUCKETS).astype(np.intp), WORD_BUCKETS),
                [*repetition_ratios, math.log1p(len(words)) / 10, 1],
            ]
        )
    return features


def _repetition_ratio(words: np.ndarray, width: int) -> float:
    n_shingles = len(words) - width + 1
    return 1 - len(shingle_set(words, width)) / n_shingles if n_shingles > 1 else 0.0


def _sqrt_frequencies(values: np.ndarray, n_bins: int) -> np.ndarray:
    return np.sqrt(np.bincount(values, minlength=n_bins) / max(len(values), 1))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimize the L2-regularized log loss using Newton's method with backtracking line search.

    The feature matrix stays in float32. Only one block at a time is upcast to float64 for the sums.
    """
    block_starts = range(0, len(features), FIT_BLOCK_ROWS)
    blocks = [slice(start, start + FIT_BLOCK_ROWS) for start in block_starts]

    def compute_loss(weights: np.ndarray) -> float:
        logits = np.concatenate([features[block] @ weights for block in blocks])
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for block in blocks:
            rows = features[block].astype(np.float64)
            probabilities = 0.5 + 0.5 * np.tanh(rows @ weights / 2)
            gradient += rows.T @ (probabilities - targets[block])
            rows *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += rows.T @ rows
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
