"""Text classifier that predicts domain probabilities, trained on a labelled table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.fitting import minimise_with_adam, softmax
from caskledger.llm.rows import (
    to_matrix,
    apply_per_row,
    deterministic_uniform,
    to_utf8_bytes,
)

_NUM_FEATURES = 512
_L2_PENALTY = 1e-4


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """Softmax regression on hashed byte bigrams, with one column of ``weights`` per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one row of probabilities over ``domains`` for each full UTF-8 text."""
        logits = [_extract_features(text) @ self.weights + self.bias for text in texts]
        return softmax(np.reshape(logits, (-1, len(self.domains))))


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Iterable[str], examples_per_domain: int = 1000
) -> DomainClassifier:
    """Train a classifier for ``domains`` on the ``text`` and ``domain`` columns.

    Training uses at most ``examples_per_domain`` distinct texts per domain on average, sampled by
    hash from the whole table. Empty texts and rows with a null or unknown domain are ignored.
    Domains without examples get zero probability; with no examples at all, predictions are uniform.
    """
    domains = tuple(domains)
    features, labels = _sample_balanced_examples(
        labelled_df, domains, examples_per_domain
    )
    if not len(labels):
        return DomainClassifier(
            domains, np.zeros((_NUM_FEATURES, len(domains))), np.zeros(len(domains))
        )

    one_hot = np.eye(len(domains))[labels]
    class_counts = one_hot.sum(axis=0)
    sample_weights = 1 / (class_counts[labels, None] * np.count_nonzero(class_counts))
    logit_mask = np.where(class_counts > 0, 0.0, -np.inf)
    feature_mean = (features * sample_weights).sum(axis=0)
    centred = features - feature_mean

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (softmax(centred @ weights + logit_mask) - one_hot) * sample_weights
        return centred.T @ errors + _L2_PENALTY * weights

    weights = minimise_with_adam(
        compute_gradient, np.zeros((_NUM_FEATURES, len(domains))), steps=100, rate=0.3
    )
    return DomainClassifier(domains, weights, logit_mask - feature_mean @ weights)


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of hashed byte bigram frequencies, a vector with unit L2 norm."""
    byte_values = np.frombuffer(text.lower(), np.uint8).astype(np.uint16)
    bigram_hashes = (byte_values[:-1] * 31 + byte_values[1:]) & (_NUM_FEATURES - 1)
    return np.sqrt(
        np.bincount(bigram_hashes, minlength=_NUM_FEATURES) / max(len(bigram_hashes), 1)
    )


def _sample_balanced_examples(
    labelled_df: DataFrame, domains: tuple[str, ...], examples_per_domain: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and label indices of a class-balanced sample."""
    label = (F.array_position(F.lit(list(domains)), F.col("domain")) - 1).cast("int")
    valid_df = labelled_df.select(label.alias("label"), "text").filter(
        "label >= 0 AND text != ''"
    )
    # Safe to collect: one row per domain.
    class_counts = dict(
        valid_df.groupBy("label").agg(F.approx_count_distinct("text")).collect()
    )
    class_count = F.lit([class_counts.get(i, 0) for i in range(len(domains))])[
        F.col("label")
    ]
    sampled_df = valid_df.withColumn(
        "turn", deterministic_uniform("text") * class_count
    ).filter(F.col("turn") < examples_per_domain)
    features = apply_per_row(_extract_features, pa.list_(pa.float64()), to_utf8_bytes())
    examples_df = sampled_df.select(
        "turn", "label", features.alias("profile")
    ).distinct()
    table = (
        examples_df.orderBy("turn", "label")
        .limit(examples_per_domain * len(domains))
        .toArrow()
    )
    return to_matrix(table["profile"], _NUM_FEATURES), table["label"].to_numpy()
