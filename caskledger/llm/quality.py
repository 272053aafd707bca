"""A quality classifier trained only on trusted positive documents and unlabelled text.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The positive class prior that this risk needs is the best-bin estimate of
Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

Training uses no sampling or model averaging. Features are materialised once, and Spark sums each
loss and its derivatives over that table. Newton's method keeps the number of passes small.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.fitting import sigmoid
from caskledger.llm.rows import to_matrix, apply_per_row, to_utf8_bytes
from caskledger.operators.joins import lookup_join
from caskledger.storage.scratch import materialize, materialize_with_metrics

ACCEPT_THRESHOLD = 0.3

# No feature separates ordinary prose by length or language, as trusted sources often skew on both.
FEATURES = (
    "symbols",
    "capitals",
    "digits",
    "letterless_words",
    "doubled_words",
    "poor_vocabulary",
    "repeated_lines",
    "overlong_words",
)

# Sums use fixed-point integers so that results do not depend on row order or partitioning.
_FIXED_POINT_SCALE = 1 << 36
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_ROWS_PER_SUM = 2048
_L2_PENALTY = 1e-5
# A fit has converged when its next step is predicted to reduce the loss by less than this.
_TOLERANCE = 1e-7
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_PROSE_BYTES = (
    string.ascii_letters + string.digits + string.whitespace + ".,'-"
).encode()
# Non-ASCII bytes count as letters, so that no writing system is penalised.
_BYTE_CLASSES = np.array(
    [
        [
            byte < 128 and byte not in _PROSE_BYTES,
            bytes([byte]).isupper(),
            bytes([byte]).isdigit(),
        ]
        for byte in range(256)
    ],
    float,
)


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier on ``FEATURES``, with the estimated positive class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: str = "text") -> Column:
        """Score how likely a text is to be high quality, from 0 to 1. Null is treated as empty."""
        weights, bias = np.array(self.weights), self.bias

        def score_text(content: bytes) -> float:
            return float(sigmoid(weights @ text_features(content) + bias))

        return apply_per_row(score_text, pa.float64(), to_utf8_bytes(text))


def fit_quality(docs: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Train on all ``docs``, using those with a ``doc_id`` in ``trusted_ids`` as known positives.

    Rows are not deduplicated, and a null id is never trusted. Without any trusted documents, the
    model is untrained and scores every text 0.5.
    """
    corpus = _Corpus.store(docs, trusted_ids)
    if not corpus.trusted:
        return QualityModel((0.0,) * len(FEATURES), 0.0, 0.5)
    folds = (
        replace(corpus, rows=corpus.rows.filter(F.col("half") == fold_id))
        for fold_id in (0, 1)
    )
    rankers = np.array([_fit_trusted_ranker(fold) for fold in folds])
    prior, threshold = _estimate_class_prior(corpus, rankers)
    # The risk is non-convex, so start from a decision boundary that separates the top bin.
    initial_weights = rankers.mean(axis=0)
    initial_weights[-1] -= threshold
    initial_weights *= 2 / max(initial_weights[-1], 0.02)
    *weights, bias = _minimise_risk(corpus, prior, initial_weights).tolist()
    return QualityModel(tuple(weights), bias - float(corpus.middle @ weights), prior)


def text_features(text: bytes) -> list[float]:
    """Compute the ``FEATURES`` of a text, each in [0, 1]. Ratios are smoothed for short texts."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    symbols, capitals, digits = byte_counts @ _BYTE_CLASSES / (len(text) + 4)
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    words_with_letters = len(text.translate(None, _NON_LETTER_BYTES).split())
    return [
        math.sqrt(symbols),
        capitals,
        math.sqrt(digits),
        (len(words) - words_with_letters) / (len(words) + 1),
        sum(map(eq, words, words[1:])) / (len(words) + 1),
        1 - math.log(len(set(words)) + 2) / math.log(len(words) + 2),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        1 - 12 / max(12, byte_counts[:128].sum() / (len(words) + 1)),
    ]


@dataclass(frozen=True)
class _Corpus:
    """A materialised feature table, with document counts and the trusted feature means."""

    rows: DataFrame
    documents: int
    trusted: int
    middle: np.ndarray

    @classmethod
    def store(cls, docs: DataFrame, trusted_ids: DataFrame) -> "_Corpus":
        features = apply_per_row(text_features, pa.list_(pa.float64()), to_utf8_bytes())
        labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
        labelled = lookup_join(
            docs.select("doc_id", features.alias("features")), labels, ["doc_id"]
        )
        scaled = (
            F.floor(F.col("features")[i] * _FIXED_POINT_SCALE)
            for i in range(len(FEATURES))
        )
        sums = (
            F.sum(F.when(F.col("trusted"), value.cast(_INTEGER_DECIMAL_TYPE))).cast(
                "double"
            )
            for value in scaled
        )
        fold_id = F.pmod(F.xxhash64("doc_id"), 2).alias("half")
        labelled = labelled.select(
            "features", F.isnotnull("trusted").alias("trusted"), fold_id
        )
        rows, metrics = materialize_with_metrics(
            labelled.hint("rebalance"),
            documents=F.count("*"),
            trusted=F.count_if("trusted"),
            **dict(zip(FEATURES, sums)),
        )
        feature_means = (
            np.array([metrics[name] or 0 for name in FEATURES])
            / _FIXED_POINT_SCALE
            / max(metrics["trusted"], 1)
        )
        return cls(rows, metrics["documents"], metrics["trusted"], feature_means)

    def means(
        self, loss_fn: Callable, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return mean ``_loss_terms`` for trusted rows as positives and all rows as negatives."""
        feature_means = self.middle

        def sum_loss_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROWS_PER_SUM):
                    rows = batch.slice(start, _ROWS_PER_SUM)
                    centred = (
                        to_matrix(rows["features"], len(feature_means)) - feature_means
                    )
                    samples = np.column_stack([centred, np.ones(len(rows))])
                    positives = samples[rows["trusted"].to_numpy(zero_copy_only=False)]
                    terms = _loss_terms(loss_fn, -positives, weights), _loss_terms(
                        loss_fn, samples, weights
                    )
                    sums = np.ravel(
                        [
                            np.rint(t * _FIXED_POINT_SCALE).astype(np.int64).sum(0)
                            for t in terms
                        ]
                    )
                    yield pa.record_batch({"term": np.arange(len(sums)), "units": sums})

        partial_sums = self.rows.mapInArrow(sum_loss_terms, "term long, units long")
        totals = partial_sums.groupBy("term").agg(
            F.sum(F.col("units").cast(_INTEGER_DECIMAL_TYPE))
        )
        sums = np.zeros((2, 1 + len(weights) + len(weights) ** 2))
        for term_index, scaled_sum in totals.collect():
            sums.flat[term_index] = int(scaled_sum) / _FIXED_POINT_SCALE
        return sums[0] / self.trusted, sums[1] / self.documents


def _loss_terms(
    loss_fn: Callable, samples: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one row per sample containing its loss, gradient and flattened Hessian."""
    loss, slope, curvature = loss_fn((samples * weights).sum(axis=1, keepdims=True))
    hessians = (curvature * samples)[:, :, None] * samples[:, None, :]
    return np.hstack(
        [loss, slope * samples, hessians.reshape(len(samples), len(weights) ** 2)]
    )


def _ridge_terms(strength: float, weights: np.ndarray) -> np.ndarray:
    """Return the L2 penalty and its derivatives, laid out like a row of ``_loss_terms``."""
    return strength * np.hstack(
        [weights @ weights / 2, weights, np.eye(len(weights)).ravel()]
    )


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    scores = sigmoid(margins)
    return np.logaddexp(0, margins), scores, scores * (1 - scores)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
    scores = sigmoid(margins)
    return scores, scores * (1 - scores), scores * (1 - scores) * (1 - 2 * scores)


def _fit_trusted_ranker(fold: _Corpus) -> np.ndarray:
    """Fit a logistic regression of trusted versus all documents, which ranks text by quality."""

    def compute_losses(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Scale by 2 because a fold's sums are divided by the counts of the whole corpus.
        loss = 2 * sum(fold.means(_logistic_loss, weights)) + _ridge_terms(
            100 * _L2_PENALTY, weights
        )
        return loss, np.zeros_like(loss)

    return _minimise_with_newton(compute_losses, np.zeros(len(FEATURES) + 1))


def _estimate_class_prior(corpus: _Corpus, rankers: np.ndarray) -> tuple[float, float]:
    """Return the estimated positive class prior and the score threshold of the top bin.

    The prior is the fraction of all documents in the top bin divided by the fraction of trusted
    ones in it. Every score is tried as the threshold, one range partition at a time, to minimise
    the upper confidence bound of that ratio. Scores are computed out of fold, since a fold's own
    ranker would overfit its trusted documents and underestimate the prior.
    """

    def compute_margin(ranker: np.ndarray) -> Column:
        *weights, bias = ranker.tolist()
        centred = (
            F.col("features")[i] - mean for i, mean in enumerate(corpus.middle.tolist())
        )
        return sum(value * weight for value, weight in zip(centred, weights)) + bias

    score = F.when(F.col("half") == 0, compute_margin(rankers[1])).otherwise(
        compute_margin(rankers[0])
    )
    score_counts = corpus.rows.groupBy(score.alias("rank")).agg(
        F.count_if("trusted").alias("trusted"), F.count("*").alias("documents")
    )
    score_counts = score_counts.repartitionByRange("rank")
    score_counts = materialize(score_counts.withColumn("range", F.spark_partition_id()))
    # Collects only one row per partition.
    partition_totals = sorted(
        score_counts.groupBy("range").sum("trusted", "documents").collect(),
        reverse=True,
    )
    partition_ids, *counts = np.array(partition_totals).T
    cumulative_window = Window.partitionBy("range").orderBy(F.desc("rank"))

    def cumulative_fraction(column: str, partition_counts: np.ndarray) -> Column:
        offsets = np.zeros(partition_ids[0] + 1, np.int64)
        offsets[partition_ids] = np.cumsum(partition_counts) - partition_counts
        return (
            F.get(F.lit(offsets), "range") + F.sum(column).over(cumulative_window)
        ) / int(partition_counts.sum())

    trusted_fraction, overall_fraction = map(
        cumulative_fraction, ("trusted", "documents"), counts
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n)) for n in (corpus.trusted, corpus.documents)
    )
    thresholds = score_counts.select(
        "rank", trusted_fraction.alias("of_trusted"), overall_fraction.alias("of_all")
    )
    inverse_upper_bound = F.col("of_trusted") / (F.col("of_all") + error_bound)
    best = thresholds.agg(
        F.max(F.struct(inverse_upper_bound, "rank", "of_trusted", "of_all"))
    ).first()[0]
    return min(1.0, best["of_all"] / best["of_trusted"]), best["rank"]


def _minimise_risk(
    corpus: _Corpus, prior: float, initial_weights: np.ndarray
) -> np.ndarray:
    """Minimise the sigmoid loss on positives plus that on negatives, clipping the latter at zero.

    Negatives are unlabelled, so their loss is that of all documents minus the positives' share.
    """

    def compute_losses(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positive_risk, unlabelled_risk = corpus.means(_sigmoid_loss, weights)
        negative_risk = unlabelled_risk + prior * positive_risk
        negative_risk[0] -= prior
        return prior * positive_risk + _ridge_terms(_L2_PENALTY, weights), negative_risk

    return _minimise_with_newton(compute_losses, initial_weights)


def _minimise_with_newton(compute_losses: Callable, weights: np.ndarray) -> np.ndarray:
    """Minimise the sum of two losses with damped Newton steps, clipping the second at zero."""
    size = len(weights)
    gradient = slice(1, size + 1)
    hessian = slice(size + 1, None)
    base, clipped = compute_losses(weights)
    damping = _L2_PENALTY
    multiplier = float(clipped[0] > 0)
    while True:
        eigenvalues, eigenvectors = np.linalg.eigh(
            (base + multiplier * clipped)[hessian].reshape(size, size)
        )
        inverse_hessian = eigenvectors / (abs(eigenvalues) + damping) @ eigenvectors.T
        base_step = -inverse_hessian @ base[gradient]
        clipped_step = -inverse_hessian @ clipped[gradient]
        # Apply only as much of the clipped loss's step as is needed to reduce that loss to zero.
        residual = clipped[0] + clipped[gradient] @ base_step
        max_reduction = -clipped[gradient] @ clipped_step
        multiplier = (
            np.clip(residual, 0, max_reduction) / max_reduction
            if max_reduction
            else 0.0
        )
        step = base_step + multiplier * clipped_step
        current_loss = base[0] + max(0, clipped[0])
        predicted_loss = (
            base[0]
            + base[gradient] @ step
            + max(0, clipped[0] + clipped[gradient] @ step)
        )
        if not current_loss - predicted_loss > _TOLERANCE:
            return weights
        new_base, new_clipped = compute_losses(weights + step)
        if (
            new_base[0] + max(0, new_clipped[0])
            < current_loss - (current_loss - predicted_loss) / 10
        ):
            weights = weights + step
            base = new_base
            clipped = new_clipped
            damping = damping / 3
        else:
            damping = max(4 * damping, _L2_PENALTY)
