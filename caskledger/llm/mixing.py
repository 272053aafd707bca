"""Resample a corpus to match target domain weights, using soft domain assignments.

A document sampled at rate ``r`` adds ``r * tokens * posterior`` expected tokens to each domain.
Accelerated projected gradient descent finds one non-negative rate per document that minimises the
squared error between these totals and the targets.

Each rate update depends only on the document's posteriors and the latest residual, so rates are not
persisted between steps. Each pass over the narrow posteriors table replays the residual history
and returns one total per domain. Failed tasks can safely be retried.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.domains import DomainClassifier
from caskledger.llm.rows import (
    to_matrix,
    deterministic_uniform,
    to_utf8_bytes,
    unpack_row,
)
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize


@dataclass(frozen=True, eq=False)
class FitHistory:
    """Optimisation history from which any document's sampling rate can be recomputed."""

    available: np.ndarray
    first_rate: float
    max_rate: float
    residuals: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        # This per-document step size prevents overshooting, however imbalanced the domains are.
        step_size = 1 / np.maximum(posteriors @ self.available, 1e-12)
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for step, residual in enumerate(self.residuals):
            momentum = step / (step + 3)
            lookahead_rates = rates + momentum * (rates - prev_rates)
            lookahead_residual = residual + momentum * (
                residual - self.residuals[step - 1]
            )
            updated_rates = lookahead_rates - step_size * (
                posteriors @ lookahead_residual
            )
            prev_rates = rates
            rates = np.clip(updated_rates, 0, self.max_rate)
        return rates


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    classifier: DomainClassifier
    descent: FitHistory
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    highest_rate: float

    def assign(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``tokens``, ``posteriors``, the most probable ``domain``, ``rate`` and ``copies``.

        ``copies`` is the rate, stochastically rounded using a hash of the id, text and seed, so
        duplicate rows get the same count. Null or blank text has no tokens and a rate of 0.
        """
        rate_struct = _sampling_rate_column(self.classifier, self.descent).alias(
            "rated"
        )
        rate = F.col("rated.rate")
        posteriors = F.col("rated.posteriors")
        top_domain_index = F.array_position(posteriors, F.array_max(posteriors)).cast(
            "int"
        )
        return unpack_row(
            docs.select(F.struct("*").alias("row"), rate_struct),
            tokens=F.col("rated.tokens"),
            posteriors=posteriors,
            domain=F.element_at(F.lit(list(self.classifier.domains)), top_domain_index),
            rate=rate,
            copies=F.floor(
                rate + deterministic_uniform(F.lit(seed), "row.doc_id", "row.text")
            ),
        )

    def draw(
        self, docs: DataFrame, seed: int = 0, copies_per_batch: int = 64
    ) -> DataFrame:
        """Return the mixed corpus: each ``assign`` row repeated ``copies`` times, numbered by ``copy``.

        Documents from a rare domain may be heavily oversampled. To avoid skew, copies are generated
        in batches, which are repartitioned if any document needs more than one batch.
        """
        copies = F.col("copies")
        batch_start = F.col("copy")
        batch_starts = F.when(
            copies > 0, F.sequence(F.lit(1), copies, F.lit(copies_per_batch))
        )
        batches = self.assign(docs, seed).withColumn("copy", F.explode(batch_starts))
        if self.highest_rate > copies_per_batch:
            batches = batches.repartition(get_shuffle_partitions(docs))
        copy_numbers = F.sequence(
            batch_start, F.least(batch_start + copies_per_batch - 1, copies)
        )
        return batches.withColumn("copy", F.explode(copy_numbers))


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates that allocate ``total_tokens`` (default: the corpus size) by ``weights``.

    Domains missing from ``weights`` get a target of zero. The weight of a domain with no available
    tokens is redistributed to the others. Fitting stops when the error, relative to the token
    budget, is within ``tolerance``, or when the totals plateau because the targets are infeasible.
    Check ``expected_tokens`` to distinguish the two cases.
    """
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    if (
        (target_weights < 0).any()
        or not target_weights.any()
        or weights.keys() - set(classifier.domains)
    ):
        raise ValueError(
            "weights must name known domains and be non-negative, not all zero"
        )
    unit_rate_history = FitHistory(
        np.ones(len(target_weights)), first_rate=1.0, max_rate=1.0
    )
    scored_docs = materialize(
        docs.select(
            _sampling_rate_column(classifier, unit_rate_history).alias("of")
        ).select("of.*")
    )
    available, _ = _evaluate_rates(scored_docs, unit_rate_history)

    token_budget = available.sum() if total_tokens is None else total_tokens
    target_weights *= available > 0
    targets = token_budget * target_weights / (target_weights.sum() or 1)
    history = FitHistory(
        available, min(max_rate, token_budget / (available.sum() or 1)), max_rate
    )
    expected, highest_rate, max_delta = (
        available * history.first_rate,
        history.first_rate,
        math.inf,
    )
    for _ in range(max_steps):
        if (
            min(np.abs(expected - targets).max(), 10 * max_delta)
            <= tolerance * token_budget
        ):
            break
        history = replace(history, residuals=(*history.residuals, expected - targets))
        prev_expected, (expected, highest_rate) = expected, _evaluate_rates(
            scored_docs, history
        )
        max_delta = np.abs(expected - prev_expected).max()
    tokens_by_domain = (
        dict(zip(classifier.domains, totals.tolist())) for totals in (targets, expected)
    )
    return Mixture(classifier, history, *tokens_by_domain, highest_rate)


def _sampling_rate_column(classifier: DomainClassifier, history: FitHistory) -> Column:
    """Return a struct of ``tokens`` (word count), ``posteriors`` and ``rate`` for ``text``."""

    @F.arrow_udf("struct<tokens: long, posteriors: array<double>, rate: double>")
    def compute_rates(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        token_counts = np.array([len(text.split()) for text in texts], np.int64)
        posteriors = classifier.posteriors(texts)
        fields = (
            token_counts,
            list(posteriors),
            history.rates(posteriors) * (token_counts > 0),
        )
        return pa.StructArray.from_arrays(fields, ["tokens", "posteriors", "rate"])

    return compute_rates(to_utf8_bytes())


def _evaluate_rates(
    scored_docs: DataFrame, history: FitHistory
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain at the current rates, and the highest rate."""
    num_domains = len(history.available)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"], num_domains)
            rates = history.rates(posteriors)
            sampled_tokens = rates * batch["tokens"].to_numpy()
            yield pa.record_batch(
                {
                    "tokens": [sampled_tokens @ posteriors],
                    "rate": [rates.max(initial=0)],
                }
            )

    partial_sums = scored_docs.filter("tokens > 0").mapInArrow(
        compute_partial_sums, "tokens array<double>, rate double"
    )
    totals = [F.sum(F.col("tokens")[i]) for i in range(num_domains)]
    *expected_tokens, highest_rate = partial_sums.agg(
        *map(F.zeroifnull, [*totals, F.max("rate")])
    ).first()
    return np.array(expected_tokens), highest_rate
