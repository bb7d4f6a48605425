"""Weak supervision: training a classifier from noisy labeling functions instead of labels (Ratner et al., 2016).

The label model uses expectation-maximisation (EM) to estimate each labeling function's reliability from their
agreements and disagreements across all items. The resulting probabilistic labels train a logistic regression on other
features, which generalizes to items that no labeling function covers. Reliabilities and weights are fitted separately
for each item ``kind``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.storage import interim_tables

NUM_FEATURE_BUCKETS = 1 << 18
# Assume labeling functions are imperfect but better than chance; otherwise the two classes could be swapped.
RELIABILITY_RANGE = (0.6, 0.99)

_SETTLED = 1e-7
_MAX_EM_STEPS = 5000
_GRADIENT_DESCENT_STEPS = 200


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic whose ``vote`` is true, false, or null to abstain. ``trust`` is its prior reliability."""

    name: str
    vote: Column
    trust: float


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for fitting and combining the label model and the classifier.

    ``trust_votes`` is the strength of each labeling function's ``trust`` prior, as a pseudo-count of votes.
    ``unvoted`` is the prior probability that an item is true when all labeling functions abstain. The classifier is
    fitted on at most ``sample_rows`` items with the L2 ``penalty``, and can shift the label model's log-odds by up to
    ``most_shift``: enough to override one weak vote, or to accept an item with no votes.
    """

    trust_votes: float = 50
    unvoted: float = 0.25
    sample_rows: int = 50_000
    penalty: float = 0.01
    most_shift: float = 2.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, from ``counts`` per pattern of ``votes`` (1, -1 or 0).

    Assumes independent errors (Dawid and Skene, 1979) and a uniform class prior.
    """
    reliabilities = priors
    vote_counts = counts @ np.abs(votes)
    for _ in range(_MAX_EM_STEPS):
        posterior = _sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        prev_reliabilities = reliabilities
        reliabilities = np.clip(
            (expected_correct + prior_strength * priors)
            / (vote_counts + prior_strength),
            *RELIABILITY_RANGE,
        )
        if np.abs(reliabilities - prev_reliabilities).max() < _SETTLED:
            break
    return reliabilities


def fit_logistic(
    buckets: np.ndarray, log_odds: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit ``NUM_FEATURE_BUCKETS`` weights from the items' hashed feature ``buckets`` and label ``log_odds``.

    Items are weighted by label confidence, and the two classes are balanced. The sum of an item's feature weights
    therefore excludes the class prior and can be added to the log-odds from its votes.
    """
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    labels = (log_odds > 0).astype(np.int64)
    confidence = np.abs(np.tanh(log_odds / 2))
    sample_weights = confidence / np.maximum(
        2 * np.bincount(labels, confidence)[labels], _SETTLED
    )

    def sum_per_column(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns.ravel(), np.repeat(values, buckets.shape[1]))

    # Nesterov accelerated gradient descent, with per-weight step sizes from an upper bound on the loss curvature.
    step_sizes = 1 / (
        sum_per_column(sample_weights) * buckets.shape[1] / 4 + l2_penalty
    )
    weights = lookahead = np.zeros(len(active_buckets))
    for step in range(_GRADIENT_DESCENT_STEPS):
        gradient = (
            sum_per_column(
                sample_weights * (_sigmoid(lookahead[columns].sum(axis=1)) - labels)
            )
            + l2_penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - step_sizes * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return np.bincount(active_buckets, weights, NUM_FEATURE_BUCKETS)


def _encode_votes(labelers: Sequence[LabelingFunction]) -> Column:
    return array(
        *(zeroifnull(2 * labeler.vote.cast("int") - 1) for labeler in labelers)
    )


def _cells(features: Mapping[str, Column]) -> Column:
    return array(
        *(
            pmod(xxhash64("kind", lit(name), value), NUM_FEATURE_BUCKETS)
            for name, value in features.items()
        )
    )


@dataclass(frozen=True)
class _Scorer:
    """Fitted parameters: ``reliabilities`` per kind, in labeling function order, and the classifier's ``weights``."""

    trust: np.ndarray
    reliabilities: dict[str, np.ndarray]
    weights: np.ndarray
    training: TrainingConfig

    def of_votes(self, kind: str, votes: np.ndarray) -> np.ndarray:
        log_odds = votes @ _logit(self.reliabilities.get(kind, self.trust))
        return np.where(votes.any(axis=1), log_odds, _logit(self.training.unvoted))

    def probabilities(
        self, kinds: pa.Array, votes: pa.Array, buckets: pa.Array
    ) -> pa.Array:
        max_shift = self.training.most_shift
        votes = _to_matrix(votes)
        log_odds = np.clip(
            self.weights[_to_matrix(buckets)].sum(axis=1), -max_shift, max_shift
        )
        for kind in kinds.unique().to_pylist():
            kind_mask = pc.equal(kinds, kind).to_numpy(zero_copy_only=False)
            log_odds[kind_mask] += self.of_votes(kind, votes[kind_mask])
        return pa.array(_sigmoid(log_odds))


@dataclass(frozen=True)
class Classifier:
    """The fitted model returned by ``train``. It can score any items with the same columns as the training data."""

    labelers: Sequence[LabelingFunction]
    features: Mapping[str, Column]
    scorer: _Scorer

    def reliabilities(self, kind: str) -> dict[str, float]:
        estimates = self.scorer.reliabilities.get(kind, self.scorer.trust)
        return {
            labeler.name: float(estimate)
            for labeler, estimate in zip(self.labelers, estimates)
        }

    def probability(self) -> Column:
        """Return the probability that an item is true, given its votes and features."""
        scorer = self.scorer

        def score(kinds: pa.Array, votes: pa.Array, buckets: pa.Array) -> pa.Array:
            return scorer.probabilities(kinds, votes, buckets)

        return arrow_udf(score, "double")(
            "kind", _encode_votes(self.labelers), _cells(self.features)
        )


def train(
    items: DataFrame,
    labelers: Sequence[LabelingFunction],
    features: Mapping[str, Column],
    config: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit the label model and the classifier on ``items``, deduplicated so that repeated rows cannot skew the fit.

    Reliabilities are estimated from all items, using only the counts per kind and vote pattern collected to the
    driver. The classifier is trained on a hash-based stratified sample, with an equal quota per kind and pattern.
    """
    priors = np.array([labeler.trust for labeler in labelers])
    pattern_keys = ["kind", "votes"]
    uniform_hash = shiftrightunsigned(xxhash64(*items.columns), 11) / 2.0**53
    derived_cols = {
        "votes": _encode_votes(labelers),
        "cells": _cells(features),
        "draw": uniform_hash,
    }
    with interim_tables(items.sparkSession) as materialize:
        encoded_df = materialize(
            items.distinct().withColumns(derived_cols).select("kind", *derived_cols)
        )
        counts_df = materialize(encoded_df.groupBy(*pattern_keys).count())
        patterns = counts_df.orderBy(*pattern_keys).toArrow()
        approx_rank = col("draw") * col("count")
        eligible_df = lookup_join(encoded_df, counts_df, pattern_keys).filter(
            approx_rank < config.sample_rows
        )
        sample = eligible_df.orderBy(approx_rank).limit(config.sample_rows).toArrow()

    scorer = _Scorer(priors, {}, np.zeros(NUM_FEATURE_BUCKETS), config)
    for kind in patterns["kind"].unique().to_pylist():
        kind_patterns, kind_sample = (
            table.filter(pc.field("kind") == kind) for table in (patterns, sample)
        )
        votes = _to_matrix(kind_patterns["votes"])
        counts = kind_patterns["count"].to_numpy()
        scorer.reliabilities[kind] = estimate_reliabilities(
            votes, counts, priors, config.trust_votes
        )
        if len(kind_sample):
            log_odds = scorer.of_votes(kind, _to_matrix(kind_sample["votes"]))
            scorer.weights[:] += fit_logistic(
                _to_matrix(kind_sample["cells"]), log_odds, config.penalty
            )
    return Classifier(labelers, features, scorer)
