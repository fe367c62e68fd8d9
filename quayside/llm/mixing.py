"""Resampling a corpus to target domain weights under soft domain assignments.

A document sampled at a given rate contributes ``rate * n_tokens * posterior`` expected tokens to
each domain. The sampling rates are fitted by least squares so that those totals match the targets.

The fit uses projected gradient descent from uniform rates. Each step updates a rate by the dot
product of the document's posteriors with one small vector, then clips it to its bounds. Rates thus
depend only on the posteriors: no per-row state is stored, and each step is one distributed sum.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import Batches, document_id, map_batches
from quayside.llm.domains import predict_domain_posteriors, fit_domain_model
from quayside.operators.lookup import LookupTable
from quayside.workspace import materialize_table

MAX_RATE = 4.0
MAX_STEPS = 40
TOLERANCE = 1e-4

# Line search: each iteration evaluates all these step sizes in one pass and picks the best.
_STEP_SIZES = 2.0 ** np.arange(-2, 12, 0.5)
_MIN_IMPROVEMENT = 0.01

log = logging.getLogger(__name__)


class Mixture(NamedTuple):
    """Fitted sampling rates, with ``target`` and ``expected`` token counts per domain."""

    domains: tuple[str, ...]
    target: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Return the sampling rate for each row of ``posteriors``."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = (rates + posteriors @ step).clip(0, self.max_rate)
        return rates


def plan_mixture(
    docs_df: DataFrame,
    labels_df: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Train a domain model on ``labels_df``, fit the rates, and sample each document's copy count.

    Returns ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` for every row,
    including duplicates. Null or empty texts contribute no tokens, and long texts count in full.
    Identical texts get the same rate. Without labels, every row is kept once. Other columns are
    ignored, and empty input returns no rows.
    """
    posteriors_df = materialize_table(
        predict_domain_posteriors(docs_df, fit_domain_model(docs_df, labels_df))
    )
    return sample_copy_counts(
        posteriors_df, fit_mixture(posteriors_df, weights, total_tokens, max_rate), seed
    )


def resample(docs_df: DataFrame, copy_counts_df: DataFrame) -> DataFrame:
    """Repeat each row of ``docs_df`` by the maximum ``n_copies`` for its id, defaulting to 1."""
    max_copies_df = copy_counts_df.groupBy("doc_id").agg(
        F.max("n_copies").cast("int").alias("n_copies")
    )
    keyed_df = docs_df.select(document_id(), F.struct("*").alias("row"))
    joined_df = LookupTable(max_copies_df.filter("n_copies != 1"), ["doc_id"]).attach(
        keyed_df, None, "left"
    )
    copies = F.array_repeat(F.lit(True), F.coalesce("n_copies", F.lit(1)))
    return joined_df.select("row", F.explode(copies)).select("row.*")


def fit_mixture(
    posteriors_df: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] from every row's ``n_tokens`` and ``posteriors``.

    Domains missing from ``weights`` get a target of zero. Weights of domains absent from the corpus
    are redistributed to the others; if all are absent, the corpus keeps its existing proportions.
    ``total_tokens`` defaults to the corpus size, or less if a domain can't reach its target at
    ``max_rate``. Infeasible targets are approximated as closely as possible, with a warning. Nulls
    count as zero. The input is scanned once per step, so it should be materialized.
    """
    by_domain = posteriors_df.select("n_tokens", F.explode("posteriors")).groupBy("key")
    domain_sizes = (
        by_domain.agg(F.expr("sum(n_tokens * value) AS size"))
        .filter("size > 0")
        .collect()
    )
    if not domain_sizes:
        return Mixture((), np.zeros(0), np.zeros(0), min(1.0, max_rate), max_rate)
    domains, available_tokens = zip(*sorted(domain_sizes))
    available_tokens = np.array(available_tokens)
    target = _compute_target_tokens(
        available_tokens,
        [weights.get(name, 0) for name in domains],
        total_tokens,
        max_rate,
    )
    initial_rate = min(target.sum() / available_tokens.sum(), max_rate)
    mixture = Mixture(
        domains, target, initial_rate * available_tokens, initial_rate, max_rate
    )

    features_df = posteriors_df.select(
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), _posterior_array(domains)
    )
    # Weight errors by the inverse Gram matrix so small and overlapping domains converge as quickly.
    preconditioner = np.linalg.pinv(
        _gram_matrix(features_df, len(domains)), 1e-9, hermitian=True
    )

    def loss(expected: np.ndarray) -> np.ndarray:
        return ((target - expected) @ preconditioner * (target - expected)).sum(-1)

    while np.abs(target - mixture.expected).max() > TOLERANCE * target.sum():
        trial_steps = np.outer(
            _STEP_SIZES, preconditioner @ (target - mixture.expected)
        )
        trial_tokens = _expected_tokens(features_df, mixture, trial_steps)
        best = loss(trial_tokens).argmin()
        has_stalled = loss(trial_tokens[best]) >= (1 - _MIN_IMPROVEMENT) * loss(
            mixture.expected
        )
        if has_stalled or len(mixture.steps) == max_steps:
            log.warning(
                "%s get %s tokens instead of %s", domains, mixture.expected, target
            )
            break
        mixture = mixture._replace(
            expected=trial_tokens[best], steps=(*mixture.steps, trial_steps[best])
        )
    return mixture


def sample_copy_counts(
    posteriors_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``rate`` and ``n_copies``, its unbiased stochastic rounding.

    Rounding uses a hash of ``doc_id`` and ``seed``, so retries and duplicates get the same count.
    """

    @F.arrow_udf("double")
    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(
            mixture.rates(_posterior_matrix(posteriors, len(mixture.domains)))
        )

    uniform_sample = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / (
        1 << 53
    )
    rates_df = posteriors_df.withColumn(
        "rate", compute_rates(_posterior_array(mixture.domains))
    )
    return rates_df.withColumn("n_copies", F.floor(F.col("rate") + uniform_sample))


def _compute_target_tokens(
    available_tokens: np.ndarray,
    weights: Sequence[float],
    total_tokens: float | None,
    max_rate: float,
) -> np.ndarray:
    if min(weights) < 0 or max_rate <= 0:
        raise ValueError(
            "weights can't be negative, and the greatest rate must be positive"
        )
    fractions = np.array(weights, float) if any(weights) else available_tokens
    fractions = fractions / fractions.sum()
    if total_tokens is None:
        total_tokens = min(
            available_tokens.sum(),
            *(max_rate * available_tokens[fractions > 0] / fractions[fractions > 0]),
        )
    return fractions * total_tokens


def _posterior_array(domains: Sequence[str]) -> Column:
    """Convert the ``posteriors`` map to an array in the order of ``domains``."""
    values = (F.coalesce(F.col("posteriors")[name], F.lit(0.0)) for name in domains)
    return F.array(*values).cast("array<double>").alias("shares")


def _posterior_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), n_domains)


def _gram_matrix(features_df: DataFrame, n_domains: int) -> np.ndarray:
    return _weighted_token_totals(features_df, lambda posteriors: posteriors, n_domains)


def _expected_tokens(
    features_df: DataFrame, mixture: Mixture, trial_steps: np.ndarray
) -> np.ndarray:
    """Compute the expected tokens per domain for each trial step."""

    def compute_trial_rates(posteriors: np.ndarray) -> np.ndarray:
        return (mixture.rates(posteriors)[:, None] + posteriors @ trial_steps.T).clip(
            0, mixture.max_rate
        )

    return _weighted_token_totals(
        features_df, compute_trial_rates, len(mixture.domains)
    )


def _weighted_token_totals(
    features_df: DataFrame,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    n_domains: int,
) -> np.ndarray:
    """Sum weighted tokens per domain for each column of row weights returned by ``weight_fn``."""

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            posteriors = _posterior_matrix(batch["shares"], n_domains)
            sums = (weight_fn(posteriors).T * batch["n_tokens"].to_numpy()) @ posteriors
            yield {"cell": np.arange(sums.size), "tokens": sums.ravel()}

    totals_df = (
        map_batches(features_df, compute_partial_sums, "cell int, tokens double")
        .groupBy("cell")
        .sum("tokens")
    )
    return np.array([tokens for _, tokens in sorted(totals_df.collect())]).reshape(
        -1, n_domains
    )
