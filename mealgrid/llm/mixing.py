"""Corpus resampling to target domain weights, with soft domain membership per document.

A document with ``t`` tokens and posterior ``p`` that is sampled at rate ``r`` contributes an expected
``r * t * p[d]`` tokens to domain ``d``. Rates are fitted by projected gradient descent on the squared residuals
between those totals and the targets, subject to ``0 <= r <= max_rate``. Residuals are weighted by the inverse
of the domain overlap matrix, the sum of ``t * p[d] * p[e]``, and a document's step is scaled by ``1 / t``. With
this preconditioning a full step never overshoots, and highly correlated domains do not slow convergence.

Each step is one distributed sum over a narrow table. It updates a rate by the dot product of the posterior
and one coefficient per domain, so these coefficients define all rates and no per-document rate is stored.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.domains import DomainModel
from mealgrid.sources.scratch import WorkTable

# Some of a domain's tokens are in other domains' documents, so the default token budget leaves headroom.
_USABLE_SHARE = 0.95
# Ridge regularisation keeps the overlap matrix invertible when two domains are indistinguishable.
_RIDGE = 0.02


def _sampling_rate(
    posterior: Column, initial_rate: float, steps: list[list[float]], max_rate: float
) -> Column:
    """Compute a document's sampling rate by replaying ``steps``, clipping to ``[0, max_rate]`` after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        new_rate = F.aggregate(
            F.zip_with(posterior, step, lambda prob, delta: prob * delta),
            rate,
            lambda a, b: a + b,
        )
        return F.least(F.greatest(new_rate, F.lit(0.0)), F.lit(float(max_rate)))

    history = F.parse_json(F.lit(json.dumps(steps))).cast("array<array<double>>")
    return F.aggregate(history, F.lit(float(initial_rate)), apply_step)


def _expected_domain_tokens(
    membership_df: DataFrame, rate: Column, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    weighted_df = membership_df.select(
        "posterior", (rate * F.col("tokens")).alias("expected")
    )
    sums = (
        F.expr(f"coalesce(sum(expected * posterior[{domain}]), 0)")
        for domain in range(num_domains)
    )
    return np.array(weighted_df.agg(F.array(*sums)).first()[0], float)


def _domain_overlap_matrix(membership_df: DataFrame, num_domains: int) -> np.ndarray:
    """Compute the pairwise token overlap between domains. Each row sums to its domain's total token count."""
    exploded_df = membership_df.select(
        "*", F.posexplode("posterior").alias("domain", "share")
    )
    sums = F.array(
        *(
            F.expr(f"sum(tokens * share * posterior[{other}])")
            for other in range(num_domains)
        )
    )
    overlap = np.zeros((num_domains, num_domains))
    for domain, row in exploded_df.groupBy("domain").agg(sums).collect():
        overlap[domain] = row
    return overlap


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token counts per domain."""

    model: DomainModel
    start: float
    steps: list[list[float]]
    max_rate: float
    wanted: dict[str, float]
    expected: dict[str, float]

    def rate(self, posterior: Column) -> Column:
        """Return the sampling rate (expected number of copies) for a document with this posterior."""
        return _sampling_rate(posterior, self.start, self.steps, self.max_rate)


def _compute_target_tokens(
    weights: np.ndarray, available: np.ndarray, total: float | None, max_rate: float
) -> np.ndarray:
    weights = np.where(available > 0, weights, 0)
    if not weights.any():
        return weights
    weights = weights / weights.sum()
    if total is None:
        total = min(
            available.sum(),
            _USABLE_SHARE
            * max_rate
            * np.min(available[weights > 0] / weights[weights > 0]),
        )
    return total * weights


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    target_weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 40,
) -> Mixture:
    """Fit sampling rates over ``docs`` so that each domain's expected token share matches ``target_weights``.

    Tokens are words. Unlisted domains get weight 0, and the weights of domains that have tokens are
    normalised to sum to 1. ``total_tokens`` is the token budget: by default the corpus size, reduced if
    ``max_rate`` would keep the scarcest domain below its target. Fitting stops when a step changes the
    expected counts by at most ``tolerance`` times the budget, or after ``max_steps``. The targets may be
    infeasible for the given posteriors, so check ``Mixture.expected`` for the achieved counts. If no
    target domain has tokens, nothing is resampled.
    """
    if (
        max_rate <= 0
        or tolerance <= 0
        or any(weight < 0 for weight in target_weights.values())
    ):
        raise ValueError(
            "max_rate and tolerance must be positive, and no weight may be negative"
        )
    num_domains = len(model.domains)
    membership = WorkTable(
        docs.select(model.membership("text").alias("membership")).select("membership.*")
    )
    overlap = _domain_overlap_matrix(membership.rows, num_domains)
    available = overlap.sum(axis=1)
    weights = np.array(
        [target_weights.get(domain, 0) for domain in model.domains], float
    )
    target_tokens = _compute_target_tokens(weights, available, total_tokens, max_rate)

    initial_rate = min(
        target_tokens.sum() / available.sum() if target_tokens.any() else 1.0, max_rate
    )
    steps, expected, delta = [], initial_rate * available, np.inf
    while (
        target_tokens.any()
        and delta > tolerance * target_tokens.sum()
        and len(steps) < max_steps
    ):
        steps.append(
            np.linalg.solve(
                overlap + np.diag(_RIDGE * available + 1), target_tokens - expected
            ).tolist()
        )
        updated = _expected_domain_tokens(
            membership.rows,
            _sampling_rate(F.col("posterior"), initial_rate, steps, max_rate),
            num_domains,
        )
        expected, delta = updated, np.abs(updated - expected).sum()
    membership.discard()
    target_tokens, expected = (
        dict(zip(model.domains, tokens.tolist()))
        for tokens in (target_tokens, expected)
    )
    return Mixture(model, initial_rate, steps, max_rate, target_tokens, expected)


def _sample_copy_counts(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``tokens``, ``posterior``, ``rate`` and ``copies``."""
    membership_df = docs.select(
        F.struct("*").alias("row"), mixture.model.membership("text").alias("membership")
    )
    rates_df = membership_df.select("row", "membership.*").withColumn(
        "rate", mixture.rate(F.col("posterior"))
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11)
        / 2.0**53
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def with_rates(docs: DataFrame, mixture: Mixture, *, seed: int = 0) -> DataFrame:
    """Add or replace the columns ``tokens``, ``posterior`` (a map keyed by domain), ``rate`` and ``copies``.

    ``copies`` is the rate stochastically rounded using a hash of ``seed``, ``doc_id`` and ``text``, so it is
    unbiased and deterministic. Duplicate rows get the same count. Null or empty text has zero tokens
    and the prior as its posterior. Empty input gives an empty result.
    """
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("tokens", "posterior", "rate", "copies").columns
    ]
    posterior_map = F.map_from_arrays(
        F.lit(list(mixture.model.domains)).cast("array<string>"), "posterior"
    )
    return _sample_copy_counts(docs, mixture, seed).select(
        *input_cols, "tokens", posterior_map.alias("posterior"), "rate", "copies"
    )


def resample(docs: DataFrame, mixture: Mixture, *, seed: int = 0) -> DataFrame:
    """Resample the corpus by emitting each row ``copies`` times (see :func:`with_rates`), keeping all columns."""
    repeated_df = _sample_copy_counts(docs, mixture, seed).select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return repeated_df.select("row.*")
