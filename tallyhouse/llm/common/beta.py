"""Column expressions for the beta distribution and exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    transform,
    when,
)

from tallyhouse.llm.common.columns import bind_once

_STIRLING_SHIFT = 10


def beta_cdf(x: Column, alpha: Column, beta: Column) -> Column:
    """Return the CDF of Beta(alpha, beta) at x, for x strictly between 0 and 1."""
    # The continued fraction converges quickly only below the mean, so use the symmetry relation above it.
    return when(
        x < (alpha + 1) / (alpha + beta + 2),
        _regularized_incomplete_beta(x, alpha, beta),
    ).otherwise(1 - _regularized_incomplete_beta(1 - x, beta, alpha))


def beta_quantile(
    probability: float, alpha: Column, beta: Column, places: int = 9
) -> Column:
    """Compute the Beta(alpha, beta) quantile at `probability` by bisection, to `places` decimal places."""

    def bisect_step(x: Column, iteration: Column) -> Column:
        return x + when(beta_cdf(x, alpha, beta) < probability, 1).otherwise(
            -1
        ) * F.pow(0.5, iteration + 1)

    return aggregate(
        sequence(lit(1), lit(math.ceil(places * math.log2(10)))), lit(0.5), bisect_step
    )


def binomial_cdf(successes: Column, trials: Column, success_rate: float) -> Column:
    """Return the probability of at most `successes` successes in `trials` independent trials."""
    return when(
        successes < trials,
        beta_cdf(lit(1 - success_rate), trials - successes, successes + 1),
    ).otherwise(1.0)


def binomial_upper_bound(
    successes: Column, trials: Column, significance: float
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound on the success rate, at confidence `1 - significance`."""
    return when(
        successes < trials,
        beta_quantile(1 - significance, successes + 1, trials - successes),
    ).otherwise(1.0)


def _regularized_incomplete_beta(x: Column, alpha: Column, beta: Column) -> Column:
    """Compute the regularized incomplete beta function by backward evaluation of its continued fraction."""

    def evaluate(args: Column) -> Column:
        x, a, b = (args[i] for i in range(3))

        def apply_terms(acc: Column, m: Column) -> Column:
            denominator_base = a + 2 * m
            odd_term = (
                (a + m) * (a + b + m) * x / (denominator_base * (denominator_base + 1))
            )
            even_term = (
                (m + 1)
                * (b - m - 1)
                * x
                / ((denominator_base + 1) * (denominator_base + 2))
            )
            return 1 - odd_term / (1 + even_term / acc)

        num_terms = (30 + 2 * sqrt(least(a, b))).cast("int")
        fraction = aggregate(sequence(num_terms, lit(0)), lit(1.0), apply_terms)
        log_beta = bind_once(
            transform(array(a, b, a + b), _log_gamma),
            lambda logs: logs[0] + logs[1] - logs[2],
        )
        return exp(a * log(x) + b * log1p(-x) - log_beta) / (a * fraction)

    return bind_once(array(x, alpha, beta).cast("array<double>"), evaluate)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument for accuracy to ten decimal places."""
    z = x + _STIRLING_SHIFT
    series = (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z
    )
    return aggregate(
        sequence(lit(0), lit(_STIRLING_SHIFT - 1)),
        series,
        lambda acc, k: acc - log(x + k),
    )
