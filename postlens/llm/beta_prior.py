"""Empirical Bayes rate estimation: fit a beta prior across groups and shrink each group's rate towards it.

Uses the estimator from J. Kleinman, "Proportions with extraneous variance" (1973).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Bounds on prior strength: at least one trial, and finite even when all groups have the same rate.
WEAKEST, STRONGEST = 1.0, 1e6
_NUM_PASSES = 3


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over true group rates, parameterized by ``mean`` and ``strength`` in trials (alpha + beta)."""

    mean: float = 0.0
    strength: float = WEAKEST

    def shrink(self, events: Column, trials: Column) -> Column:
        """Return a group's posterior mean rate, which approaches its observed rate as trials increase."""
        return (events + self.mean * self.strength) / (trials + self.strength)


def fit_priors(
    groups_df: DataFrame, trials_col: str, event_cols: Sequence[str]
) -> dict[str, BetaPrior]:
    """Fit a prior for each column in ``event_cols``. Expects one row per group, each with at least one trial.

    Strength is estimated from the between-group variance minus the expected sampling variance. The first
    pass weights groups equally; later passes weight each by its precision under the previous prior. This
    keeps a very large group from dominating the fit unless the other groups have similar rates.
    Each pass aggregates over all groups and collects only a few sums to the driver.
    """
    priors = dict.fromkeys(event_cols, BetaPrior(strength=0.0))
    for _ in range(_NUM_PASSES):
        sums = groups_df.agg(
            *(
                _moment_sums(F.col(name), F.col(trials_col), priors[name])
                for name in event_cols
            )
        ).first()
        priors = dict(zip(event_cols, map(_prior_from_sums, sums)))
    return priors


def _moment_sums(events: Column, trials: Column, prior: BetaPrior) -> Column:
    rate = events / trials
    weight = trials / (trials + prior.strength)
    terms = {
        "weight": weight,
        "rate": weight * rate,
        "squared_rate": weight * rate * rate,
        "squared_weight": weight * weight,
        "noise": weight / trials,
        "weighted_noise": weight * weight / trials,
    }
    is_informative = (F.count("*") > 1) & (F.max(trials) > 1)
    return F.struct(
        is_informative.alias("is_informative"),
        *(F.sum(term).alias(name) for name, term in terms.items())
    )


def _prior_from_sums(sums: Row) -> BetaPrior:
    """Estimate the prior, or return a weak one if variance is unidentifiable (one group, or one trial per group)."""
    if sums.weight is None:
        return BetaPrior()
    mean = sums.rate / sums.weight
    if not sums.is_informative or not 0 < mean < 1:
        return BetaPrior(mean)
    observed_dispersion = (sums.squared_rate - mean * sums.rate) / (mean * (1 - mean))
    binomial_dispersion = sums.noise - sums.weighted_noise / sums.weight
    max_dispersion = sums.weight - sums.squared_weight / sums.weight
    correlation = (observed_dispersion - binomial_dispersion) / (
        max_dispersion - binomial_dispersion
    )
    return BetaPrior(mean, max(1 / max(correlation, 1 / (STRONGEST + 1)) - 1, WEAKEST))
