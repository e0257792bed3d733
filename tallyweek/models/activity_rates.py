"""Beta-binomial model of user activity, fitted at daily granularity so that a short history is enough.

Each user has their own probability of being active on a day, drawn from a beta prior. Updating the prior with a
user's history gives the posterior predictive distribution of their active days in the next week.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tallyweek.functions.dates import DAYS_PER_WEEK

_SHAPE_GRID = np.geomspace(0.02, 50, 120)


@dataclass(frozen=True)
class ActivityRates:
    """Beta prior on users' daily activity probability, parameterised by pseudo-counts of active and idle days."""

    active: float
    idle: float

    @classmethod
    def fit(
        cls, users_by_active_days: Mapping[int, int], num_days: int
    ) -> "ActivityRates":
        """Fit the shape parameters by grid search, with a zero-truncated likelihood as inactive users are unobserved.

        A weak hyperprior centred on the uniform distribution regularises the fit when the data is uninformative.
        """
        alpha, beta = np.meshgrid(_SHAPE_GRID, _SHAPE_GRID)
        log_prob_observed = np.log1p(
            -_beta_binomial_pmf(0, max(num_days, 1), alpha, beta)
        )
        log_posterior = -(np.log(alpha) ** 2 + np.log(beta) ** 2) / 2
        for active_days, num_users in users_by_active_days.items():
            log_posterior += num_users * (
                np.log(_beta_binomial_pmf(active_days, num_days, alpha, beta))
                - log_prob_observed
            )
        return cls(
            float(alpha.flat[log_posterior.argmax()]),
            float(beta.flat[log_posterior.argmax()]),
        )

    def next_week(self, active_days: int, num_days: int) -> list[float]:
        """Return the probabilities of 0 to 7 active days next week, given ``active_days`` out of ``num_days``."""
        alpha = self.active + active_days
        beta = self.idle + num_days - active_days
        return [
            _beta_binomial_pmf(count, DAYS_PER_WEEK, alpha, beta)
            for count in range(DAYS_PER_WEEK + 1)
        ]


def _beta_binomial_pmf[Shape: (float, np.ndarray)](
    k: int, n: int, alpha: Shape, beta: Shape
) -> Shape:
    """Return the beta-binomial probability of being active on ``k`` of ``n`` days."""

    def rising_factorial(start: Shape, num_terms: int) -> Shape:
        return math.prod(start + i for i in range(num_terms))

    return (
        math.comb(n, k)
        * rising_factorial(alpha, k)
        * rising_factorial(beta, n - k)
        / rising_factorial(alpha + beta, n)
    )
