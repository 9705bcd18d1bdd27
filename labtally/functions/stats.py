"""Closed-form statistics on counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wilson_limits(successes: Column, trials: Column, z: float) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion, without continuity correction."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper


def phi_coefficient(
    both: Column, only_a: Column, only_b: Column, neither: Column
) -> Column:
    """Return the phi coefficient of a 2x2 contingency table, or null if a variable is constant.

    Cross products use decimal arithmetic to avoid overflow and rounding error around zero.
    """
    decimal_type = "decimal(18,0)"
    numerator = both.cast(decimal_type) * neither.cast(decimal_type) - only_a.cast(
        decimal_type
    ) * only_b.cast(decimal_type)
    marginal_product_a = (both + only_a).cast("double") * (only_b + neither)
    marginal_product_b = (both + only_b).cast("double") * (only_a + neither)
    return F.try_divide(
        numerator.cast("double"), F.sqrt(marginal_product_a * marginal_product_b)
    )


def log_likelihood_ratio(
    successes: Column, trials: Column, total_successes: Column, total_trials: Column
) -> Column:
    """Return the log-likelihood ratio of separate subset and remainder rates vs. a pooled rate."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcomes = (successes, trials - successes)
        return sum(
            F.zeroifnull(count * F.log(F.try_divide(count, trials)))
            for count in outcomes
        )

    return (
        log_likelihood(successes, trials)
        + log_likelihood(total_successes - successes, total_trials - trials)
        - log_likelihood(total_successes, total_trials)
    )


def logit(probability: Column) -> Column:
    """Return the log odds of a probability strictly between 0 and 1."""
    return F.log(probability / (1 - probability))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability, clipping the input to stay strictly between 0 and 1."""
    clipped = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), log_odds))
    return 1 / (1 + F.exp(-clipped))
