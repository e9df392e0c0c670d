"""Loss functions for predicted probabilities, and metrics derived from the aggregated losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_EPSILON = 1e-15
MIN_LOG_PROBABILITY = -100.0


def summed_log_loss(score: Column, n_rows: Column, n_positives: Column) -> Column:
    """Return the total cross entropy of ``n_rows`` rows with the same score. Scores of 0 and 1 are clipped."""
    clipped = F.least(
        F.greatest(score, F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )
    return -n_positives * F.log(clipped) - (n_rows - n_positives) * F.log(1 - clipped)


def summed_smooth_l1(score: Column, n_rows: Column, n_positives: Column) -> Column:
    """Return the total smooth L1 loss, which for probabilities is half the squared error."""
    return (n_positives * (1 - score) ** 2 + (n_rows - n_positives) * score**2) / 2


def relative_cross_entropy(log_loss: Column, positive_rate: Column) -> Column:
    """Return the percentage improvement over always predicting the positive rate, or null for a single class."""
    entropy = -positive_rate * F.log(positive_rate) - (1 - positive_rate) * F.log(
        1 - positive_rate
    )
    return F.when(
        (positive_rate > 0) & (positive_rate < 1), 100 * (1 - log_loss / entropy)
    )


def negative_log_probability(probability: Column) -> Column:
    """Return -ln(probability), capped so that it is finite for a probability of 0."""
    return -F.greatest(F.log(probability), F.lit(MIN_LOG_PROBABILITY))
