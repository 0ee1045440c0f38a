"""Validate churn probabilities and map them to predicted classes and risk levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A probability strictly above the threshold predicts churn.
CHURN_THRESHOLD = 0.5

# Exclusive lower bounds of the risk levels.
MEDIUM_RISK_THRESHOLD = 0.3
HIGH_RISK_THRESHOLD = 0.7


def is_probability(value: Column) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return F.coalesce(value.between(0.0, 1.0), F.lit(False))


def predicts_churn(probability: Column) -> Column:
    """Check whether the probability exceeds the churn threshold."""
    return probability > CHURN_THRESHOLD


def risk_level(
    probability: Column,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Map a valid probability to 'Low', 'Medium' or 'High'."""
    if not 0 <= medium <= high <= 1:
        raise ValueError(
            f"Cut points must rise from 0 to 1, but are {medium} and {high}."
        )
    return (
        F.when(probability > high, "High")
        .when(probability > medium, "Medium")
        .otherwise("Low")
    )
