"""Formulas for deriving proxy labels from cluster means and risk decisions from probabilities."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscore.functions.expressions import as_column

DECISION_THRESHOLD = 0.5
PUBLISHED_DECIMALS = 4


class RiskWeights(NamedTuple):
    """Weights of the recency, frequency and monetary terms in a cluster's risk score."""

    recency: float = 0.3
    frequency: float = 0.4
    monetary: float = 0.3


DEFAULT_WEIGHTS = RiskWeights()


def disengagement_score(
    recency: Column,
    frequency: Column,
    monetary: Column,
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> Column:
    """Score unscaled RFM means; higher is riskier. Return infinity if ``frequency`` or ``monetary`` is zero."""
    score = (
        weights.recency * recency
        + weights.frequency / frequency
        + weights.monetary / monetary
    )
    return F.when((frequency == 0) | (monetary == 0), float("inf")).otherwise(score)


def is_flagged(
    probability: Column | str, threshold: Column | float = DECISION_THRESHOLD
) -> Column:
    """Return whether the unrounded probability is strictly greater than the threshold."""
    return as_column(probability) > threshold


def decision_columns(probability: Column | str) -> list[Column]:
    """Return the ``risk_probability`` and ``is_high_risk`` output columns. The threshold is applied before rounding."""
    return [
        F.round(probability, PUBLISHED_DECIMALS).alias("risk_probability"),
        is_flagged(probability).alias("is_high_risk"),
    ]
