"""Sigmoid and log loss, numerically safe for scores of any magnitude."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities away from 0 and 1 so that one confident misprediction cannot make the loss infinite.
PROBABILITY_CLIP = 1e-15
MAX_LOSS = -math.log(PROBABILITY_CLIP)


def sigmoid(score: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-score))


def signed_label(label: Column) -> Column:
    """Map label 1 to 1 and any other label to -1, so that 0/1 and -1/1 encodings are equivalent."""
    return F.when(label == 1, 1.0).otherwise(-1.0)


def log_loss(sign: Column, score: Column) -> Column:
    """Return the negative log of the clipped probability that ``score`` assigns to the label ``sign``."""
    return F.least(
        F.greatest(F.log1p(F.exp(-sign * score)), F.lit(PROBABILITY_CLIP)),
        F.lit(MAX_LOSS),
    )
