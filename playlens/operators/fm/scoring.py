"""Scores, loss and gradients computed with joins and aggregations, in time linear in the number of entries.

The weights table is broadcast if it is small. Otherwise it is shuffled, with hot features salted to avoid skew.
Each term is multiplied by the sum of the preceding terms, or of the preceding and following terms. Terms are
never subtracted from a total, which would cause catastrophic cancellation when one term dominates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.logistic import log_loss, sigmoid, signed_label
from playlens.functions.vectors import is_finite
from playlens.operators import skew
from playlens.operators.fm import FACTORS

# On overflow, products are recomputed with both operands divided by this value to preserve the score's sign.
_OVERFLOW_SCALE = 2.0**520


def has_effect(x: Column) -> Column:
    """Return whether an entry's value is finite and non-zero."""
    return is_finite(x) & (x != 0)


def entries(samples: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode samples into ``feature_ix, x`` and ``passthrough_cols``, keeping entries that can affect a score."""
    exploded = samples.select(*passthrough_cols, F.inline("features"))
    return exploded.filter(F.col("feature_ix").isNotNull() & has_effect(F.col("x")))


def scores(samples: DataFrame, weights: DataFrame, factors: int = FACTORS) -> DataFrame:
    """Return each sample's ``sign`` (label), ``n_entries`` (number of contributing entries) and ``score``."""
    by_sample = _compute_terms(samples, weights, factors).groupBy("sample_id", "sign")
    return by_sample.agg(
        F.count("x").cast("int").alias("n_entries"),
        _score(F.sum, factors).alias("score"),
    )


def predict(
    samples: DataFrame, weights: DataFrame, factors: int = FACTORS
) -> DataFrame:
    """Return ``sample_id, is_positive, n_entries, probability`` for every sample."""
    return scores(samples, weights, factors).select(
        "sample_id",
        (F.col("sign") > 0).alias("is_positive"),
        "n_entries",
        sigmoid(F.col("score")).alias("probability"),
    )


def evaluate(
    samples: DataFrame, weights: DataFrame, factors: int = FACTORS
) -> DataFrame:
    """Return a single row with the sample count, positive sample count and mean log-loss."""
    return scores(samples, weights, factors).agg(
        F.count("*").alias("n_samples"),
        F.count_if(F.col("sign") > 0).alias("n_positive"),
        F.avg(log_loss(F.col("sign"), F.col("score"))).alias("logloss"),
    )


def gradient(
    samples: DataFrame, weights: DataFrame, penalty: float, factors: int = FACTORS
) -> DataFrame:
    """Return each feature's sample count, ``n_samples``, and its gradient of the total loss, ``g<f>``.

    Each sample applies the L2 penalty only to the weights of its own features.
    """
    score = _score(
        lambda products: F.sum(products).over(Window.partitionBy("sample_id")), factors
    )
    terms = _with_running_sums(
        _compute_terms(samples, weights, factors),
        "after",
        F.desc("feature_ix"),
        factors,
    )
    scored = terms.withColumn("score", score).withColumn(
        "slope", -F.col("sign") * sigmoid(-F.expr("sign * score"))
    )
    loss_gradients = (
        F.expr(f"sum(slope * x * (before{f} + after{f})) AS pull{f}")
        for f in range(factors)
    )
    per_feature = scored.groupBy("feature_ix").agg(
        F.count("x").alias("n_samples"), *loss_gradients
    )
    joined = weights.join(per_feature, "feature_ix", "left").fillna({"n_samples": 0})
    gradients = (
        f"coalesce(pull{f}, 0D) + {penalty}D * n_samples * weights[{f}] AS g{f}"
        for f in range(factors)
    )
    return joined.selectExpr("feature_ix", "n_samples", *gradients)


def _compute_terms(samples: DataFrame, weights: DataFrame, factors: int) -> DataFrame:
    """Return each entry's ``term<f>`` (x * weight) and exclusive prefix sum ``before<f>``. A null ``x`` is ignored."""
    exploded = samples.select(
        "sample_id", signed_label(F.col("y")).alias("sign"), F.inline_outer("features")
    )
    x = F.when(has_effect(F.col("x")) & F.col("weights").isNotNull(), F.col("x"))
    terms = ((x * F.col("weights")[f]).alias(f"term{f}") for f in range(factors))
    weighted = skew.join_lookup_tables(
        exploded, "sample_id", {"feature_ix": weights}, "left"
    )
    weighted = weighted.select("sample_id", "sign", "feature_ix", x.alias("x"), *terms)
    return _with_running_sums(weighted, "before", F.asc("feature_ix"), factors)


def _with_running_sums(
    terms: DataFrame, prefix: str, order: Column, factors: int
) -> DataFrame:
    window = (
        Window.partitionBy("sample_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        F.coalesce(F.sum(f"term{f}").over(window), F.lit(0.0)).alias(f"{prefix}{f}")
        for f in range(factors)
    )
    return terms.select("*", *sums)


def _score(sum_fn: Callable[[Column], Column], factors: int) -> Column:
    def sum_products(scale: float) -> Column:
        return sum_fn(
            sum(
                (F.col(f"term{f}") * scale) * (F.col(f"before{f}") * scale)
                for f in range(factors)
            )
        )

    score = F.coalesce(sum_products(1.0), F.lit(0.0))
    return F.when(is_finite(score), score).otherwise(
        sum_products(1 / _OVERFLOW_SCALE) * _OVERFLOW_SCALE * _OVERFLOW_SCALE
    )
