"""Fit one small ridge regression per key in a single aggregation.

The terms of a key's normal equations ``(A + ridge * I) w = b`` are sums, so they are partially aggregated before
the shuffle and the cost of solving is independent of the key's row count. The solver uses symmetric Gaussian
elimination. A is positive semidefinite, so negative pivots are rounding errors; clamping them to zero prevents
division by zero with very large counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum rank to solve with column expressions. Above it, Spark's generated code becomes too large
# for the JVM to compile, and solving in NumPy batches is faster.
MAX_COLUMN_RANK = 5


def fit_ridge_per_key(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    penalty: float,
    *,
    penalty_per_row: bool = False,
    weight: str | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """For each key, fit the vector w that minimises ``penalty * |w|^2 + sum(weight * (target - dot(w, f))^2)``.

    ``f`` is the vector of ``features`` columns; ``target`` and ``weight`` are also column names. If
    ``penalty_per_row`` is set, the penalty is multiplied by the key's row count. ``totals`` maps additional
    output columns to SQL expressions to sum in the same aggregation.

    Returns the key, ``n_rows``, ``vectors`` (w), ``explained`` (the reduction in the objective
    relative to w = 0) and the totals.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, or keys with few rows have no unique solution"
        )
    rank, totals, scale = len(features), totals or {}, f"{weight} * " if weight else ""
    gram_lower = ", ".join(
        f"sum({scale}{features[i]} * {features[j]})"
        for i in range(rank)
        for j in range(i + 1)
    )
    rhs = ", ".join(f"sum({scale}{feature} * {target})" for feature in features)
    agg_exprs = {
        "n_rows": "count(*)",
        "lower_half": f"array({gram_lower})",
        "right_side": f"array({rhs})",
    }
    agg_exprs |= {name: f"sum({term})" for name, term in totals.items()}
    equations = df.groupBy(key).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    ridge = f"{float(penalty)}D * n_rows" if penalty_per_row else f"{float(penalty)}D"
    solve = _solve_in_columns if rank <= MAX_COLUMN_RANK else _solve_in_batches
    return solve(equations, rank, ridge, [key, "n_rows", *totals])


def solve_normal_equations(
    gram_lower: np.ndarray, rhs: np.ndarray, penalties: np.ndarray | float
) -> np.ndarray:
    """Solve a batch of normal equations, with one key per column of the inputs and of the result."""
    rank, n_keys = rhs.shape
    a, w = np.zeros((rank, rank, n_keys)), rhs.copy()
    a[np.tril_indices(rank)] = gram_lower
    for p in range(rank):
        a[p, p] = np.maximum(a[p, p], 0) + penalties
        multipliers = a[p + 1 :, p] / a[p, p]
        for i, multiplier in enumerate(multipliers, p + 1):
            a[i, p + 1 : i + 1] -= multiplier * a[p + 1 : i + 1, p]
        w[p + 1 :] -= multipliers * w[p]
    for p in reversed(range(rank)):
        w[p] = (w[p] - (a[p + 1 :, p] * w[p + 1 :]).sum(axis=0)) / a[p, p]
    return w


def _solve_in_columns(
    equations: DataFrame, rank: int, ridge: str, kept: list[str]
) -> DataFrame:
    """Solve in SQL. ``c<i>_<p>`` is A[i, p] after eliminating the columns before p; b is an extra row of A."""
    for p in range(rank):
        exprs = {i: f"lower_half[{i * (i + 1) // 2 + p}]" for i in range(p, rank)} | {
            rank: f"right_side[{p}]"
        }
        for i in exprs:
            exprs[i] += "".join(f" - c{i}_{q} / c{q}_{q} * c{p}_{q}" for q in range(p))
        exprs[p] = f"greatest({exprs[p]}, 0D) + {ridge}"
        equations = equations.selectExpr(
            "*", *(f"{expr} AS c{i}_{p}" for i, expr in exprs.items())
        )
    for p in reversed(range(rank)):
        solved_terms = "".join(f" - c{i}_{p} * w{i}" for i in range(p + 1, rank))
        equations = equations.selectExpr(
            "*", f"(c{rank}_{p}{solved_terms}) / c{p}_{p} AS w{p}"
        )
    vector = ", ".join(f"w{p}" for p in range(rank))
    explained = " + ".join(f"c{rank}_{p} * c{rank}_{p} / c{p}_{p}" for p in range(rank))
    return equations.selectExpr(
        *kept, f"array({vector}) AS vectors", f"{explained} AS explained"
    )


def _solve_in_batches(
    equations: DataFrame, rank: int, ridge: str, kept: list[str]
) -> DataFrame:
    @F.arrow_udf("vectors array<double>, explained double")
    def solve(gram_lower: pa.Array, rhs: pa.Array, penalties: pa.Array) -> pa.Array:
        a, b = (
            sums.flatten().to_numpy().reshape(len(penalties), -1).T
            for sums in (gram_lower, rhs)
        )
        w = solve_normal_equations(a, b, penalties.to_numpy())
        vectors = pa.FixedSizeListArray.from_arrays(w.T.ravel(), rank).cast(
            pa.list_(pa.float64())
        )
        return pa.record_batch(
            {"vectors": vectors, "explained": (w * b).sum(axis=0)}
        ).to_struct_array()

    solution = solve("lower_half", "right_side", F.expr(ridge))
    return equations.withColumn("solution", solution).select(*kept, "solution.*")
