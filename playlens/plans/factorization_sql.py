"""DuckDB reference queries for the scores, loss and gradient of :mod:`playlens.plans.factorization`, computed pairwise."""

_SCORED = """
entries AS (
    SELECT sample_id, feature_ix, x, weights
    FROM (SELECT sample_id, unnest(features, recursive := true) FROM fm_samples)
    JOIN fm_weights USING (feature_ix) WHERE isfinite(x) AND x <> 0),
pair_sums AS (
    SELECT sample_id, sum(a.x * b.x * list_dot_product(a.weights, b.weights)) AS total
    FROM entries a JOIN entries b USING (sample_id) WHERE a.feature_ix < b.feature_ix GROUP BY sample_id),
scored AS (
    SELECT sample_id, CASE WHEN y = 1 THEN 1 ELSE -1 END AS sign, coalesce(total, 0) AS score
    FROM fm_samples LEFT JOIN pair_sums USING (sample_id))"""

FM_PREDICT = f"""WITH {_SCORED}
SELECT sample_id, (SELECT count(*) FROM entries e WHERE e.sample_id = s.sample_id)::INTEGER AS n_entries,
       1 / (1 + exp(-score)) AS probability
FROM scored s"""

FM_LOGLOSS = f"""WITH {_SCORED}
SELECT count(*) AS n_samples, count(*) FILTER (sign = 1) AS n_positive,
       avg(-ln(least(greatest(1 / (1 + exp(-sign * score)), 1e-15), 1 - 1e-15))) AS logloss
FROM scored"""

_PULLS = ", ".join(
    f"sum(-sign / (1 + exp(sign * score)) * a.x * b.x * b.weights[{f + 1}]) AS pull{f}"
    for f in range(4)
)
_GRADIENTS = ", ".join(
    f"coalesce(pull{f}, 0) + 0.01 * weights[{f + 1}] * n_samples AS g{f}"
    for f in range(4)
)

FM_GRADIENT = f"""WITH {_SCORED},
pulls AS (
    SELECT a.feature_ix, {_PULLS}
    FROM entries a JOIN entries b USING (sample_id) JOIN scored USING (sample_id)
    WHERE a.feature_ix <> b.feature_ix GROUP BY a.feature_ix),
uses AS (SELECT feature_ix, count(*) AS n FROM entries GROUP BY feature_ix)
SELECT feature_ix, coalesce(n, 0) AS n_samples, {_GRADIENTS}
FROM fm_weights LEFT JOIN uses USING (feature_ix) LEFT JOIN pulls USING (feature_ix)"""
