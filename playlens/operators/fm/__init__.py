"""Factorization machines with pairwise interaction terms only (Rendle, 2010).

Samples have columns ``sample_id, y, features``, where ``features`` is an array of ``feature_ix, x`` entries.
Weights have columns ``feature_ix, weights``. A sample's score is the sum, over all pairs of entries, of the product
of their values times the dot product of their weight vectors. The predicted probability is the sigmoid of that score.
"""

# Default number of latent factors per feature, unless overridden by a job or the stored weights.
FACTORS = 4
