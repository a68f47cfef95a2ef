"""DuckDB SQL equivalents of the jobs in :mod:`playlens.plans.training` that need no matrix solve."""

from playlens.plans.inputs_sql import (
    DOT_PRODUCT_EXPR,
    LISTEN_COUNTS_CTE,
    LOADED_LISTENS_CTE,
    SONG_MODEL_CTE,
    RATINGS_CTE,
    USER_MODEL_CTE,
    build_constant_init_factors_cte,
)

_FIVE_EQUAL_FACTORS = (
    f"SELECT song, {', '.join(f'factor AS f{j}' for j in range(5))} FROM factors"
)

_PREDICTED = f"""{RATINGS_CTE}, {SONG_MODEL_CTE}, {USER_MODEL_CTE},
predictions AS (
    SELECT ratings.*, {DOT_PRODUCT_EXPR} AS predicted
    FROM ratings LEFT JOIN user_model a USING (user_id) LEFT JOIN model b USING (song))"""

TRAIN_SONG_MODEL = (
    f"WITH {RATINGS_CTE}, {build_constant_init_factors_cte()} {_FIVE_EQUAL_FACTORS}"
)

LISTENS_TO_SONG_MODEL = f"WITH {LOADED_LISTENS_CTE}, {build_constant_init_factors_cte()} {_FIVE_EQUAL_FACTORS}"

PREDICT_PLAY_COUNTS = (
    f"WITH {_PREDICTED} SELECT * FROM predictions WHERE predicted IS NOT NULL"
)

PREDICT_LISTENED_PAIRS = f"""WITH {LISTEN_COUNTS_CTE}, {SONG_MODEL_CTE}, {USER_MODEL_CTE}
SELECT user_id, song, plays, {DOT_PRODUCT_EXPR} AS predicted
FROM listened LEFT JOIN user_model a USING (user_id) LEFT JOIN model b USING (song)"""

STORED_MODEL_ERROR = f"""WITH {_PREDICTED}
SELECT count(predicted) AS n_scored, count(*) - count(predicted) AS n_unscored,
       avg((plays - predicted) * (plays - predicted)) AS mse
FROM predictions"""
