"""DuckDB SQL equivalents of the jobs in :mod:`playlens.plans.recommending`."""

from playlens.plans.inputs_sql import (
    SQUARED_DISTANCE_EXPR,
    DOT_PRODUCT_EXPR,
    LISTEN_COUNTS_CTE,
    SONG_MODEL_CTE,
    USER_MODEL_CTE,
    build_song_list_expr,
    nearest,
)
from playlens.plans.popularity_sql import POPULAR_SONGS_CHART

_FIRST_STARTUP_SONG = "(SELECT song FROM startup_songs ORDER BY line_no LIMIT 1)"

_REQUEST_COUNTS_CTE = """
demand AS (
    SELECT msg_key AS song, count(*) AS n_requests, min(msg_seq) AS first_msg_seq
    FROM song_requests WHERE msg_key IS NOT NULL GROUP BY msg_key)"""

LOAD_SONG_MODEL = f"""WITH {SONG_MODEL_CTE}
SELECT song, len(vectors)::INTEGER AS n_values,
       CASE WHEN len(vectors) < 5 THEN 'too_short' WHEN v IS NULL THEN 'not_finite' ELSE 'ok' END AS verdict,
       v[1] AS f0, v[2] AS f1, v[3] AS f2, v[4] AS f3, v[5] AS f4
FROM song_vectors LEFT JOIN model USING (song)"""

ANSWER_SONG_REQUEST = f"""WITH {SONG_MODEL_CTE}, {nearest(_FIRST_STARTUP_SONG)}
SELECT song, place, related_song, distance FROM nearest"""

RANK_CATALOG_BY_DISTANCE = f"""WITH {SONG_MODEL_CTE}
SELECT b.song, row_number() OVER (ORDER BY {SQUARED_DISTANCE_EXPR}, b.song) AS place, {SQUARED_DISTANCE_EXPR} AS distance,
       b.v[1] AS f0, b.v[2] AS f1, b.v[3] AS f2, b.v[4] AS f3, b.v[5] AS f4
FROM model a, model b WHERE a.song = {_FIRST_STARTUP_SONG}"""

RELATED_SONGS_FOR_REQUESTS = f"""WITH {SONG_MODEL_CTE}, {_REQUEST_COUNTS_CTE}, {nearest("demand")}
SELECT song, place, related_song, distance FROM nearest"""

RELATED_SONGS_COSINE = f"""WITH {SONG_MODEL_CTE},
sized AS (SELECT song, v, sqrt(list_dot_product(v, v)) AS size FROM model WHERE size > 0),
pairs AS (
    SELECT a.song, b.song AS related_song, ({DOT_PRODUCT_EXPR}) / (a.size * b.size) AS similarity
    FROM sized a, sized b WHERE a.song IN (SELECT song FROM startup_songs))
SELECT song,
       row_number() OVER (
           PARTITION BY song ORDER BY round(similarity, 9) DESC, related_song)::INTEGER AS place,
       related_song, similarity
FROM pairs QUALIFY place <= 100"""

RECOMMEND_SONGS_PER_USER = f"""WITH {SONG_MODEL_CTE}, {USER_MODEL_CTE}
SELECT a.user_id, row_number() OVER (PARTITION BY a.user_id ORDER BY {DOT_PRODUCT_EXPR} DESC, b.song)::INTEGER AS place,
       b.song, {DOT_PRODUCT_EXPR} AS predicted
FROM user_model a, model b
WHERE NOT EXISTS (SELECT 1 FROM triplets t WHERE t.user_id = a.user_id AND t.song = b.song)
QUALIFY place <= 10"""

RECOMMENDATION_HIT_RATE = f"""WITH {LISTEN_COUNTS_CTE}
SELECT place, count(*) AS n_recommended, count(plays) AS n_listened, count(plays) / count(*) AS hit_rate
FROM ({RECOMMEND_SONGS_PER_USER}) LEFT JOIN listened USING (user_id, song)
WHERE user_id IN (SELECT user_id FROM listened) GROUP BY place"""

RELATED_FOR_POPULAR_SONGS = f"""WITH {SONG_MODEL_CTE}, chart AS ({POPULAR_SONGS_CHART}), {nearest("chart")}
SELECT song, chart.place AS chart_place, nearest.place, related_song, distance
FROM chart JOIN nearest USING (song)"""

REFRESH_HISTORY = f"""WITH {SONG_MODEL_CTE}, {nearest("request_history")},
refreshed AS (
    SELECT song, h.songs AS old, a.songs AS new, coalesce(a.songs, h.songs) AS kept
    FROM request_history h LEFT JOIN answers a USING (song))
SELECT song,
       CASE WHEN new IS NULL THEN 'not_in_model' WHEN old = new THEN 'unchanged'
            ELSE 'changed' END AS outcome,
       len(list_distinct(list_intersect(old, kept)))::INTEGER AS n_kept, {build_song_list_expr("kept")} AS related
FROM refreshed"""

HISTORY_CACHE_HITS = f"""WITH {_REQUEST_COUNTS_CTE}
SELECT song, n_requests, len(songs)::INTEGER AS n_related, {build_song_list_expr("songs")} AS related
FROM demand JOIN request_history USING (song)"""

HISTORY_CACHE_MISSES = f"""WITH {SONG_MODEL_CTE}, {_REQUEST_COUNTS_CTE}
SELECT *, song IN (SELECT song FROM model) AS in_model
FROM demand WHERE song NOT IN (SELECT song FROM request_history)"""
