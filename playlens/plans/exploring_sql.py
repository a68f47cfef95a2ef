"""DuckDB reference queries for :mod:`playlens.plans.exploring`."""

from playlens.plans.inputs_sql import PARSED_TRIPLETS_CTE

EXPLORE_TRIPLETS = f"""WITH {PARSED_TRIPLETS_CTE},
earliest AS (SELECT * FROM triplets ORDER BY triplet_id LIMIT 1)
SELECT count(*) AS n_rows, (SELECT user_id FROM earliest) AS first_user_id,
       (SELECT song FROM earliest) AS first_song, (SELECT play_count FROM earliest) AS first_play_count,
       count(*) FILTER (plays > 5) AS n_over_five
FROM counted"""

SAVE_FREQUENT_TRIPLETS = f"""WITH {PARSED_TRIPLETS_CTE}
SELECT triplet_id, user_id, song, play_count FROM counted WHERE plays > 5"""

SEARCH_TRIPLETS_BY_SONG = f"""WITH {PARSED_TRIPLETS_CTE}
SELECT triplet_id, user_id, song, plays,
       row_number() OVER (ORDER BY plays DESC NULLS LAST, triplet_id) AS place
FROM counted WHERE regexp_matches(song, 'velvo tarn', 'i')"""

TRIPLET_DOMAIN_COUNTS = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT song) AS n_songs
FROM triplets"""

TOP_THREE_TRIPLETS = """
SELECT row_number() OVER (ORDER BY user_id DESC, song DESC, play_count DESC)::INTEGER AS place,
       user_id, song, play_count
FROM triplets WHERE user_id IS NOT NULL AND song IS NOT NULL AND play_count IS NOT NULL
QUALIFY place <= 3"""
