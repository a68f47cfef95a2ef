"""DuckDB reference queries for :mod:`playlens.plans.popularity`."""

from playlens.plans.inputs_sql import PARSED_TRIPLETS_CTE, LOADED_LISTENS_CTE
from playlens.plans.loading_sql import PROFILE_TSV_TO_CSV

PLAYS_PER_SONG = f"""WITH {PARSED_TRIPLETS_CTE}
SELECT song, sum(plays)::BIGINT AS plays, count(*) AS n_triplets
FROM counted WHERE song IS NOT NULL AND plays IS NOT NULL GROUP BY song"""

POPULAR_SONGS = f"""
SELECT song, plays, row_number() OVER (ORDER BY plays DESC, song) AS place
FROM ({PLAYS_PER_SONG}) WHERE plays > 150"""

POPULAR_SONGS_CHART = f"SELECT place::INTEGER AS place, song, plays FROM ({POPULAR_SONGS}) WHERE place <= 100"

LISTENS_TO_POPULAR_SONGS = f"""WITH {LOADED_LISTENS_CTE}
SELECT song, sum(plays)::BIGINT AS total_plays, row_number() OVER (ORDER BY total_plays DESC, song) AS place
FROM ratings GROUP BY song HAVING total_plays > 150"""

PROFILE_TO_POPULAR_SONGS = f"""
SELECT song, sum(TRY_CAST(play_count AS INTEGER))::BIGINT AS plays,
       row_number() OVER (ORDER BY plays DESC, song) AS place
FROM ({PROFILE_TSV_TO_CSV})
WHERE length(user_id) < 41 AND length(song) < 60 AND length(play_count) < 4
  AND regexp_full_match(play_count, '[+-]?[0-9]+')
GROUP BY song HAVING plays > 150"""
