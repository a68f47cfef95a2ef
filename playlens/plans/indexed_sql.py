"""DuckDB reference queries for the ID mapping tables of :mod:`playlens.plans.indexed`."""

from playlens.plans.inputs_sql import RATINGS_CTE

BUILD_ID_DICTIONARIES = """
SELECT side, entity_id, (row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1)::INTEGER AS ix
FROM (SELECT 'user' AS side, user_id AS entity_id FROM triplets UNION SELECT 'song', song FROM triplets)
WHERE entity_id IS NOT NULL"""

ENCODE_RATINGS = f"""WITH {RATINGS_CTE}, ids AS ({BUILD_ID_DICTIONARIES})
SELECT triplet_id, user_id, song, u.ix AS user_ix, s.ix AS song_ix, plays::DOUBLE AS rating
FROM ratings
JOIN ids u ON u.side = 'user' AND u.entity_id = user_id
JOIN ids s ON s.side = 'song' AND s.entity_id = song"""
