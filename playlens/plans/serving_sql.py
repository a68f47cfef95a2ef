"""DuckDB SQL equivalents of the jobs in :mod:`playlens.plans.serving`, without micro-batching."""

from playlens.plans.auditing_sql import GATE_REQUESTS_BATCH
from playlens.plans.inputs_sql import (
    DECODED_REQUESTS_CTE,
    SONG_MODEL_CTE,
    ACCEPTED_REQUESTS_CTE,
    build_song_list_expr,
    nearest,
)

_SERVED_REQUESTS_CTE = f"{SONG_MODEL_CTE}, {ACCEPTED_REQUESTS_CTE}, {nearest('passed')}"

_FINAL_HISTORY = """
SELECT song, generate_subscripts(songs, 1)::INTEGER AS place, unnest(songs) AS related_song
FROM (SELECT * FROM answers UNION ALL SELECT song, songs FROM request_history ANTI JOIN answers USING (song))
"""

GATE_REQUESTS_STREAM = GATE_REQUESTS_BATCH

GATE_REQUESTS_EXPIRING_STREAM = f"""WITH {DECODED_REQUESTS_CTE},
paused AS (
    SELECT *, epoch_us(arrived_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY requester ORDER BY micros) > 24 * 3600e6 AS after_pause
    FROM decoded WHERE requester IS NOT NULL),
visits AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY requester ORDER BY micros) AS visit
    FROM paused)
SELECT msg_seq, song, requester, sent_epoch FROM visits
QUALIFY sent_epoch = max(sent_epoch) OVER (PARTITION BY requester, visit ORDER BY msg_seq)"""

SERVE_REQUESTS_STREAM = f"WITH {_SERVED_REQUESTS_CTE} {_FINAL_HISTORY}"

SERVE_REQUESTS_RESTART = f"""WITH {_SERVED_REQUESTS_CTE}
SELECT msg_seq, requester, song, {build_song_list_expr("songs")} AS related FROM passed JOIN answers USING (song)"""

SERVE_WITH_HISTORY_CACHE_STREAM = f"""WITH {_SERVED_REQUESTS_CTE}
SELECT msg_seq, song,
       CASE WHEN h.songs IS NULL AND msg_seq = min(msg_seq) OVER (PARTITION BY song) THEN 'model'
            ELSE 'history' END AS answered_from,
       {build_song_list_expr("coalesce(h.songs, a.songs)")} AS related
FROM passed LEFT JOIN request_history h USING (song) LEFT JOIN answers a USING (song)
WHERE coalesce(h.songs, a.songs) IS NOT NULL"""

PUBLISH_RECOMMENDATIONS_STREAM = f"""WITH {_SERVED_REQUESTS_CTE}
SELECT msg_seq, song AS msg_key, {build_song_list_expr("songs")} AS msg_value FROM passed JOIN answers USING (song)"""

APP_SERVE_STORED_MODEL = f"""
WITH {SONG_MODEL_CTE}, requested AS (SELECT song FROM startup_songs WHERE song <> ''), {nearest("requested")}
{_FINAL_HISTORY}"""
