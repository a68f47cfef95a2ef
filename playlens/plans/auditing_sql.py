"""DuckDB reference queries for :mod:`playlens.plans.auditing`."""

from playlens.plans.inputs_sql import (
    DECODED_REQUESTS_CTE,
    SONG_MODEL_CTE,
    ACCEPTED_REQUESTS_CTE,
    build_song_list_expr,
    nearest,
)

DECODE_REQUESTS = f"""WITH {DECODED_REQUESTS_CTE}
SELECT msg_seq, song, sent_epoch, requester, requester IS NOT NULL AS is_valid FROM decoded"""

GATE_REQUESTS_BATCH = f"WITH {ACCEPTED_REQUESTS_CTE} SELECT * FROM passed"

REQUEST_OUTCOMES = f"""WITH {SONG_MODEL_CTE}, {ACCEPTED_REQUESTS_CTE}
SELECT requester, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (NOT is_late AND v IS NULL) AS n_unknown,
       count(*) FILTER (NOT is_late AND v IS NOT NULL) AS n_served, max(sent_epoch) AS last_epoch
FROM marked LEFT JOIN model USING (song) GROUP BY requester"""

LATEST_REQUEST_PER_SONG = f"""WITH {SONG_MODEL_CTE}, {ACCEPTED_REQUESTS_CTE}
SELECT song, msg_seq, requester, sent_epoch, count(*) OVER (PARTITION BY song) AS n_served
FROM passed JOIN model USING (song) QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY song)"""

RECOMMENDATION_REPORT = f"""WITH {SONG_MODEL_CTE}, {ACCEPTED_REQUESTS_CTE}, {nearest("passed")}
SELECT msg_seq,
       CASE WHEN songs IS NULL THEN ''
            ELSE 'Track Name: ' || song || chr(10) || 'Recommendation List: ' || {build_song_list_expr("songs")}
                 || chr(10) || chr(10) END AS report
FROM passed LEFT JOIN answers USING (song)"""
