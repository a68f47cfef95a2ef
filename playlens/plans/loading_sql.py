"""DuckDB reference queries for :mod:`playlens.plans.loading`."""

from playlens.plans.inputs_sql import (
    PARSED_TRIPLETS_CTE,
    LISTEN_COUNTS_CTE,
    RATINGS_CTE,
)

_LISTEN_LOG_CTE = """
log AS (
    SELECT line_no, line_text, string_split(line_text, chr(9)) AS f,
           CASE WHEN len(f) < 6 THEN 'too_few_fields' WHEN len(f) > 6 THEN 'too_many_fields'
                WHEN f[1] = '' THEN 'no_user' WHEN f[4] = '' THEN 'no_artist'
                WHEN f[6] = '' THEN 'no_track' END AS reason
    FROM listen_lines)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

EXPORTS_CTE = f"""
exports AS (
    SELECT line_no, line_text, line_text IN ('', 'user,song,count') AS is_skipped,
           regexp_matches(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,|$)') AS is_record,
           regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}(?:,|$)', ['a', 'b', 'c']) AS raw,
           CASE WHEN is_record THEN list_transform([raw['a'], raw['b'], raw['c']],
               lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f,
           CASE WHEN is_skipped THEN 'skipped' WHEN NOT is_record THEN 'malformed'
                WHEN length(f[1]) >= 13 THEN 'user_too_long' WHEN length(f[2]) >= 60 THEN 'song_too_long'
                WHEN length(f[3]) >= 4 THEN 'count_too_long' END AS reason
    FROM triplet_lines)"""


def _build_profile_head_query(n_lines: int) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY line_no) AS row_no, f[1] AS user_id, f[2] AS song, f[3] AS play_count
FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM profile_lines ORDER BY line_no LIMIT {n_lines})
WHERE len(f) = 3"""


LISTEN_LOG_TO_TRIPLETS = f"""WITH {_LISTEN_LOG_CTE}
SELECT f[1] AS user_id, f[4] || '|||' || f[6] AS song, count(*) AS plays
FROM log WHERE reason IS NULL GROUP BY ALL"""

LISTEN_LOG_REJECTS = f"""WITH {_LISTEN_LOG_CTE}
SELECT line_no, line_text, len(f)::INTEGER AS n_fields, reason FROM log WHERE reason IS NOT NULL"""

PROFILE_TSV_TO_CSV = """
SELECT f[1] AS user_id, f[2] AS song, f[3] AS play_count
FROM (SELECT string_split(line_text, chr(9)) AS f FROM profile_lines) WHERE len(f) = 3"""

PROFILE_REJECTS = """
SELECT line_no, line_text, len(string_split(line_text, chr(9)))::INTEGER AS n_fields,
       if(n_fields < 3, 'too_few_fields', 'too_many_fields') AS reason
FROM profile_lines WHERE n_fields <> 3"""

PROFILE_HEAD_TO_CSV = _build_profile_head_query(200_000)

PROFILE_REPLAY_FILE = (
    f"SELECT user_id, song, play_count FROM ({_build_profile_head_query(20_000)})"
)

LOAD_TRIPLETS = f"""WITH {EXPORTS_CTE}
SELECT f[1] AS user_id, f[2] AS song, f[3] AS play_count FROM exports WHERE reason IS NULL"""

LOAD_TRIPLETS_REJECTS = f"""WITH {EXPORTS_CTE}
SELECT line_no, line_text, reason, length(f[1])::INTEGER AS user_len, length(f[2])::INTEGER AS song_len,
       length(f[3])::INTEGER AS count_len
FROM exports WHERE reason <> 'skipped'"""

LOAD_TRIPLETS_COUNTERS = f"""WITH {EXPORTS_CTE}
SELECT count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
       count(*) FILTER (reason = 'malformed') AS n_malformed,
       count(*) FILTER (reason LIKE '%too_long') AS n_too_long, count(*) FILTER (reason IS NULL) AS n_loaded
FROM exports"""

UNUSABLE_TRIPLETS = f"""WITH {PARSED_TRIPLETS_CTE}
SELECT triplet_id, user_id, song, play_count,
       CASE WHEN user_id IS NULL THEN 'no_user' WHEN song IS NULL THEN 'no_song'
            WHEN play_count IS NULL THEN 'no_count'
            WHEN NOT regexp_full_match(play_count, '[+-]?[0-9]+') THEN 'not_integer'
            ELSE 'out_of_range' END AS reason
FROM counted WHERE user_id IS NULL OR song IS NULL OR plays IS NULL"""

MERGE_LISTENS_INTO_TRIPLETS = f"""WITH {RATINGS_CTE}, {LISTEN_COUNTS_CTE},
stored AS (SELECT user_id, song, sum(plays) AS plays FROM ratings GROUP BY ALL)
SELECT user_id, song, (coalesce(stored.plays, 0) + coalesce(listened.plays, 0))::BIGINT AS plays,
       CASE WHEN stored.plays IS NULL THEN 'inserted' WHEN listened.plays IS NULL THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM stored FULL JOIN listened USING (user_id, song)"""
