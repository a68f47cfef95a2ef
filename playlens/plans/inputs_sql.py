"""DuckDB common table expressions shared by the other ``_sql`` modules.

The SQL targets small datasets and favours clarity over performance, using all-pairs comparisons where simplest.
"""

PARSED_TRIPLETS_CTE = """
counted AS (
    SELECT triplet_id, user_id, song, play_count,
           CASE WHEN regexp_full_match(play_count, '[+-]?[0-9]+')
                THEN TRY_CAST(play_count AS INTEGER)::BIGINT END AS plays
    FROM triplets)"""

RATINGS_CTE = f"""{PARSED_TRIPLETS_CTE},
ratings AS (
    SELECT triplet_id, user_id, song, plays FROM counted
    WHERE user_id IS NOT NULL AND song IS NOT NULL AND plays IS NOT NULL)"""

LISTEN_COUNTS_CTE = """
listened AS (
    SELECT user_id, artist_name || '|||' || track_name AS song, count(*) AS plays FROM listens
    WHERE user_id <> '' AND artist_name <> '' AND track_name <> '' GROUP BY ALL)"""

LOADED_LISTENS_CTE = f"""{LISTEN_COUNTS_CTE},
ratings AS (SELECT * FROM listened WHERE length(user_id) < 13 AND length(song) < 60 AND plays < 1000)"""

SONG_MODEL_CTE = """
model AS (
    SELECT song, vectors[1:5] AS v FROM song_vectors
    WHERE len(list_filter(vectors[1:5], lambda x: isfinite(x))) = 5)"""

USER_MODEL_CTE = """
user_model AS (
    SELECT user_id, vectors[1:5] AS v FROM user_vectors
    WHERE len(list_filter(vectors[1:5], lambda x: isfinite(x))) = 5)"""

SQUARED_DISTANCE_EXPR = " + ".join(
    f"(a.v[{j}] - b.v[{j}]) * (a.v[{j}] - b.v[{j}])" for j in range(1, 6)
)
DOT_PRODUCT_EXPR = " + ".join(f"a.v[{j}] * b.v[{j}]" for j in range(1, 6))

DECODED_REQUESTS_CTE = """
decoded AS (
    SELECT msg_seq, arrived_at, msg_key AS song,
           CASE WHEN regexp_full_match(msg_value, '[0-9]{10}[+-]?[0-9]+')
                THEN TRY_CAST(msg_value[11:] AS INTEGER) END AS requester,
           CASE WHEN requester IS NOT NULL THEN TRY_CAST(msg_value[1:10] AS BIGINT) END AS sent_epoch
    FROM song_requests)"""

ACCEPTED_REQUESTS_CTE = f"""{DECODED_REQUESTS_CTE},
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM decoded earlier
        WHERE earlier.requester = d.requester AND earlier.msg_seq < d.msg_seq
          AND earlier.sent_epoch > d.sent_epoch) AS is_late
    FROM decoded d WHERE requester IS NOT NULL),
passed AS (SELECT msg_seq, song, requester, sent_epoch FROM marked WHERE NOT is_late)"""


def build_song_list_expr(songs_expr: str) -> str:
    """Build a SQL expression that formats a list of songs as a comma-separated string."""
    return f"coalesce(list_aggregate({songs_expr}, 'string_agg', ', '), '')"


def nearest(query_songs: str) -> str:
    """Build the ``nearest`` and ``answers`` CTEs for the ``model`` songs in the table or subquery ``query_songs``."""
    return f"""
nearest AS (
    SELECT a.song, b.song AS related_song, {SQUARED_DISTANCE_EXPR} AS distance,
           row_number() OVER (PARTITION BY a.song ORDER BY distance, b.song)::INTEGER AS place
    FROM model a, model b WHERE a.song IN (SELECT song FROM {query_songs}) QUALIFY place <= 20),
answers AS (SELECT song, list(related_song ORDER BY place) AS songs FROM nearest GROUP BY song)"""


def build_constant_init_factors_cte() -> str:
    """Build the ``factors`` CTE: the value shared by all five components of a song after training on ``ratings``."""
    steps = ["step0 AS (SELECT DISTINCT song, 0.5::DOUBLE AS factor FROM ratings)"]
    for step_no, (solved_key, fixed_key) in enumerate(
        [("user_id", "song"), ("song", "user_id")] * 3
    ):
        steps.append(f"""
step{step_no + 1} AS (
    SELECT {solved_key}, sum(plays * factor) / (1 + 5 * sum(factor * factor)) AS factor
    FROM ratings JOIN step{step_no} USING ({fixed_key}) GROUP BY {solved_key})""")
    return ",".join([*steps, "factors AS (SELECT * FROM step6)"])
