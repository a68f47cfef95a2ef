"""DuckDB reference queries for the :mod:`playlens.plans.messaging` jobs that do not depend on time or randomness."""

from playlens.plans.inputs_sql import LISTEN_COUNTS_CTE
from playlens.plans.loading_sql import EXPORTS_CTE
from playlens.plans.popularity_sql import POPULAR_SONGS

REPLAY_CSV_TO_TOPIC = rf"""WITH {EXPORTS_CTE}
SELECT 'key' AS msg_key, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS msg_value
FROM exports WHERE is_record AND NOT is_skipped"""

REPLAY_PROFILE_ARCHIVE = r"""
SELECT row_number() OVER (ORDER BY line_no) AS msg_no, line_no, 1 AS run_no, 'key' AS msg_key,
       regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS msg_value
FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM profile_lines) WHERE len(f) = 3"""

LISTENS_TO_TRIPLETS_STREAM = f"WITH {LISTEN_COUNTS_CTE} SELECT * FROM listened"

POPULAR_SONGS_STREAM = f"SELECT song, plays FROM ({POPULAR_SONGS})"
