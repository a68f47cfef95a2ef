"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed lines and messages. It is also skewed: a
third of the rows belong to one song, user or requester, and a third of the songs share one vector.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

NAMES = [
    "plain",
    "Plain",
    " padded ",
    " ",
    "NA",
    "null",
    "a,b",
    'say "hi"',
    '"',
    '""',
    '"quoted"',
    "back\\",
    '\\"',
    "#hash",
    "pipe|",
    "café",
    "cafe\u0301",
    "～",
    "\U0001f3b5",
    "\ufeffmark",
    "nul\x00",
    "\x01low\x1f",
    "next\x85line\u2028",
    "100%s",
    "x" * 2500,
]
MULTILINE_NAMES = ["two\nlines", "carriage\rreturn", "both\r\nends\r\n", "tab\tbed"]
COUNTS = [
    "1",
    "2",
    "3",
    "5",
    "6",
    "10",
    "40",
    "150",
    "999",
    "1000",
    "0",
    "-0",
    "-7",
    "+6",
    "007",
    "0" * 30 + "9",
    "",
    " 7",
    "7 ",
    "7.0",
    "1e2",
    "0x10",
    "1_0",
    "+",
    "--1",
    "٣",
    "n/a",
    "2147483648",
    "-2147483649",
    "9" * 40,
]
HOT_SONG = "Velvo Tarn|||Hit"
SONGS = [
    HOT_SONG,
    "",
    "VELVO TARN|||loud",
    "Velvo  Tarn|||wide",
    *NAMES,
    *MULTILINE_NAMES,
]
SONGS += [f"Band {n % 7}|||Track {n}" for n in range(90)]
USERS = [
    "radio",
    "",
    " ",
    "#1",
    '"q',
    "\ufeffu",
    "u" * 12,
    "u" * 13,
    "\U0001f3b5" * 12,
    "f" * 40,
    "f" * 41,
]
USERS += [f"fan{n}" for n in range(25)]

MALFORMED_CSV_LINES = [
    "",
    " ",
    ",",
    ",,",
    ",,,",
    "user,song,count",
    '"user",song,count',
    "user,song,count,",
    "a,b",
    'a,"b,1',
    'a,"b"x,1',
    'a,b,"1',
    'a,b,"1"x',
    'a,b,1,"open',
    'a,b"c,1',
    'a, "b",1',
    '"","",""',
    '"""",",",1',
    'a,"b""",1',
    'a,"b\\",1',
    'a,"b"",1',
    '"a" ,b,1',
    "a," + '"' + '""' * 20_000 + '",1',
    "a," + "s" * 59 + ",123",
    "a," + "s" * 60 + ",1",
    "a," + "\U0001f3b5" * 59 + ",1",
    "a,b,1234",
]
MALFORMED_MESSAGE_VALUES = [
    None,
    "",
    "ping",
    "1738400000",
    "1738400000-",
    "173840000",
    " 17384000007",
    "17384000007 ",
    "17384000007\n",
    "17384000002147483648",
    "1738400000-2147483649",
    "1738400000--7",
    "-7384000007",
    "1738400000٣",
    "17384000007.0",
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    rows_by_table = {
        "triplets": _add_row_ids(rng, _generate_triplets(rng)),
        "listens": _generate_listens(rng),
        "listen_lines": _add_row_ids(rng, _generate_listen_lines(rng)),
        "profile_lines": _add_row_ids(rng, _generate_profile_lines(rng)),
        "triplet_lines": _add_row_ids(rng, _generate_triplet_lines(rng)),
        "song_vectors": _generate_vectors(rng, SONGS[:-5]),
        "user_vectors": _generate_vectors(rng, [*USERS[:-3], "never played"]),
        "song_requests": _add_row_ids(rng, _generate_requests(rng)),
        "request_history": [
            (song, rng.choices(SONGS, k=n % 21)) for n, song in enumerate(SONGS[2::4])
        ],
        "startup_songs": _add_row_ids(
            rng,
            [
                (song,)
                for song in (HOT_SONG, "", " padded ", "unknown", HOT_SONG, "null")
            ],
        ),
        "fm_samples": [(n * 23 - 1500, *_generate_fm_sample(rng)) for n in range(200)],
        "fm_weights": [
            (ix, [rng.gauss(0, 0.3) for _ in range(4)])
            for ix in [*range(-1, 16), 40, 2**40]
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _choose_skewed(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _add_row_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend an ascending ID to each row. IDs include negative values and both small and very large gaps."""
    ids = sorted(
        {
            rng.randrange(-(10**exponent), 10**exponent)
            for exponent in (3, 6, 15)
            for _ in rows
        }
    )
    return [
        (row_id, *row) for row_id, row in zip(sorted(rng.sample(ids, len(rows))), rows)
    ]


def _generate_triplets(rng: random.Random) -> list[tuple]:
    counts = [*COUNTS, *COUNTS[:7] * 6, "7\n", None]
    return [
        (
            _choose_skewed(rng, [*USERS, None]),
            _choose_skewed(rng, [*SONGS, None]),
            rng.choice(counts),
        )
        for _ in range(900)
    ]


def _generate_listens(rng: random.Random) -> list[tuple]:
    names = [*NAMES, *MULTILINE_NAMES, "", None]
    timestamps = [
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(2024, 5, 1, tzinfo=UTC),
    ]
    rows = [
        (
            _choose_skewed(rng, [*USERS, None]),
            rng.choice(timestamps),
            None,
            _choose_skewed(rng, names),
            "id",
            _choose_skewed(rng, names),
        )
        for _ in range(1500)
    ]
    play_counts = {
        "kept": 999,
        "too often": 1000,
        "just popular": 151,
        "not quite": 150,
        'a "b",\r\nc\r': 200,
    }
    return rows + [
        ("fan1", None, None, "Loop", None, track)
        for track, n in play_counts.items()
        for _ in range(n)
    ]


def _generate_listen_lines(rng: random.Random) -> list[tuple]:
    names = [*NAMES, ""]
    records = [
        [
            _choose_skewed(rng, USERS),
            "bad time",
            "",
            _choose_skewed(rng, names),
            "",
            _choose_skewed(rng, names),
        ]
        for _ in range(400)
    ]
    return [
        ("\t".join(fields),)
        for fields in [*records, [""], [""] * 5, [""] * 6, ["x"] * 7, ["x"] * 11]
    ]


def _generate_profile_lines(rng: random.Random) -> list[tuple]:
    records = [
        [
            _choose_skewed(rng, USERS),
            _choose_skewed(rng, [*NAMES, ""]),
            rng.choice(COUNTS),
        ]
        for _ in range(400)
    ]
    edge_cases = [
        ["\ufefffirst", "s", "1"],
        [""],
        ["", "", ""],
        ["a", "b"],
        ["a"] * 4,
        ["user", "song", "count"],
        [" "] * 3,
    ]
    return [("\t".join(fields),) for fields in edge_cases + records]


def _generate_triplet_lines(rng: random.Random) -> list[tuple]:
    def maybe_quote(text: str) -> str:
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.5 else text

    records = [
        (_choose_skewed(rng, USERS), _choose_skewed(rng, NAMES), rng.choice(COUNTS))
        for _ in range(400)
    ]
    lines = [",".join(map(maybe_quote, record)) for record in records]
    return [
        (line,) for line in ["\ufeffuser,song,count", *lines, *MALFORMED_CSV_LINES * 2]
    ]


def _generate_vectors(rng: random.Random, keys: list[str]) -> list[tuple]:
    shared_vector = [0.5, -0.25, 1.0, 0.0, 2.0]
    edge_cases = [
        [1.0, 1.0, 0.5, 0.0, 0.0],
        [0.25] * 5,
        [],
        [1.0] * 4,
        [0.0] * 5,
        [-0.0] * 5,
        [3 * x for x in shared_vector],
        [math.nan] + [1.0] * 4,
        [1.0] * 4 + [-math.inf],
        [1.0] * 5 + [math.nan],
    ]
    regular_vectors = (
        _choose_skewed(
            rng, [shared_vector] + [[rng.randint(-8, 8) / 4 for _ in range(5)]] * 99
        )
        for _ in keys
    )
    return list(zip(keys, [*edge_cases, *regular_vectors]))


def _generate_requests(rng: random.Random) -> list[tuple]:
    requesters = [
        "7",
        "+7",
        "007",
        "-7",
        "0",
        "-0",
        "2147483647",
        "-2147483648",
        *map(str, range(100, 120)),
    ]
    rows = []
    arrived_at = datetime(2025, 2, 1, tzinfo=UTC)
    for n in range(500):
        arrived_at += timedelta(hours=rng.choice([0, 0, 1, 1, 2, 6]))
        value = f"{1738400000 + n // 8 + rng.choice([0, 0, 0, -1, -3, -40, 9]):010d}{_choose_skewed(rng, requesters)}"
        value = rng.choice(MALFORMED_MESSAGE_VALUES) if rng.random() < 0.15 else value
        rows.append((_choose_skewed(rng, [*SONGS, None, "unknown"]), value, arrived_at))
    return [
        *rows,
        (HOT_SONG, "00000000005", arrived_at),
        (HOT_SONG, "99999999995", arrived_at),
        (HOT_SONG, "17384000005", arrived_at),
    ]


def _generate_fm_sample(rng: random.Random) -> tuple:
    features = rng.sample(
        [*range(-1, 18), 2**40, None], rng.choice([0, 1, 2, 4, 4, 6, 6, 15])
    )
    values = [1.0] * 30 + [0.3, -0.5] * 5 + [0.0, math.nan, math.inf, None, 8.0]
    label = (
        1.0
        if 3 in features or 5 in features
        else rng.choice([-1.0, 0.0, 2.0, math.nan])
    )
    return label, [{"feature_ix": ix, "x": rng.choice(values)} for ix in features]
