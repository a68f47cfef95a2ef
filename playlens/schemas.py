"""Explicit schemas for every file, table and message that the library reads or writes. No schema is inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
VECTOR = ArrayType(DOUBLE)


def record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema; ``key`` lists the primary key columns used for upserts."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()


# Fields of the raw files, in file order.
LISTEN_FIELDS = record(
    user_id=TEXT,
    played_at=TEXT,
    artist_id=TEXT,
    artist_name=TEXT,
    track_id=TEXT,
    track_name=TEXT,
)
TRIPLET_FIELDS = record(user_id=TEXT, song=TEXT, play_count=TEXT)
TRIPLET_CSV_HEADER = ("user", "song", "count")

# Raw files, one row per line.
LINES = record(line_no=LONG, line_text=TEXT)
LISTEN_LINES = TableSpec("listen_lines", LINES)
PROFILE_LINES = TableSpec("profile_lines", LINES)
TRIPLET_LINES = TableSpec("triplet_lines", LINES)
STARTUP_SONGS = TableSpec("startup_songs", record(line_no=LONG, song=TEXT))

# Play data. A triplet is one (user, song, count) record; its count is stored as the raw input string.
TRIPLET = record(triplet_id=LONG, user_id=TEXT, song=TEXT, play_count=TEXT)
TRIPLETS = TableSpec("triplets", TRIPLET, ("triplet_id",))
SAMPLED_TRIPLETS = TableSpec("sampled_triplets", TRIPLET, ("triplet_id",))
FREQUENT_TRIPLETS = TableSpec("frequent_triplets", TRIPLET, ("triplet_id",))
TYPED_TRIPLETS = TableSpec(
    "typed_triplets", record(triplet_id=LONG, user_id=TEXT, song=TEXT, plays=LONG)
)
LISTENS = TableSpec(
    "listens",
    record(
        user_id=TEXT,
        played_at=TIME,
        artist_id=TEXT,
        artist_name=TEXT,
        track_id=TEXT,
        track_name=TEXT,
    ),
)
PLAY_TOTALS = TableSpec(
    "play_totals",
    record(user_id=TEXT, song=TEXT, plays=LONG, last_delivery=TEXT, last_change=TEXT),
    ("user_id", "song"),
)
LISTEN_COUNTS = TableSpec(
    "listen_counts", record(user_id=TEXT, song=TEXT, plays=LONG), ("user_id", "song")
)
POPULAR_SONGS = TableSpec("popular_songs", record(song=TEXT, plays=LONG), ("song",))

# Logical-to-physical name mappings for a store's renamed tables.
TABLE_NAME_MAPPINGS = TableSpec("table_names", record(name=TEXT, kept_as=TEXT))

# Quarantine tables for rejected records.
SPLIT_REJECT = record(line_no=LONG, line_text=TEXT, n_fields=INT, reason=TEXT)
LISTEN_REJECTS = TableSpec("listen_rejects", SPLIT_REJECT)
PROFILE_REJECTS = TableSpec("profile_rejects", SPLIT_REJECT)
LOAD_REJECTS = TableSpec(
    "load_rejects",
    record(
        line_no=LONG,
        line_text=TEXT,
        reason=TEXT,
        user_len=INT,
        song_len=INT,
        count_len=INT,
    ),
)
UNUSABLE_TRIPLETS = TableSpec(
    "unusable_triplets",
    record(triplet_id=LONG, user_id=TEXT, song=TEXT, play_count=TEXT, reason=TEXT),
)

# Models.
SONG_VECTORS = TableSpec("song_vectors", record(song=TEXT, vectors=VECTOR), ("song",))
USER_VECTORS = TableSpec(
    "user_vectors", record(user_id=TEXT, vectors=VECTOR), ("user_id",)
)
MODEL_METADATA = TableSpec("model_rank", record(rank=INT, users_match=BooleanType()))
TRIAL_SONG_VECTORS = TableSpec("trial_song_vectors", SONG_VECTORS.schema, ("song",))
INDEXED_MODEL = TableSpec(
    "indexed_model",
    record(side=TEXT, entity_id=TEXT, ix=INT, vectors=VECTOR),
    ("side", "ix"),
)
FM_SAMPLES = TableSpec(
    "fm_samples",
    record(
        sample_id=LONG, y=DOUBLE, features=ArrayType(record(feature_ix=LONG, x=DOUBLE))
    ),
)
FM_WEIGHTS = TableSpec(
    "fm_weights", record(feature_ix=LONG, weights=VECTOR), ("feature_ix",)
)

# Requests and responses.
MESSAGE = record(msg_seq=LONG, msg_key=TEXT, msg_value=TEXT, arrived_at=TIME)
SONG_REQUESTS = TableSpec("song_requests", MESSAGE)
REQUEST_HISTORY = TableSpec(
    "request_history", record(song=TEXT, songs=ArrayType(TEXT)), ("song",)
)
RELATED_SONGS = TableSpec(
    "related_songs",
    record(song=TEXT, songs=ArrayType(TEXT), distances=VECTOR),
    ("song",),
)

# Append-only logs written by streaming jobs.
INVALID_REQUESTS = TableSpec("invalid_requests", MESSAGE)
RECEIVED_MESSAGES = TableSpec("received_messages", MESSAGE)
REPLAYED_LINES = TableSpec(
    "replayed_lines", record(msg_seq=LONG, line_no=LONG, run_no=INT, song=TEXT)
)
PASSED_REQUESTS = TableSpec(
    "passed_requests", record(msg_seq=LONG, song=TEXT, requester=INT, sent_epoch=LONG)
)
ANSWERS = TableSpec(
    "answers",
    record(
        msg_seq=LONG,
        requester=INT,
        song=TEXT,
        answered_from=TEXT,
        songs=ArrayType(TEXT),
    ),
)
MONITORED_MESSAGES = TableSpec(
    "monitored_messages",
    record(msg_seq=LONG, msg_key=TEXT, msg_value=TEXT, batch_no=LONG, batch_rows=LONG),
)
