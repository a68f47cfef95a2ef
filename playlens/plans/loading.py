"""Jobs that ingest raw logs and exports into stored play counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from playlens import schemas
from playlens.operators import ingest, listens, triplets
from playlens.operators.ingest import LengthLimits
from playlens.plans.inputs import play_totals, replace_play_counts
from playlens.session import cached
from playlens.sources.files import read_triplet_csv, create_small_df, write_triplet_csv
from playlens.sources.store import Store

logger = logging.getLogger(__name__)

# Number of leading lines of the provider's file to use for the preview export and the replay file.
HEAD_LINES = 200_000
REPLAY_LINES = 20_000


def listen_log_to_triplets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the plays per user and song in a raw listening log and export them as CSV.

    Returns ``user_id, song, plays`` as read back from the export.
    """
    store = Store(spark, data_dir, store_dir)
    plays = ingest.filter_accepted(
        ingest.parse_listen_log(store.source(schemas.LISTEN_LINES))
    )
    exported = export(store, "listen_triplets_csv", listens.count_plays(plays))
    return exported.select("user_id", "song", triplets.plays().alias("plays"))


def listen_log_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of a raw listening log with their reject reasons."""
    store = Store(spark, data_dir, store_dir)
    parsed = ingest.parse_listen_log(store.source(schemas.LISTEN_LINES))
    return store.save(schemas.LISTEN_REJECTS, ingest.filter_rejected(parsed))


def profile_tsv_to_csv(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert a provider's tab-separated play counts to CSV, leaving the values unchanged.

    Lines without exactly three fields are quarantined. Returns the records as read back from the export.
    """
    return convert_profile(Store(spark, data_dir, store_dir))


def profile_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines of a provider's file that conversion would reject, for reporting back to the provider."""
    store = Store(spark, data_dir, store_dir)
    parsed = ingest.parse_profile(store.source(schemas.PROFILE_LINES))
    return store.save(schemas.PROFILE_REJECTS, ingest.filter_rejected(parsed))


def profile_head_to_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lines: int = HEAD_LINES,
) -> DataFrame:
    """Export the first lines of a provider's file as a small CSV in file order, for experimentation."""
    store = Store(spark, data_dir, store_dir)
    head = ingest.profile_head(store.source(schemas.PROFILE_LINES), lines)
    write_triplet_csv(head.drop("row_no"), store.root / "profile_head_csv")
    return head


def profile_replay_file(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lines: int = REPLAY_LINES,
) -> DataFrame:
    """Export the first lines of a provider's file as a headerless CSV in file order, for replay."""
    store = Store(spark, data_dir, store_dir)
    head = ingest.profile_head(store.source(schemas.PROFILE_LINES), lines)
    return export(store, "profile_replay_csv", head.drop("row_no"), header=False)


def load_triplets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = LengthLimits(),
) -> DataFrame:
    """Overwrite the stored play counts with the valid records from the pending CSV exports."""
    store = Store(spark, data_dir, store_dir)
    _load_validated_records(store, _validate_exports(store, limits))
    return store.read(schemas.TRIPLETS).drop("triplet_id")


def load_triplets_rejects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = LengthLimits(),
) -> DataFrame:
    """Quarantine the CSV records that fail load validation, with their reject reasons and field lengths."""
    store = Store(spark, data_dir, store_dir)
    return store.save(
        schemas.LOAD_REJECTS, ingest.filter_rejected(_validate_exports(store, limits))
    )


def load_triplets_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limits: LengthLimits = LengthLimits(),
) -> DataFrame:
    """Load the pending CSV exports and return the counts of skipped, malformed, over-length and loaded lines."""
    store = Store(spark, data_dir, store_dir)
    counters = _load_validated_records(store, _validate_exports(store, limits))
    return create_small_df(
        spark,
        [tuple(counters.values())],
        schemas.record(**dict.fromkeys(counters, schemas.LONG)),
    )


def unusable_triplets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Split the stored play counts into a typed table and a quarantine table, and return the quarantined records.

    With ``strict``, any invalid count fails the job before anything is written.
    """
    store = Store(spark, data_dir, store_dir)
    with cached(triplets.with_reject_reason(store.read(schemas.TRIPLETS))) as validated:
        if strict:
            triplets.require_valid_counts(validated)
        store.table(schemas.TYPED_TRIPLETS).replace(ingest.filter_accepted(validated))
        return store.save(schemas.UNUSABLE_TRIPLETS, ingest.filter_rejected(validated))


def merge_listens_into_triplets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a delivery of listens into the play totals, writing only the changed (user, song) pairs.

    The totals are initialised from the stored play counts and supersede them for other jobs until the next load.
    The merge is idempotent: a delivery is identified by ``delivery`` or, if omitted, by its content fingerprint.
    Returns every total with its ``outcome``.
    """
    return merge_delivery(Store(spark, data_dir, store_dir), delivery)


def merge_delivery(store: Store, delivery: str | None = None) -> DataFrame:
    """Upsert a delivery of listens into the play totals unless already applied, and return all totals."""
    new_listens = store.source(schemas.LISTENS)
    totals = play_totals(store)
    if totals.version() == 0:
        totals.replace(
            listens.build_initial_totals(
                triplets.get_valid_ratings(store.read(schemas.TRIPLETS))
            )
        )
    delivery = delivery or listens.fingerprint(new_listens)
    if totals.has_applied(delivery):
        logger.info("delivery %s has been applied before", delivery)
    else:
        totals.upsert(
            listens.compute_updated_totals(totals.read(), new_listens, delivery),
            label=delivery,
        )
    return listens.delivery_outcomes(totals.read(), delivery)


def export(
    store: Store, name: str, records: DataFrame, header: bool = True
) -> DataFrame:
    """Write (user, song, count) records as the CSV export ``name`` and read them back."""
    write_triplet_csv(records, store.root / name, header)
    return read_triplet_csv(store.root / name, header)


def convert_profile(store: Store) -> DataFrame:
    """Export the provider's valid records as CSV and read them back. Invalid lines are quarantined."""
    with cached(
        ingest.drop_accepted_raw_text(
            ingest.parse_profile(store.source(schemas.PROFILE_LINES))
        )
    ) as parsed:
        store.table(schemas.PROFILE_REJECTS).replace(ingest.filter_rejected(parsed))
        return export(
            store,
            "profile_csv",
            ingest.filter_accepted(parsed).select(schemas.TRIPLET_FIELDS.fieldNames()),
        )


def load_export(store: Store, exported: DataFrame, limits: LengthLimits) -> DataFrame:
    """Overwrite the stored play counts with an internally generated export, and return them."""
    _load_validated_records(
        store, ingest.check_lengths(ingest.normalise_csv_records(exported), limits)
    )
    return store.read(schemas.TRIPLETS)


def load_listens(store: Store, limits: LengthLimits) -> DataFrame:
    """Rebuild the stored play counts from the listening log via a CSV export."""
    play_counts = listens.count_plays(store.source(schemas.LISTENS))
    return load_export(store, export(store, "listen_triplets_csv", play_counts), limits)


def load_listen_log(store: Store, limits: LengthLimits) -> DataFrame:
    """Like :func:`load_listens`, but read the raw log and quarantine its invalid lines."""
    with cached(
        ingest.drop_accepted_raw_text(
            ingest.parse_listen_log(store.source(schemas.LISTEN_LINES))
        )
    ) as parsed:
        store.table(schemas.LISTEN_REJECTS).replace(ingest.filter_rejected(parsed))
        exported = export(
            store,
            "listen_triplets_csv",
            listens.count_plays(ingest.filter_accepted(parsed)),
        )
    return load_export(store, exported, limits)


def _validate_exports(store: Store, limits: LengthLimits) -> DataFrame:
    return ingest.check_lengths(
        ingest.parse_triplet_csv(store.source(schemas.TRIPLET_LINES)), limits
    )


def _load_validated_records(store: Store, validated: DataFrame) -> dict[str, int]:
    """Parse once, quarantine the rejects and write the valid records. Return the counters observed during that write."""
    observation = Observation()
    with cached(ingest.drop_accepted_raw_text(validated)) as parsed:
        store.table(schemas.LOAD_REJECTS).replace(ingest.filter_rejected(parsed))
        accepted = ingest.filter_accepted(
            parsed.observe(observation, *ingest.load_counters())
        )
        replace_play_counts(store, accepted.withColumnRenamed("line_no", "triplet_id"))
    logger.info("loaded %d records: %s", observation.get["n_loaded"], observation.get)
    return observation.get
