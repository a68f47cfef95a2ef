"""Detect secrets and classify them by how many repositories and owners in the corpus contain them.

A key shared by many unrelated owners is treated as an example copied from documentation. One that looks random and has
a single owner is probably live. Uses only built-in Spark functions, and aggregates candidates by their SHA-256 hash,
never by their plaintext value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm import spans
from playlens.llm.arrays import let
from playlens.llm.corpus import text_or_empty
from playlens.operators import skew
from playlens.session import materialize_as_parquet

LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"

_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxxx"
_MIN_DISTINCT_CHARACTERS = 8


@dataclass(frozen=True)
class Detector:
    """Regex detector for one kind of secret.

    The secret is capture group ``group``, which must end the match and have at least ``min_length`` characters.
    A ``tentative`` pattern is prone to false positives, so its matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False

    def find(self, text: Column) -> Column:
        candidates = spans.matches(text, self.pattern, self._candidate)
        return F.filter(
            candidates,
            lambda span: span["end"] - span["secret_start"] >= self.min_length,
        )

    def _candidate(self, match: spans.Match) -> Column:
        def build_span(secret: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                (match.end - F.length(secret)).alias("secret_start"),
                F.sha2(secret, 256).alias("secret_sha256"),
                _looks_live(secret).alias("looks_live"),
            )

        return let(
            (
                F.regexp_extract(match.value, self.pattern, self.group)
                if self.group
                else match.value
            ),
            build_span,
        )


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        group=1,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}+"),
    Detector("hex", r"[0-9a-f]{24,}+"),
    Detector(
        "service_token",
        r"(?:gh[opsu]_|glpat-|xox[abps]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}+",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{32,}+)",
        group=1,
    ),
    Detector("url_login", r"://([^\s/:@]++:[^\s/@]++@)", group=1, min_length=9),
    Detector(
        "opaque",
        r"""["'](?=[\w+/-]*?[0-9])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])([\w+/-]{32,}+={0,2})""",
        group=1,
        tentative=True,
    ),
)


@dataclass(frozen=True)
class Ownership:
    """Repository and owner column names, and the minimum counts for classifying a secret as an example.

    Repositories with the same name are counted separately for each owner. Null counts as a distinct value.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def scan(
    documents: DataFrame,
    ownership: Ownership = Ownership(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with spans sorted by start and then by detector order.

    A span has ``kind, start, end, secret_start, secret_sha256, looks_live, n_repositories, n_owners`` and a
    ``verdict``: example, live or unclear. Null or empty text yields no spans. Duplicate rows get identical results
    and do not inflate the counts. Other columns are ignored and cannot cause name collisions.
    """
    return _find_classified_spans(
        documents, ownership, detectors, carried="doc_id"
    ).select("row.doc_id", "spans")


def redact(
    documents: DataFrame,
    ownership: Ownership = Ownership(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Mask secrets in ``text``, except those classified as examples. All rows and columns are preserved.

    Null text stays null. If an ``n_chars`` column exists, it is recomputed for redacted rows.
    """
    sensitive_spans = F.filter("spans", lambda span: span["verdict"] != EXAMPLE)
    classified = _find_classified_spans(
        documents, ownership, detectors, carried="*"
    ).withColumn("spans", sensitive_spans)
    masked = classified.withColumn(
        "masked", spans.masked(F.col("row.text"), F.col("spans"), start="secret_start")
    )
    overrides = {
        "text": F.col("masked"),
        "n_chars": F.when(F.size("spans") > 0, F.length("masked")).otherwise(
            F.col("row.n_chars")
        ),
    }
    return masked.select(
        *(
            overrides.get(name, F.col("row")[name]).alias(name)
            for name in documents.columns
        )
    )


def _looks_live(secret: Column) -> Column:
    has_diverse_chars = (
        F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER)
        & has_diverse_chars
    )


def _find_classified_spans(
    documents: DataFrame,
    ownership: Ownership,
    detectors: Sequence[Detector],
    carried: str,
) -> DataFrame:
    """Return the ``carried`` pass-through columns as a ``row`` struct, along with the classified ``spans``.

    The scan is materialized so it runs only once. Rows without a match are never shuffled.
    """
    candidates = spans.combine_sorted(
        [detector.find(text_or_empty()) for detector in detectors]
    )
    scanned = materialize_as_parquet(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.struct(carried).alias("row"),
            F.col(ownership.repository).alias("repository"),
            F.col(ownership.owner).alias("owner"),
            candidates.alias("candidates"),
        )
    )
    matches = scanned.select(
        "row_id",
        "repository",
        "owner",
        F.posexplode("candidates").alias("place", "span"),
    )
    matches = matches.withColumn("secret_sha256", F.col("span.secret_sha256"))
    with_counts = skew.join_lookup_tables(
        matches, "row_id", {"secret_sha256": _count_repositories_and_owners(matches)}
    )

    is_tentative = F.col("span.kind").isin(
        [detector.kind for detector in detectors if detector.tentative]
    )
    finding = F.struct("span.*", "n_repositories", "n_owners", "verdict").alias(
        "finding"
    )
    findings = (
        with_counts.withColumn("verdict", _classify_secret(ownership))
        .filter(~is_tentative | (F.col("verdict") == LIVE))
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", finding)))["finding"].alias(
                "spans"
            )
        )
    )
    flagged = (
        scanned.filter(F.size("candidates") > 0)
        .join(findings, "row_id", "left")
        .select("row", "spans")
    )
    clean = scanned.filter(F.size("candidates") == 0).select("row")
    return flagged.unionByName(clean, allowMissingColumns=True).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _count_repositories_and_owners(matches: DataFrame) -> DataFrame:
    """Return ``secret_sha256, n_repositories, n_owners``. Partial aggregation at each step limits hot-key skew."""
    repositories = matches.select("secret_sha256", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_sha256", "owner").count()
    return owners.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _classify_secret(ownership: Ownership) -> Column:
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    return (
        F.when(
            (n_owners >= ownership.example_owners)
            & (n_repositories >= ownership.example_repositories),
            EXAMPLE,
        )
        .when((n_owners == 1) & F.col("span.looks_live"), LIVE)
        .otherwise(UNCLEAR)
    )
