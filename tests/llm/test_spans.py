"""Test PII and secret detection against Python regular expressions. All addresses, numbers and keys are fake."""

import hashlib
import random
import re

import pytest

from playlens.llm import pii, queries, secret_scan
from playlens.llm.secret_scan import Ownership
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_document_texts,
    uses_python,
    add_conflicting_columns,
    write_documents,
)
from tests.support import executed_plans


def extract_digits(match):
    return [int(character) for character in match[0] if character in "0123456789"]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *"  \n\x00..--@@+_()=:'\"é🎵٣ſK017",
    *"a b.c a@b.c 1.2 10.0.0.1 256 0000000000255 99999999999 4111 4111111111111111 +49 555-0100 123456".split(),
    *"token TOKEN: ſecret= Password= api_key ApiKey passwd AKIA ABCDEFGH01234567 0123456789ab cdef".split(),
]
LONG_REPETITIVE_TEXTS = [
    "1 " * 20_000,
    "a@b" + ".c" * 20_000,
    "a@b.c token=abcdef " * 3000,
    "+1" + " " * 20_000,
    "7" * 3000,
]


def build_report_brute_force(rows, rules):
    for doc_id, text in rows:
        spans = [
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(
                pattern, text if kind != "email" or "@" in text else ""
            )
            if is_valid(match)
        ]
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
        )
        counts = (sum(span[2] == kind for span in spans) for kind in rules)
        yield doc_id, *counts, hashlib.sha256(
            formatted_spans.encode()
        ).hexdigest(), formatted_spans


@pytest.fixture(scope="module")
def tricky_dir(tmp_path_factory):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    return write_documents(
        tmp_path_factory.mktemp("tricky"),
        [*EDGE_CASE_ROWS, *enumerate(texts + LONG_REPETITIVE_TEXTS, 1000)],
    )


@pytest.mark.parametrize("data_dir", ["small", "tricky"], indirect=True)
@pytest.mark.parametrize(
    ("report", "kinds"),
    [(queries.personal_data_report, PII_RULES), (queries.secrets_report, SECRET_RULES)],
)
def test_base_spans_match_reference_regexes(spark, data_dir, report, kinds):
    with executed_plans(spark) as plans:
        rows = report(spark, data_dir).collect()
    base_spans = [
        ",".join(span for span in row.spans.split(",") if span.split(":")[0] in kinds)
        for row in rows
    ]
    actual = [
        (*row[: len(kinds) + 2], formatted_spans)
        for row, formatted_spans in zip(rows, base_spans, strict=True)
    ]
    assert to_multiset(actual) == to_multiset(
        build_report_brute_force(read_document_texts(data_dir), kinds)
    )
    assert any(base_spans) and not uses_python(plans)


def test_checksums_validate_matches_and_context_words_adjust_score(spark):
    expected = {
        "4111 1111 1111 1111": [("card", 75)],
        "Her Visa card: 4111 1111 1111 1111": [("card", 100)],
        "4111 1111 1111 1111 is the tracking code": [("card", 55)],
        f"card {'x ' * 30}4111 1111 1111 1111": [("card", 75)],
        "card 4111 1111 1111 1112": [],
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 85)],
        "IBAN GB82WEST12345698765432": [("iban", 100)],
        "IBAN GB83WEST12345698765432": [],
        "SSN 123-45-6789": [("ssn", 65)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing number 123456780": [("routing", 60)],
        "routing number 123456789": [],
        "Téléphone: (555) 010-0199": [("local_phone", 65)],
        "call +1 (555) 010-0199": [("phone", 100)],
        "version 1.2.3.4": [("ip", 50)],
    }
    results = pii.find(
        add_conflicting_columns(documents(spark, enumerate(expected)))
    ).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in results
    } == expected


def test_redacts_pii_in_place(spark):
    expected = {
        None: None,
        "": "",
        "\ufeff🎵\x00 a@b.example, 🎵 10.0.0.1": "\ufeff🎵\x00 [EMAIL], 🎵 [IP]",
        "10.0.0.1@b.example and x.10.0.0.1.y@b.example!": "[IP] and [EMAIL]!",
    }
    redacted_df = pii.redact(
        add_conflicting_columns(documents(spark, enumerate(expected)))
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def test_ownership_distinguishes_examples_from_live_credentials(spark, like_a_cluster):
    rows = [
        *(
            (n, "token = c0p13dFromAManual", f"repo{n % 12}", f"owner{n % 6}")
            for n in range(120)
        ),
        *((200 + n, "password: 9fKq2LmZx7", f"repo{n}", "acme") for n in range(12)),
        *[
            (
                300,
                "secret=t7Hs0pWv4n 'Sh4redOpaqueValueOfMoreThan32Letters'",
                "one",
                "acme",
            )
        ]
        * 2,
        (
            None,
            "API_KEY = t7Hs0pWv4n 'Sh4redOpaqueValueOfMoreThan32Letters'",
            None,
            None,
        ),
        (
            400,
            "password=changeme123 'L0nelyOpaqueValueOfMoreThan32Letters'",
            "one",
            "acme",
        ),
        (500, f"ghp_{'a1B2c3D4' * 4} ftp://ann:s3cr3tPw@host.invalid", "one", "acme"),
        (600, None, "one", "acme"),
    ]
    results = secret_scan.scan(
        add_conflicting_columns(documents(spark, rows)), Ownership(repository="lang")
    ).collect()
    actual = [
        (
            row.doc_id,
            *((s.kind, s.n_repositories, s.n_owners, s.verdict) for s in row.spans),
        )
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        [
            *((n, ("assign", 12, 6, "example")) for n in range(120)),
            *((200 + n, ("assign", 12, 1, "live")) for n in range(12)),
            *((doc_id, ("assign", 2, 2, "unclear")) for doc_id in (300, 300, None)),
            (400, ("assign", 1, 1, "unclear"), ("opaque", 1, 1, "live")),
            (500, ("service_token", 1, 1, "live"), ("url_login", 1, 1, "live")),
            (600,),
        ]
    )


def test_redacts_secrets_except_example_credentials(spark):
    example_rows = [
        (n, "token = c0p13dFromAManual", "en", f"owner{n}", 0) for n in range(10)
    ]
    unchanged_rows = [
        *example_rows,
        (20, None, None, None, None),
        *[(21, "plain words", "en", "acme", 0)] * 2,
    ]
    input_df = add_conflicting_columns(
        documents(
            spark,
            [*unchanged_rows, (30, f'é token = "{"0a1b2c3d" * 5}" é', "en", "acme", 0)],
        )
    )
    expected_df = add_conflicting_columns(
        documents(
            spark, [*unchanged_rows, (30, 'é token = "[ASSIGN]" é', "en", "acme", 22)]
        )
    )
    redacted_df = secret_scan.redact(input_df)
    assert (redacted_df.dtypes, to_multiset(redacted_df)) == (
        input_df.dtypes,
        to_multiset(expected_df),
    )
