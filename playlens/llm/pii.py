"""PII detection: regexes find candidate spans, validators check them, and context keywords adjust their scores.

Detection is a single projection of built-in Spark functions, so it needs no shuffle. The patterns use possessive
quantifiers and match only from the start of a character run, which keeps matching linear and avoids stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm import spans
from playlens.llm.arrays import let, total
from playlens.llm.corpus import text_or_empty

# Confidence scores range from 0 to 100.
MIN_SCORE = 50
POSITIVE_CONTEXT_BONUS = 35
NEGATIVE_CONTEXT_PENALTY = 20
CONTEXT_CHARACTERS = 40


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""

    def luhn_term(character: Column, index: Column) -> Column:
        value = character.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return let(
        _digits(value),
        lambda digits: F.when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_iban(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "))
    return let(
        compact,
        lambda account: F.length(account).between(15, 34) & passes_mod_97(account),
    )


def _is_routing_number(value: Column) -> Column:
    weights = F.lit([3, 7, 1])
    return (
        total(
            F.transform(
                F.split(value, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
            )
        )
        % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type. A validated match gets the base ``score``, adjusted by context keywords."""

    kind: str
    pattern: str
    score: int
    confirms: Callable[[Column], Column] | None = None
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ("example", "sample", "dummy", "test")

    def find(self, text: Column, min_score: int) -> Column:
        return F.filter(
            spans.matches(text, self.pattern, self._scored),
            lambda span: span["score"] >= min_score,
        )

    def _scored(self, match: spans.Match) -> Column:
        context_size = F.lit(CONTEXT_CHARACTERS)
        score = let(
            F.concat_ws(
                " ",
                F.right(match.before, context_size),
                F.left(match.after, context_size),
            ),
            self._score_in,
        )
        return F.struct(
            F.lit(self.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            (
                F.when(self.confirms(match.value), score) if self.confirms else score
            ).alias("score"),
        )

    def _score_in(self, context: Column) -> Column:
        score = F.lit(self.score)
        for keywords, delta in (
            (self.supporting, POSITIVE_CONTEXT_BONUS),
            (self.doubting, -NEGATIVE_CONTEXT_PENALTY),
        ):
            if keywords:
                score += F.when(
                    context.rlike(rf"(?iu)\b(?:{'|'.join(keywords)})\b"), delta
                ).otherwise(0)
        return F.least(score, F.lit(100))


_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# At the default threshold, the first five are reported in any context. The rest resemble ordinary numbers, so they
# need a supporting keyword.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=85,
        supporting=("mail", "email", "contact", "kontakt", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=70,
        confirms=_is_ip,
        supporting=("ip", "address", "host", "client", "login"),
        doubting=("version", "release", "section", "example"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=75,
        confirms=_is_card,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "cvv",
            "karte",
            "carte",
            "tarjeta",
        ),
        doubting=("order", "invoice", "tracking", "isbn", "example", "test"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=75,
        confirms=_is_phone,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        score=85,
        confirms=_is_iban,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w.-]\w)[0-9]{8}(?![\w-])",
        score=25,
        confirms=_is_routing_number,
        supporting=("routing", "aba", "wire"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]\w)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=30,
        confirms=_is_social_security_number,
        supporting=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][\x20.-].)[0-9]{2,3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        score=30,
        supporting=_PHONE_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans (``kind, start, end, score``) in a text, sorted by start and then by recognizer order."""
    return spans.combine_sorted(
        [recognizer.find(text, min_score) for recognizer in recognizers]
    )


def find(
    documents: DataFrame,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, replacing any existing column with that name.

    A null or empty text has no spans. A match that fails validation is dropped, and its substrings are not retried.
    Spans of different kinds may overlap. Rows are processed independently, so duplicate rows get the same result.
    """
    return documents.withColumn(
        "spans", find_pii_spans(text_or_empty(), min_score, recognizers)
    )


def redact(
    documents: DataFrame,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. A null text stays null."""
    pii_spans = find_pii_spans(text_or_empty(), min_score, recognizers)
    return documents.withColumn("text", spans.masked(F.col("text"), pii_spans))
