"""PII detection and redaction using pattern matching, validation and context-based scoring.

Email addresses, IPv4 addresses, card numbers and international phone numbers are always reported
once validated. Other entity types are prone to false positives and must meet a score threshold.
Every search runs in linear time, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from gleanery.llm.texts import apply_text_udf

THRESHOLD = 0.5
CONTEXT_WINDOW_CHARS = 40
CONTEXT_SCORE_ADJUSTMENT = 0.3

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
# Digit sum of 2 * d, indexed by digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
_IBAN_PATTERN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
# Countries whose IBANs end with a full four-character group, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT BA EE KZ LT LU XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    32: "LC",
}
_IBAN_LENGTH_BY_COUNTRY = {
    code: length
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    for code in codes.split()
}
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


class Span(NamedTuple):
    """A PII match from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED_DIGITS[int(d)] for d in digits[-2::-2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = account.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address offsets, scanning backwards from each `@` to avoid testing every word."""
    end = at_index = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(end, at_index)
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_EMAIL_LOCAL_CHARS))
        if start < at_index:
            end = domain.end()
            yield start, end


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of candidate IBANs.

    Matches are truncated to the country's IBAN length, because a trailing word such as `BIC`
    looks like another group.
    """
    end = 0
    while match := _IBAN_PATTERN.search(text, end):
        iban_length = _IBAN_LENGTH_BY_COUNTRY.get(match[0][:2])
        group_ends = [*accumulate(map(len, match[0].split(" ")))]
        end = (
            match.start() + iban_length + group_ends.index(iban_length)
            if iban_length in group_ends
            else match.end()
        )
        yield match.start(), end


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    Attributes:
        score: base score of a validated match with no context words nearby.
        supporting, opposing: space-separated lowercase context words that raise or lower the score.
        always: whether to report validated matches regardless of score or overlap.
    """

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str = "order invoice isbn serial tracking sku"
    always: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each validated match, from left to right."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                left_context = text[max(start - CONTEXT_WINDOW_CHARS, 0) : start]
                context = (
                    f"{left_context} {text[end : end + CONTEXT_WINDOW_CHARS]}".lower()
                )
                context_words = set(_WORD_PATTERN.findall(context))
                has_supporting = not context_words.isdisjoint(self.supporting.split())
                has_opposing = not context_words.isdisjoint(self.opposing.split())
                score = self.score + CONTEXT_SCORE_ADJUSTMENT * (
                    has_supporting - has_opposing
                )
                yield Span(self.kind, start, end, round(min(max(score, 0.0), 1.0), 6))


# Context words are in English, German, French and Spanish.
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon handy téléphone teléfono móvil"
)
RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_addresses,
        bool,
        0.85,
        "email mail contact kontakt courriel correo contacto",
        "placeholder sample",
        always=True,
    ),
    Recognizer(
        "ip",
        _make_regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.6,
        "ip address host server client adresse serveur dirección servidor",
        "version release build section versión",
        always=True,
    ),
    Recognizer(
        "card",
        _make_regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        _CARD_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        _find_ibans,
        passes_mod_97,
        0.85,
        "iban account bank konto compte banque cuenta banco",
    ),
    # A card number embedded in a longer run of digits, e.g. followed by its expiry date.
    Recognizer(
        "embedded_card",
        _make_regex_matcher(
            r"[2-6](?<![\w.].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\b"
        ),
        _is_card,
        0.55,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _make_regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.35,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_phone",
        _make_regex_matcher(r"[(0-9](?<![\w+].)[0-9][ ().0-9-]{6,18}[0-9]\b"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> list[Span]:
    """Return the PII spans in `text`, ordered by recognizer and then by start offset.

    Unless its recognizer sets `always`, a span is skipped if it scores below `threshold` or is
    fully covered by earlier spans.
    """
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.find(text):
            has_uncovered_chars = 0 in covered[span.start : span.end]
            if recognizer.always or (span.score >= threshold and has_uncovered_chars):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as `<EMAIL>`, merging overlapping spans."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"<{span.kind.upper()}>"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a `spans` column with the PII detected in each row's full `text`, without a shuffle.

    Null and empty texts have no spans. An existing `spans` column is overwritten, and all other
    columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> list[list[tuple]]:
        return [
            [*map(tuple, find_spans(text, recognizers, threshold))]
            for text in texts.to_pylist()
        ]

    return documents.withColumn("spans", apply_text_udf(detect_batch, _SPANS_SCHEMA))


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace PII in `text` with placeholders. No rows are dropped, and nulls are preserved."""

    def redact_batch(texts: pa.Array) -> list[str | None]:
        detections = (
            (text, find_spans(text, recognizers, threshold))
            for text in texts.to_pylist()
        )
        return [redact(text, spans) if spans else None for text, spans in detections]

    return documents.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, "string"), "text")
    )
