"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.personal_data import find_spans, redact, redact_personal_data
from gleanery.llm.queries import personal_data_spans
from tests.llm.tables import read
from tests.support import make_df, sort_rows, collect_sorted_rows


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": ("@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        ".",
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": ("", r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (required_substring, pattern, is_valid) in REFERENCE_PII_RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_core_pii_spans_match_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        spans = find_reference_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = collect_sorted_rows(
        personal_data_spans(spark, corpus_dir).drop("top_score")
    )
    for row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert row[:-1] == expected_row[:-1] and row[-1].startswith(expected_row[-1])


TEXT_FRAGMENTS = [*"a@.-+ (é10", "256", "a.b", "1.2", "0255", "4111 1111", "5550100"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_linear_time_search_matches_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PII_RULES
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", "pay <IBAN> now"),
        ("pay GB83 WEST 1234 5698 7654 32 now", None),
        ("ES91 2100 0418 4502 0005 1332 BIC TESTESMM", "<IBAN> BIC TESTESMM"),
        ("ES9121000418450200051332 100 EUR", "<IBAN> 100 EUR"),
        ("BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32", "<IBAN> <IBAN>"),
        ("4111111111111111 1230", "<EMBEDDED_CARD> 1230"),
        ("order 4111111111111111 1230", None),
        ("4111111111111112", None),
        ("SSN: 078-05-1120", "SSN: <SSN>"),
        ("part 078-05-1120", None),
        ("SSN: 666-05-1120", None),
        ("Telefon (202) 555-0100.", "Telefon <LOCAL_PHONE>."),
        ("sum (202) 555-0100.", None),
        ("call +1 202 555 0100", "call <PHONE>"),
        ("root@10.0.0.1 and 10.0.0.2", "<EMAIL> and <IP>"),
    ],
)
def test_ambiguous_pii_is_validated_by_checksum_and_context(text, redacted):
    assert redact(text, find_spans(text)) == (redacted or text)


def test_context_adjusts_core_pii_score_without_dropping_span():
    scores = [
        find_spans(f"{word} 1.2.3.4")[0].score for word in ("version", "see", "server")
    ]
    assert scores == [0.3, 0.6, 0.9]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "@a", "+1(", "AB12 "])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert find_spans(unit * 300_000 + "@") == []


def test_redaction_changes_only_text_column(spark):
    rows = [(1, "to kim@example.com", "kept"), (2, None, None), (3, "", "")]
    documents_df = make_df(spark, "doc_id bigint, text string, spans string", rows)
    assert collect_sorted_rows(redact_personal_data(documents_df)) == [
        (1, "to <EMAIL>", "kept"),
        *rows[1:],
    ]
