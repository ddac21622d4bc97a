"""Tests for PII detection and masking. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import random
import re
import time

import pytest

from tallymill.llm import plans
from tallymill.llm.personal_data import (
    PATTERN_PII_KINDS,
    SpanFinder,
    find_personal_data,
    masked,
)
from tests.compare import assert_rows_equal
from tests.frames import read_rows
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_anchor_search_matches_full_regex_scan():
    fragments = [
        *"@@..+- ()_ab😀\n0129",
        "255",
        "256",
        "1.2",
        ".3.4",
        "007",
        "4111111111111111",
        "+49 30",
        "x@y.z",
        "5555",
    ]
    rng = random.Random(0)
    finder = SpanFinder()
    detected_kinds = set()
    for _ in range(8000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        spans = finder.spans(text)
        assert spans == reference_pii_matches(text), text
        detected_kinds |= {kind for kind, _, _ in spans}
    assert detected_kinds == set(PATTERN_PII_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "ftp://anna:pw1@files/x or https://example.org/a",
            "ftp://[URL_LOGIN]@files/x or https://example.org/a",
        ),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", "IBAN: [IBAN]."),
        ("IBAN GB82WEST12345698765433", None),
        ("Account no. 12-345678, account 12", "Account no. [ACCOUNT], account 12"),
        ("SSN 123-45-6789 and ssn 000-45-6789", "SSN [SSN] and ssn 000-45-6789"),
        ("Tel: (030) 555-0100, hotel 5550100", "Tel: [LOCAL_PHONE], hotel 5550100"),
        ("Address: 12 Old Mill Road, upstairs", "Address: [STREET_ADDRESS], upstairs"),
        (
            'token = "0a1b2c3d4e5f" but password: required.',
            'token = "[SECRET]" but password: required.',
        ),
        ("😀 4111111111111111@example.org!", "😀 [EMAIL]!"),
    ],
)
def test_masks_only_valid_values_after_context_keywords(text, expected):
    assert SpanFinder().masked(text) == (expected or text)


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "+1", "1 ", "a.", "http://", "token=", "tel 1"]
)
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    SpanFinder().spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_corpus_spans_match_full_regex_scan(spark, data_dir):
    expected = []
    for doc in read_rows(data_dir, "documents"):
        spans = reference_pii_matches(doc["text"] or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *[sum(span[0] == kind for span in spans) for kind in PATTERNS],
                digest,
            )
        )
    assert_rows_equal(
        plans.personal_data_spans(spark, data_dir).drop("spans"), expected
    )


def test_handles_edge_cases_and_empty_input(frame, odd_docs, no_docs):
    assert_rows_equal(
        find_personal_data(odd_docs), [(row[0], []) for row in make_edge_case_rows()]
    )
    assert find_personal_data(no_docs).isEmpty()
    assert_rows_equal(
        frame([(1, None), (2, "at 10.0.0.1")], DOC_SCHEMA).select(masked("text")),
        [("",), ("at [IP]",)],
    )
