"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertide.llm.personal_data import (
    PII_DETECTORS,
    build_anchor_automaton,
    find_spans,
    mask_personal_data,
    masked,
    with_personal_data,
)
from advertide.llm.queries import BASE_PII_KINDS, personal_data_spans
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

AUTOMATON = build_anchor_automaton()


def _is_valid_card_number(value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)[::-1]
    luhn_sum = sum(
        int(d) for i, digit in enumerate(digits) for d in str(int(digit) * (1 + i % 2))
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def find_pii_with_regex(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+- (a1é😀\n",
    "b.c",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+49",
]


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "x@y.z", "4111111111111111"]), max_size=30)
)
def test_base_pii_kinds_match_reference_regexes(fragments):
    text = "".join(fragments)
    spans = [span for span in find_spans(text, AUTOMATON) if span[0] in BASE_PII_KINDS]
    assert spans == find_pii_with_regex(text)


def test_anchors_are_unique_across_detectors():
    assert len(AUTOMATON) == sum(
        len(set(detector.anchors)) for detector in PII_DETECTORS
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 to a.b@mail.example.com.", "😀 to <EMAIL>."),
        ("ann [at] example [dot] org!", "<SPELLED_EMAIL>!"),
        ("at 192.0.2.1 or 2001:db8::1.", "at <IP> or <IPV6>."),
        ("ftp://ann:pw@localhost/x", "ftp://<URL_LOGIN>@localhost/x"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: <IBAN> BIC"),
        (
            "to GB82WEST12345698765432, 12b Old Mill Street.",
            "to <IBAN>, <STREET_ADDRESS>.",
        ),
        (
            "Account no. 12-345678, SSN 000-12-3456",
            "Account no. <ACCOUNT>, SSN <ACCOUNT>",
        ),
        ("Tel: (555) 555-0100 or +1 (555) 555-0199.", "Tel: <LOCAL_PHONE> or <PHONE>."),
        ('access_token = "abc123def456"', 'access_token = "<SECRET>"'),
        ("4111-1111-1111-1111@192.0.2.1 x", "<EMAIL> x"),
    ],
)
def test_masks_identifiers_at_exact_boundaries(text, expected):
    assert masked(text, find_spans(text, AUTOMATON)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "meet @ 12:30:45 at https://example.org:8080/a, or a@b",
        "999.1.1.1, 4111 1111 1111 1112 and +1 555",
        "IBAN GB83 WEST 1234 5698 7654 32; an account 1914-1918; hotel 5550100",
        "the Main Street, 3 Great Stories, 2 miles of Road",
        "password: required, tokens = 12345678, x[1::2], std::dec",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_spans(text, AUTOMATON) == []


@pytest.mark.parametrize(
    "unit", ["1", "a", "1.", "a@", "+1", "a:", "://", "token", "DE11 "]
)
def test_long_repetitive_input_does_not_hang(unit):
    assert find_spans(unit * 50_000 + " x@y.z", AUTOMATON)[0][0] == "email"


def test_handles_edge_case_rows(spark):
    long_text = prose(100_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "x@y.z"),
        (None, "x@y.z"),
        (3, f"{long_text} 10.0.0.1"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = [None, "", "<EMAIL>", "<EMAIL>", f"{long_text} <IP>"]
    annotated = with_personal_data(docs_df).collect()
    redacted = mask_personal_data(docs_df).collect()
    assert (
        [row.masked_text for row in annotated]
        == [row.text for row in redacted]
        == expected
    )
    assert [len(row.spans) for row in annotated] == [0, 0, 1, 1, 1]
    assert_conflicting_columns_preserved(annotated + redacted)
    assert with_personal_data(docs_df.limit(0)).isEmpty()


def test_report_matches_reference_regexes_in_single_scan(spark, sample_dir):
    report_df = personal_data_spans(spark, sample_dir)
    assert get_query_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(report_df)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in report_df.join(docs_df, "doc_id").collect():
        spans = find_pii_with_regex(row.text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(spans_str.encode()).hexdigest()
        assert row.spans.startswith(spans_str)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            spans_str.count(kind) for kind in PATTERNS
        ]
