"""Detect and mask personal data (PII) by anchor expansion.

One Aho-Corasick pass finds the anchors for all detectors: at-signs, URL schemes, digit patterns and
keywords. A small parser then expands each anchor to its identifier's boundaries and validates it,
so text without anchors needs no further work. The whole job is a single scan with no shuffle.
"""

from collections.abc import Callable, Iterable
from itertools import product
from string import ascii_uppercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertide.llm import identifiers
from advertide.llm.frames import apply_text_udf, with_derived_columns

_FINDINGS_SCHEMA = (
    "struct<spans: array<struct<kind: string, start: int, stop: int>>, masked: string>"
)


class PiiDetector(NamedTuple):
    name: str
    anchors: list[str]
    expand: Callable[[str, int, int, int], identifiers.Expansion]


def _expand_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(combination) for combination in product(*choices)]


def _expand_case_variants(*words: str) -> list[str]:
    return [variant for word in words for variant in (word, word.title(), word.upper())]


PII_DETECTORS = (
    PiiDetector("email", ["@"], identifiers.email),
    PiiDetector("ip", _expand_combinations(digits, ".", digits), identifiers.ip),
    PiiDetector(
        "card", _expand_combinations(digits, ["", " ", "-"], digits), identifiers.card
    ),
    PiiDetector("phone", _expand_combinations("+", digits), identifiers.phone),
    PiiDetector(
        "spelled_email",
        _expand_case_variants("[at]", "(at)"),
        identifiers.spelled_email,
    ),
    PiiDetector(
        "ipv6", _expand_combinations(hexdigits, ":", hexdigits + ":"), identifiers.ipv6
    ),
    PiiDetector("url_login", ["://"], identifiers.url_login),
    PiiDetector(
        "street_address",
        _expand_combinations(
            " ", "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive".split()
        ),
        identifiers.street_address,
    ),
    PiiDetector(
        "iban",
        _expand_combinations(ascii_uppercase, ascii_uppercase, digits),
        identifiers.iban,
    ),
    PiiDetector(
        "account",
        _expand_case_variants("account", "acct", "routing", "ssn", "passport"),
        identifiers.account,
    ),
    PiiDetector(
        "local_phone",
        _expand_case_variants("tel", "telephone", "phone", "mobile", "fax"),
        identifiers.local_phone,
    ),
    PiiDetector(
        "secret",
        _expand_case_variants(
            "token",
            "secret",
            "password",
            "passwd",
            "apikey",
            "api_key",
            "api-key",
            "bearer",
        ),
        identifiers.secret,
    ),
)

Span = tuple[str, int, int]


def build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for index, detector in enumerate(PII_DETECTORS):
        for anchor in detector.anchors:
            automaton.add_word(anchor, (index, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return each detector's leftmost non-overlapping matches. Invalid ones still consume text."""
    cursors = [0] * len(PII_DETECTORS)
    matches = []
    for anchor_end, (index, length) in automaton.iter(text):
        anchor_start = anchor_end + 1 - length
        if anchor_start < cursors[index]:
            continue
        if expansion := PII_DETECTORS[index].expand(
            text, anchor_start, anchor_end + 1, cursors[index]
        ):
            start, cursors[index], is_valid = expansion
            if is_valid:
                matches.append((index, start, cursors[index]))
    return [
        (PII_DETECTORS[index].name, start, stop)
        for index, start, stop in sorted(matches)
    ]


def masked(text: str, spans: list[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans share the first span's placeholder."""
    parts, position = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, stop)
    return "".join([*parts, text[position:]])


def _detect_personal_data() -> Column:
    automaton = build_anchor_automaton()

    def detect_and_mask(data: bytes) -> tuple[list[Span], str | None]:
        text = data.decode(errors="replace")
        spans = find_spans(text, automaton)
        return spans, masked(text, spans) if spans else None

    return apply_text_udf(detect_and_mask, _FINDINGS_SCHEMA, F.col("text"))


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Scan each row's full text and add ``spans`` (kind, start, stop) and ``masked_text``.

    Offsets are in code points, and ``stop`` is exclusive. Spans are sorted in ``PII_DETECTORS``
    order, then by start; spans of different kinds may overlap. Null and empty texts have no spans
    and are copied to ``masked_text`` unchanged. Existing columns with these two names are replaced,
    other columns pass through, and duplicate rows are preserved.
    """
    return with_derived_columns(
        documents,
        _detect_personal_data(),
        lambda result: {
            "spans": result.spans,
            "masked_text": F.coalesce(result.masked, "text"),
        },
    )


def mask_personal_data(
    documents: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace ``text`` with the masked text from ``with_personal_data``, preserving all rows.

    If ``length_column`` is given, it is updated with the new length of each text that changed.
    """

    def build_columns(masked_text: Column) -> dict[str, Column]:
        columns = {"text": F.coalesce(masked_text, "text")}
        if length_column:
            columns[length_column] = F.coalesce(F.length(masked_text), length_column)
        return columns

    return with_derived_columns(
        documents, _detect_personal_data().masked, build_columns
    )
