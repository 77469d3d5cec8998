"""PII tests. All addresses and numbers are synthetic; 4111 1111 1111 1111 is a well-known test card number."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.llm import pii
from roadflow.llm.queries import personal_data
from tests.llm.corpus import corpus, make_documents, records, stored

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (a0😀",
    "b.c",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111 1111",
    "+1 (555) ",
    "5550123",
]
OBFUSCATED_FRAGMENTS = [
    *".＠+",
    " at ",
    " AT ",
    "[at]",
    " dot ",
    "(.)",
    " . ",
    "one ",
    "two",
    "plus ",
    "com",
    "jo",
]


def is_valid(kind, candidate):
    digits = [int(character) for character in candidate if character.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *m.span()) for kind, m in matches if is_valid(kind, m[0])),
        key=lambda s: s[1],
    )


def test_report_matches_brute_force(spark, corpus_dir):
    for row, doc in zip(
        records(personal_data(spark, corpus_dir)), stored(corpus_dir), strict=True
    ):
        spans = reference_spans(doc["text"] or "")
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            [s[0] for s in spans].count(k) for k in PATTERNS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert row["spans"] == "" or re.search("[0-9]", doc["text"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert [
        span[:3] for span in pii.find_spans(text) if span.is_plain
    ] == reference_spans(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(OBFUSCATED_FRAGMENTS), max_size=12).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert pii._prefilter_texts(pa.array([text])) == [text] or not pii.find_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example (dot) com"),
        ("email", "jo at mail dot example dot org"),
        ("email", "jo AT example.com"),
        ("email", "j\N{CYRILLIC SMALL LETTER O}＠exam\N{ZERO WIDTH SPACE}ple.com"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "１９２[.]０[.]２[.]１"),
        ("card", "4111 one one one one 1111 ١١١١"),
        ("phone", "plus four nine, three zero, five five five, zero one two three"),
        ("phone", "null drei null fünf fünf fünf null eins zwei"),
        ("phone", "(202) 555-0123"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguised):
    prefix = "😀\N{SOFT HYPHEN} one two, a [dot] b: "
    spans = pii.find_spans(f"{prefix}{disguised}; bye")
    assert spans == [(kind, len(prefix), len(prefix + disguised), False)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "look at the dot product",
        "one two three",
        "un 1.2.3",
        "4111111111111112",
    ],
)
def test_non_pii_text_is_not_flagged(text):
    assert pii.find_spans(text) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "+1 ", "one ", " at a", "a@"]
)
def test_long_partial_matches_take_linear_time(unit):
    start_time = time.process_time()
    pii.find_spans(unit * (100_000 // len(unit)))
    assert time.process_time() - start_time < 5


def test_masking_replaces_only_pii(spark):
    cases = {
        "é jo(at)example.com, 192.0.2.1 4111111111111111.": "é [EMAIL], [IP] [CARD].",
        "call +4111 1111 1117 now": "call [PHONE] now",
        "version 2.0": "version 2.0",
        "": "",
        None: None,
    }
    masked_rows = records(pii.mask_pii(corpus(spark, make_documents(cases))))
    assert [row["text"] for row in masked_rows] == list(cases.values())
