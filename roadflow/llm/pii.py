"""PII detection and masking for email addresses, IPv4 addresses, card numbers and phone numbers.

*Plain* identifiers are detected in the raw text. A second pass scans the deobfuscated text and maps its
spans back to the source. All patterns run in linear time, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from roadflow.llm.batches import make_chunked_udf
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.deobfuscation import PREFILTER_PATTERN, NormalisedText

KINDS = ("email", "ip", "card", "phone")
_CHUNK_BYTES = 8 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_plain": pa.bool_(),
    }
)


class Span(NamedTuple):
    """An identifier's location in the source text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    is_plain: bool


class _Detector(NamedTuple):
    kind: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool] = bool
    only_if_spelled: bool = False

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of leftmost non-overlapping matches. Invalid matches are dropped, not shortened."""
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if self.is_valid(match[0])
        )


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _has_alphabetic_tld(found: str) -> bool:
    tld = found.rpartition(".")[2]
    return len(tld) > 1 and tld.isalpha()


# (*SKIP) is only an optimisation: a match that fails after a run also fails from any later start in that run.
_EMAIL = regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_GROUPS = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_NUMERIC_DETECTORS = (
    _Detector("ip", regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    _Detector("card", _DIGIT_GROUPS, _is_card),
    _Detector("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
_SOURCE_DETECTORS = (_Detector("email", _EMAIL), *_NUMERIC_DETECTORS)
# Standard card and phone formats, which the patterns above miss when adjacent to another number.
_FORMATTED_CARD = (
    r"\b[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_FORMATTED_PHONE = (
    r"(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}-)[0-9]{3}-[0-9]{4}\b"
)
_NORMALISED_DETECTORS = (
    _Detector("email", _EMAIL, _has_alphabetic_tld),
    *_NUMERIC_DETECTORS,
    _Detector("card", regex.compile(_FORMATTED_CARD), _is_card),
    _Detector("phone", regex.compile(_FORMATTED_PHONE)),
    _Detector("phone", _DIGIT_GROUPS, _is_phone, only_if_spelled=True),
)


def find_spans(text: str) -> list[Span]:
    """Return PII spans sorted by start, then kind, skipping any covered by earlier spans of the same kind."""
    spans = [
        Span(detector.kind, *span, True)
        for detector in _SOURCE_DETECTORS
        for span in detector.find(text)
    ]
    covered = {kind: bytearray(len(text)) for kind in KINDS}
    for kind, start, end, _ in spans:
        covered[kind][start:end] = b"\1" * (end - start)

    normalised = NormalisedText(text)
    for detector in _NORMALISED_DETECTORS:
        for normalised_span in detector.find(normalised.text):
            start, end = normalised.source_span(*normalised_span)
            is_eligible = not detector.only_if_spelled or any(
                map(str.isalpha, text[start:end])
            )
            if is_eligible and 0 in covered[detector.kind][start:end]:
                spans.append(Span(detector.kind, start, end, False))
                covered[detector.kind][start:end] = b"\1" * (end - start)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _mask_text(text: str) -> str | None:
    """Replace each PII span with `[KIND]`, merging overlaps. Return None if no PII is found."""
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, with None where a fast regex check rules out PII."""
    return pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, None
    ).to_pylist()


def find_pii(docs: DataFrame) -> DataFrame:
    """Add or replace `pii_spans` with the `Span`s in each full text, sorted by start, then `KINDS` order.

    Null or empty texts have no spans. Spans of different kinds may overlap. Duplicate rows are scanned
    independently.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text) if text else [] for text in _prefilter_texts(texts)],
            pa.list_(_SPAN_TYPE),
        )

    schema = "array<struct<kind string, start int, end int, is_plain boolean>>"
    spans = make_chunked_udf(docs.sparkSession, scan_batch, schema, _CHUNK_BYTES)(
        to_valid_utf8()
    )
    return docs.withColumn("pii_spans", spans)


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Nulls and texts without PII are unchanged."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_text(text) if text else None for text in _prefilter_texts(texts)],
            pa.string(),
        )

    masked = make_chunked_udf(docs.sparkSession, mask_batch, "string", _CHUNK_BYTES)(
        to_valid_utf8()
    )
    return docs.withColumn("text", coalesce(masked, col("text").cast("string")))
