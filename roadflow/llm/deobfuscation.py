"""Deobfuscate identifiers in text while tracking character offsets into the original.

A *transducer* rewrites the matches of one pattern. Transducers run in sequence and each produces an
`Alignment`, so a span of the normalised text can be mapped back to its offsets in the source text.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import regex

# Cyrillic and Greek letters and typographic marks, paired by position with the ASCII they resemble.
_HOMOGLYPHS = "аеорсухіјѕԁһАВЕКМНОРСТХІЈЅαοινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−。"
_HOMOGLYPH_REPLACEMENTS = "aeopcyxijsdhABEKMHOPCTXIJSaoivpuABEZHIKMNOPTYX-----."
# Soft hyphen, zero-width space and joiners, direction marks, word joiner and byte order mark.
_INVISIBLE_CHARS = "".join(
    map(chr, (0x00AD, 0x200B, 0x200C, 0x200D, 0x200E, 0x200F, 0x2060, 0xFEFF))
)
# The digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|point|punkt|punto"
# Top-level domains common enough to treat a preceding bare "at" as an obfuscated "@".
_COMMON_TLDS = "com|org|net|edu|gov|info|io|co|eu|uk|us|ca|au|de|fr|es|nl|ch"


def _build_ascii_map() -> dict[int, str]:
    """Map homoglyphs, non-ASCII digits, and full-width, circled or styled characters to ASCII."""
    table = dict(zip(map(ord, _HOMOGLYPHS), _HOMOGLYPH_REPLACEMENTS, strict=True))
    for codepoint in chain(
        range(0xA0, 0x3001), range(0xFE50, 0xFF60), range(0x1D400, 0x1D800)
    ):
        normalised = str(
            unicodedata.decimal(
                chr(codepoint), unicodedata.normalize("NFKC", chr(codepoint))
            )
        )
        if len(normalised) == 1 and normalised.isascii():
            table[codepoint] = normalised
    return table


_ASCII_MAP = _build_ascii_map()
_OBFUSCATED_CHARS = "".join(map(chr, sorted(_ASCII_MAP)))
_DIGIT_BY_NAME = {
    name: str(value)
    for names in _DIGIT_NAMES
    for value, name in enumerate(names.split())
}

_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_DIGIT_SEPARATOR = "[ ,-]{1,2}"
# An isolated "one" or "un" is prose. Match a digit word only next to another one or inside a number.
_SPELLED_DIGIT = (
    rf"\b(?P<name>{_DIGIT_WORD})\b(?:{_DIGIT_SEPARATOR}(?={_DIGIT_WORD}\b)|(?=\.(?:[0-9]|{_DIGIT_WORD}\b))"
    rf"|(?<=(?:\b{_DIGIT_WORD}(?:{_DIGIT_SEPARATOR}|\.)|[0-9]\.|\+){_DIGIT_WORD})|(?<=[0-9][ -]{_DIGIT_WORD})(?=[ -][0-9]))"
)


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?"


_DOT = rf"(?:{_bracketed_pattern(_DOT_NAMES + '|[.]')}|[ _-](?:{_DOT_NAMES})[ _-]| \. )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_DOMAIN_PREFIX = rf"{_DOMAIN_LABEL}(?:(?:\.|{_DOT}){_DOMAIN_LABEL}){{0,3}}"
_TLD = rf"(?:{_COMMON_TLDS})\b"
# To avoid false positives such as "Look at example.com", a bare "at" must be uppercase, follow a
# username, or precede an obfuscated dot.
_BARE_AT = (
    rf"[ _-](?:{_AT_NAMES})[ _-](?:(?={_DOMAIN_PREFIX}{_DOT}{_TLD})"
    rf"|(?={_DOMAIN_PREFIX}\.{_TLD})(?<=(?-i:AT).|[a-z](?:[._][a-z0-9]{{1,30}}|[0-9]{{1,6}}).at.))"
)


class Transducer(NamedTuple):
    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]


TRANSDUCERS = (
    Transducer(regex.compile(f"[{_INVISIBLE_CHARS}]+"), lambda _: ""),
    Transducer(
        regex.compile(r"[^\x00-\x7f\xc0-\xff]+"),
        lambda match: match[0].translate(_ASCII_MAP),
    ),
    Transducer(
        regex.compile(rf"(?i){_bracketed_pattern(_AT_NAMES + '|@')}| @ |{_BARE_AT}"),
        lambda _: "@",
    ),
    Transducer(regex.compile(rf"(?i)(?<=[a-z0-9]){_DOT}(?=[a-z0-9])"), lambda _: "."),
    Transducer(regex.compile(rf"(?i)\bplus (?=[0-9]|{_DIGIT_WORD}\b)"), lambda _: "+"),
    Transducer(
        regex.compile(f"(?i){_SPELLED_DIGIT}"),
        lambda m: _DIGIT_BY_NAME.get(m["name"].lower(), m[0]),
    ),
)

# Text that does not match this RE2 pattern contains no identifiers, even after normalisation.
PREFILTER_PATTERN = "|".join(
    [
        f"[0-9@{_OBFUSCATED_CHARS}{_INVISIBLE_CHARS}]",
        rf"(?i:[\[({{<] ?(?:{_AT_NAMES}|\.)|[ _\[({{<-](?:{_DOT_NAMES})|\.(?:{_COMMON_TLDS})| \. )",
        rf"(?i:{_DIGIT_WORD}[ ,.-]{{1,2}}{_DIGIT_WORD})",
    ]
)


class Alignment:
    """Maps offsets in rewritten text back to the source by tracking length-changing edits."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        self._shift = 0

    def note(self, start: int, end: int, new_length: int) -> None:
        """Record that the source span from `start` to `end` was replaced by `new_length` characters."""
        if new_length != end - start:
            self._starts.append(start + self._shift)
            self._edits.append((start + self._shift + new_length, start, end))
            self._shift += new_length - (end - start)

    def source(self, index: int) -> tuple[int, int]:
        """Return the source span of the character at `index` in the rewritten text."""
        edit_index = bisect_right(self._starts, index) - 1
        if edit_index >= 0:
            rewritten_end, start, end = self._edits[edit_index]
            if index < rewritten_end:
                return start, end
            index += end - rewritten_end
        return index, index + 1


class NormalisedText:
    """Text with homoglyphs, spelled-out digits and at/dot obfuscations converted to canonical form."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._alignments = [self._apply(transducer) for transducer in TRANSDUCERS]

    def _apply(self, transducer: Transducer) -> Alignment:
        alignment = Alignment()

        def rewrite(match: regex.Match) -> str:
            replacement = transducer.rewrite(match)
            alignment.note(*match.span(), len(replacement))
            return replacement

        self.text = transducer.pattern.sub(rewrite, self.text)
        return alignment

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` back to its span in the source."""
        for alignment in reversed(self._alignments):
            start = alignment.source(start)[0]
            end = alignment.source(end - 1)[1]
        return start, end
