"""Parsing rules for the feed's lines, fields, timestamps and numbers.

The feed resembles CSV but is not parsed as CSV: lines are split on every comma, even inside quotes.
Spark's casts are more lenient than the feed format, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)

from roadflow.schemas import FEED_FIELDS

# Line terminators, header prefix and padding characters.
LINE_END = r"\r\n|\r|\n"
HEADER_PREFIX = '"_comments"'
PADDING_CHARS = "".join(map(chr, range(0x21)))
BYTE_ORDER_MARK = "\ufeff"

# Accepted formats for timestamps (yyyy-MM-dd HH:mm:ss.S), integers and floating-point numbers.
_BLANK = r"[\x00-\x20]"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_REAL = rf"{_BLANK}*+[+-]?(?:{_DECIMAL}|NaN|Infinity){_BLANK}*+"
_TYPE_PATTERNS = {
    "timestamp_ntz": _TIME,
    **dict.fromkeys(("int", "bigint"), _INTEGER),
    **dict.fromkeys(("float", "double"), _REAL),
}

# Leading or trailing padding in a field.
_FIELD_PADDING = rf"(?<![^,]){_BLANK}++|(?<!{_BLANK}){_BLANK}++(?![^,])"

_CANONICAL_TYPE_PATTERNS = {
    **_TYPE_PATTERNS,
    **dict.fromkeys(("float", "double"), r"-?\d++\.?+\d*+"),
    "string": r'[^",]*+',
}
_CANONICAL_LINE = r"\A{}(?![^,])".format(
    ",".join(f'"{_CANONICAL_TYPE_PATTERNS[field.type]}"' for field in FEED_FIELDS)
)


def split_text(text: Column) -> Column:
    """Split text into lines, keeping empty ones."""
    return split(normalize_line_endings(text), "\n")


def normalize_line_endings(text: Column) -> Column:
    """Convert all line endings to LF."""
    return when(text.contains("\r"), regexp_replace(text, LINE_END, "\n")).otherwise(
        text
    )


def is_header(line: Column) -> Column:
    return line.startswith(HEADER_PREFIX)


def split_fields(line: Column) -> Column:
    """Split a line on every comma, even inside quotes, dropping trailing empty fields."""
    return split(rtrim(line, lit(",")), ",")


def strip_padding(text: Column) -> Column:
    return btrim(text, lit(PADDING_CHARS))


def strip_quotes(text: Column) -> Column:
    return replace(text, lit('"'))


def clean_line(line: Column) -> Column:
    """Drop trailing empty fields, trim each field's padding, then remove quotes.

    Quotes are removed last, so padding inside them is preserved.
    """
    return strip_quotes(regexp_replace(rtrim(line, lit(",")), _FIELD_PADDING, ""))


def is_canonical_line(line: Column) -> Column:
    """Check whether a line is in the feed's usual format: fields quoted, unpadded and in plain notation."""
    return line.rlike(_CANONICAL_LINE)


def matches_type_pattern(data_type: str, text: Column) -> Column:
    """Check whether text matches the feed's format for `data_type`. Range checks are left to the cast."""
    return text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z")


def parse_header_names(text: Column) -> Column:
    """Parse lowercase field names from a file's first non-empty line, removing byte order marks."""
    first_line = clean_line(regexp_extract(text, r"[^\r\n]+", 0))
    return split(replace(lower(first_line), lit(BYTE_ORDER_MARK)), ",")
