"""Parsers for CSV layouts that positional parsing cannot handle: reordered columns and quoted commas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from roadflow.functions import text
from roadflow.operators.parsing import parse_lines, explode_raw_lines, cast_fields
from roadflow.operators.screening import REASON
from roadflow.schemas import FEED_COLUMNS, HEADER_NAMES

OPTIONAL_HEADER = "_comments"

_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"'
_QUOTED_LINE = rf"\A{_QUOTED_FIELD}(?:,{_QUOTED_FIELD}){{{len(FEED_COLUMNS) - 1}}}\z"


def missing_header_names(names: Column) -> Column:
    """Return the expected header names that are missing from `names`, in feed order."""
    return array_except(lit(list(HEADER_NAMES)), names)


def _split_raw_fields(line: Column) -> Column:
    """Trim a line and split it into raw fields. A line containing only commas has no fields."""
    trimmed = text.strip_padding(line)
    return when(trimmed.rlike(r"\A,++\z"), array()).otherwise(
        text.split_fields(trimmed)
    )


def label_records(files: DataFrame) -> DataFrame:
    """Format each line of any CSV file as `name:value, ` pairs, using the names in the file's header.

    Lines are split on LF only. Values keep their quotes and padding, and extra values are ignored.
    A line with fewer values than header names is rejected.
    """
    content = col("file_text")
    body = when(content.endswith("\n"), left(content, length(content) - 1)).otherwise(
        content
    )
    numbered_lines = posexplode(split(body, "\n")).alias("line_no", "line_text")
    lines = (
        files.withColumn("names", _split_raw_fields(substring_index(content, "\n", 1)))
        .select("file_name", "names", numbered_lines)
        .filter(col("line_no") > 0)
        .withColumn("values", _split_raw_fields(col("line_text")))
    )
    # Values beyond the last header name get null labels, which `array_join` skips.
    labels = zip_with(
        "names", "values", lambda name, value: concat(name, lit(":"), value, lit(", "))
    )
    is_complete = size("values") >= size("names")
    return lines.select(
        "file_name",
        "line_no",
        when(is_complete, array_join(labels, "")).alias("labelled_record"),
        when(~is_complete, col("line_text")).alias("line_text"),
        when(~is_complete, "too_few_fields").alias(REASON),
    )


def parse_by_header(files: DataFrame) -> DataFrame:
    """Parse snapshot files, resolving fields by name from each file's header.

    Column positions are computed once per file. A file missing a required column yields a single
    rejected row containing its header.
    """
    content = col("file_text")
    missing_columns = array_remove(missing_header_names(col("names")), OPTIONAL_HEADER)
    leading_newlines = regexp_extract(content, r"\A[\r\n]*", 0)
    files_with_layout = files.withColumn(
        "names", text.parse_header_names(content)
    ).select(
        "file_name",
        "file_text",
        size("names").alias("width"),
        array_join(missing_columns, ", ").alias("lacking"),
        array(*(array_position("names", name) - 1 for name in HEADER_NAMES)).alias(
            "positions"
        ),
        (size(text.split_text(leading_newlines)) - 1).alias("header_no"),
    )

    has_missing_columns = col("lacking") != ""
    line_no = col("line_no")
    is_data = (line_no > col("header_no")) & (col("line_text") != "")
    lines = (
        explode_raw_lines(files_with_layout, "file_text")
        .filter(
            when(has_missing_columns, line_no == col("header_no")).otherwise(is_data)
        )
        .withColumn("pieces", text.split_fields(col("line_text")))
    )
    # Reorder the fields into feed order. A trailing sentinel field preserves an empty street value.
    ordered_fields = (
        coalesce(get("pieces", col("positions")[index].cast("int")), lit(""))
        for index in range(len(HEADER_NAMES))
    )
    layout_error = when(
        has_missing_columns, concat(lit("missing columns: "), "lacking")
    ).when(size("pieces") != col("width"), "wrong_field_count")
    reordered_lines = lines.withColumn("fault", layout_error).withColumn(
        "ordered",
        when(isnull("fault"), concat_ws(",", *ordered_fields, lit("end"))).otherwise(
            ""
        ),
    )
    return parse_lines(reordered_lines, "ordered").select(
        "file_name",
        "line_no",
        "line_text",
        *FEED_COLUMNS,
        coalesce("fault", REASON).alias(REASON),
    )


def parse_quoted(lines: DataFrame) -> DataFrame:
    """Parse `line_text` as strict CSV: exactly 14 quoted fields, which may contain commas."""
    line = col("line_text")
    fields = transform(
        regexp_extract_all(line, lit(_QUOTED_FIELD), 1),
        lambda field: replace(field, lit('""'), lit('"')),
    )
    layout_error = when(~line.rlike(_QUOTED_LINE), "bad_quoting")
    return cast_fields(lines.withColumn("_fields", fields), "_fields", layout_error)
