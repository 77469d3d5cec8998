"""Parse feed text into typed readings. All transformations are shuffle-free and support streaming."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from roadflow.functions import text
from roadflow.operators.screening import REASON, accepted
from roadflow.schemas import FEED_COLUMNS, FEED_FIELDS

# Rejection reasons for malformed lines.
MALFORMED_REASONS = ("too_few_fields", "bad_timestamp", "bad_number")

# Fields that can match their type's pattern and still be invalid. They are also the ones jobs filter on.
_VALIDATED_FIELDS = ("last_update", "speed", "segment_id")


def explode_raw_lines(df: DataFrame, column: str = "payload") -> DataFrame:
    """Explode a text column into `line_no` and `line_text`. Every row yields at least `line_no` 0."""
    raw_lines = text.split_text(coalesce(column, lit("")))
    other_columns = [name for name in df.columns if name != column]
    return df.select(
        *other_columns, posexplode(raw_lines).alias("line_no", "line_text")
    )


def split_lines(df: DataFrame, column: str = "payload") -> DataFrame:
    """Return one row per non-empty line of a text column. Empty lines still count towards `line_no`."""
    return explode_raw_lines(df, column).filter(col("line_text") != "")


def skip_header(lines: DataFrame) -> DataFrame:
    """Drop header lines at any position."""
    return lines.filter(~text.is_header(col("line_text")))


def _cast_values(fields: Column) -> dict[str, Column]:
    values = {
        name: get(fields, i).try_cast(dtype)
        for i, (name, _, dtype) in enumerate(FEED_FIELDS)
    }
    # Segment ids are stored in 64 bits but must fit in 32.
    values["segment_id"] = values["segment_id"].try_cast("int").cast("bigint")
    return values


def _value_error_reason(
    fields: Column, values: Mapping[str, Column], is_well_formed: Column | None
) -> Column:
    """Return the rejection reason for raw `fields` and the validated fields' cast `values`; null if valid."""

    def has_invalid_format(*dtypes: str) -> Column:
        to_check = (
            (f.type, get(fields, i))
            for i, f in enumerate(FEED_FIELDS)
            if f.type in dtypes
        )
        all_match = reduce(
            operator.and_, (text.matches_type_pattern(*pair) for pair in to_check)
        )
        return ~all_match if is_well_formed is None else ~(is_well_formed | all_match)

    out_of_range = values["speed"].isNull() | values["segment_id"].isNull()
    return coalesce(
        when(
            values["last_update"].isNull() | has_invalid_format("timestamp_ntz"),
            "bad_timestamp",
        ),
        when(
            out_of_range | has_invalid_format("int", "bigint", "float", "double"),
            "bad_number",
        ),
    )


def _split_positional_fields(line: Column, is_canonical: Column) -> Column:
    return F.split(
        when(is_canonical, text.strip_quotes(line)).otherwise(text.clean_line(line)),
        ",",
    )


def cast_fields(
    df: DataFrame,
    fields_column: str,
    layout_error: Column,
    is_well_formed: Column | None = None,
) -> DataFrame:
    """Replace an array column of raw fields with the 14 typed feed columns and `reason`.

    `layout_error` is a line's structural error, or null, and takes precedence over value errors.
    Format checks are skipped where `is_well_formed` is true. Rejected lines have null feed columns.
    """
    values = _cast_values(col(fields_column))
    validated_columns = {name: col(name) for name in _VALIDATED_FIELDS}
    reason = coalesce(
        layout_error,
        _value_error_reason(col(fields_column), validated_columns, is_well_formed),
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would be pushed
    # below the projections and would split and parse the line again. The other fields are cast after
    # the generator, so those casts only run if a job uses them.
    validated = df.withColumns(
        {name: values[name] for name in _VALIDATED_FIELDS}
    ).select(
        *df.columns, inline(array(struct(reason.alias(REASON), *_VALIDATED_FIELDS)))
    )
    values.update(validated_columns)
    is_valid = col(REASON).isNull()
    typed_columns = [
        when(is_valid, value).alias(name) for name, value in values.items()
    ]
    return validated.select(
        *(name for name in df.columns if name != fields_column), *typed_columns, REASON
    )


def parse_lines(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Parse each line by field position, adding the typed feed columns and `reason`.

    Nearly all lines are canonical. A single regex match detects them and skips padding removal and
    eight per-field checks, which would take as long as all the other work combined.
    """
    line = col(column)
    is_canonical = col("_regular")
    split_df = lines.withColumn("_regular", text.is_canonical_line(line))
    split_df = split_df.withColumn(
        "_fields", _split_positional_fields(line, is_canonical)
    )
    layout_error = when(size("_fields") < len(FEED_COLUMNS), "too_few_fields")
    return cast_fields(split_df, "_fields", layout_error, is_canonical).drop("_regular")


def parse_text(df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse all non-header lines of a text column. Malformed lines have a non-null `reason`."""
    return parse_lines(skip_header(split_lines(df, column)))


def extract_readings(df: DataFrame, column: str = "payload") -> DataFrame:
    """Parse a text column and return only the valid readings."""
    return accepted(parse_text(df, column))


def count_lines(messages: DataFrame) -> DataFrame:
    """Add `readings` and `malformed` line counts for each payload without exploding it."""

    def is_reading(line: Column) -> Column:
        fields = line["fields"]
        reason = _value_error_reason(fields, _cast_values(fields), line["regular"])
        return (size(fields) >= len(FEED_COLUMNS)) & reason.isNull()

    def count_by_validity(lines: Column) -> Column:
        flagged = transform(
            lines,
            lambda x: struct(
                x.alias("text"), text.is_canonical_line(x).alias("regular")
            ),
        )
        split = transform(
            flagged,
            lambda x: x.withField(
                "fields", _split_positional_fields(x.text, x.regular)
            ),
        )
        n_readings = size(F.filter(split, is_reading))
        return struct(
            n_readings.alias("readings"), (size(lines) - n_readings).alias("malformed")
        )

    raw_lines = text.split_text(coalesce("payload", lit("")))
    lines = F.filter(
        raw_lines, lambda raw_line: (raw_line != "") & ~text.is_header(raw_line)
    )
    return messages.select("*", inline(transform(array(lines), count_by_validity)))


def classify_raw_lines(messages: DataFrame) -> DataFrame:
    """Parse every raw payload line and add its `kind`: blank, header, malformed or reading.

    Each message has exactly one row with `line_no` 0, even without a payload, so messages can be
    counted in the same aggregation as their lines.
    """
    line = col("line_text")
    kind = (
        when(line == "", "blank")
        .when(text.is_header(line), "header")
        .when(col(REASON).isNotNull(), "malformed")
        .otherwise("reading")
    )
    return parse_lines(explode_raw_lines(messages)).withColumn("kind", kind)
