"""Tests for line and field parsing rules. The malformed feed data is synthetic."""

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadflow import schemas
from roadflow.operators.layouts import label_records, parse_by_header, parse_quoted
from roadflow.operators.parsing import parse_lines, parse_text, split_lines
from roadflow.operators.screening import (
    accepted,
    classify_traffic,
    refused,
    validate_readings,
)
from tests.rows import CLOCK, HEADER, clock, make_df, make_line, values

EXPECTED_OUTCOMES = {
    make_line(): "medium",
    **{make_line(speed=speed): "heavy" for speed in (0, 9, "+7", "007")},
    **{make_line(speed=speed): "medium" for speed in (10, 20)},
    **{make_line(speed=speed): "free" for speed in (21, -1, -3, 2147483647)},
    **{
        make_line(speed=speed): "bad_number"
        for speed in (" 7", "7.0", 2147483648, "", "٧", "7\u2028")
    },
    make_line(speed=-2): "unset_speed",
    make_line(segment_id=0): "unset_segment_id",
    make_line(segment_id=0, speed=-2): "unset_segment_id",
    make_line(segment_id=2147483648): "bad_number",
    make_line(speed=-1, last_update="2024-03-14 23:59:59.9"): "dropped",
    make_line(speed=-1, last_update="2024-03-14 23:59:59.9", segment_id=0): "dropped",
    make_line(
        speed=-1, last_update="2024-03-14 23:59:59.9", segment_length=""
    ): "bad_number",
    make_line(speed=-1, last_update="2024-03-15 00:00:00.0"): "free",
    make_line(last_update="2010-01-01 00:00:00.0"): "medium",
    **{
        make_line(last_update=timestamp): "bad_timestamp"
        for timestamp in (
            "2024-03-17 11:50:19",
            "2024-03-17 11:50:19.12",
            "2024-02-30 10:00:00.0",
            "2024-03-17 24:00:00.0",
            "2024-03-17T11:50:19.0",
            "0000-01-01 00:00:00.0",
        )
    },
    make_line(last_update="soon", speed="fast"): "bad_timestamp",
    **{
        make_line(start_latitude=latitude): "medium"
        for latitude in ("NaN", "-Infinity", "1.", ".5", " 4e-1 ")
    },
    **{
        make_line(start_latitude=latitude): "bad_number"
        for latitude in ("inf", "nan", ".", "4e", "1 2")
    },
    make_line(comments="a, b"): "bad_timestamp",
    make_line(to_street="Elm, N"): "bad_number",
    make_line(street="55th, W"): "medium",
    make_line(street=""): "medium",
    make_line().removesuffix('"55th"'): "too_few_fields",
    make_line() + ',"spare"': "medium",
    make_line().replace('"', ""): "medium",
    "   ": "too_few_fields",
    make_line(comments="_comments"): "dropped",
    HEADER: "dropped",
    HEADER.replace('"', ""): "bad_timestamp",
    "\ufeff" + HEADER: "bad_timestamp",
}


def make_lines_df(spark, lines):
    return make_df(spark, ({"line_text": line} for line in lines), "line_text string")


def files(spark, **text_by_name):
    rows = (
        {"file_name": name, "file_text": text} for name, text in text_by_name.items()
    )
    return make_df(spark, rows, schemas.SNAPSHOT_FILES_SCHEMA)


def test_each_line_has_expected_outcome(spark):
    validated_df = validate_readings(
        parse_text(make_lines_df(spark, EXPECTED_OUTCOMES), "line_text"), CLOCK
    )
    outcomes = {
        row.line_text: row.reason or row.traffic
        for row in classify_traffic(validated_df).collect()
    }
    assert {
        line: outcomes.get(line, "dropped") for line in EXPECTED_OUTCOMES
    } == EXPECTED_OUTCOMES


def test_strips_only_outer_padding_and_quotes_from_fields(spark):
    line = make_line(
        comments=' say "hi" ', street="55th, W", last_update="2024-03-10 02:30:00.7"
    )
    parsed_df = parse_lines(make_lines_df(spark, [line.replace(',"EB",', ',\t"EB" ,')]))
    assert values(parsed_df, "comments", "direction", "street", "last_update") == [
        (" say hi ", "EB", "55th", clock("2024-03-10 02:30:00.7"))
    ]


def test_split_lines_handles_all_line_endings_and_preserves_line_numbers(spark):
    payloads = ({"payload": text} for text in ("a\r\nb\rc\n\nd", "", None, "\n"))
    lines_df = split_lines(make_df(spark, payloads, "payload string"))
    assert values(lines_df) == [(0, "a"), (1, "b"), (2, "c"), (4, "d")]


def reference_parse(line):
    """Parse one line in plain Python, as a reference for the Spark parser."""
    padding = "".join(map(chr, range(33)))
    fields = [
        field.strip(padding).replace('"', "") for field in line.rstrip(",").split(",")
    ]
    if len(fields) < 14:
        return "too_few_fields"
    try:
        last_update = datetime.strptime(fields[3], "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return "bad_timestamp"
    if last_update.isoformat(" ", "milliseconds")[:-2] != fields[3]:
        return "bad_timestamp"
    float_fields = [fields[index].strip(padding) for index in (4, 5, 6, 7, 12)]
    try:
        speed = int(fields[10])
        segment_id = int(fields[11])
        latitude = [*map(float, float_fields)][1]
    except ValueError:
        return "bad_number"
    floats_valid = all(
        re.fullmatch(r"[-+.0-9eE]+|[-+]?(NaN|Infinity)", field)
        for field in float_fields
    )
    ints_valid = re.fullmatch(r"[-+0-9]+", fields[10] + fields[11])
    if not (
        floats_valid
        and ints_valid
        and -(2**31) <= min(speed, segment_id) <= max(speed, segment_id) < 2**31
    ):
        return "bad_number"
    return (
        fields[0],
        last_update,
        None if math.isnan(latitude) else latitude,
        speed,
        fields[13],
    )


@st.composite
def damaged_lines(draw):
    line = make_line()
    for _ in range(draw(st.integers(1, 3))):
        pos = draw(st.integers(0, len(line)))
        num_removed = draw(st.integers(0, 2))
        line = (
            line[:pos]
            + draw(st.text('", \t\x00+-.019eé\u2028', max_size=2))
            + line[pos + num_removed :]
        )
    return line


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_lines(), min_size=120, max_size=120))
def test_parser_matches_reference_on_corrupted_lines(spark, lines):
    for row in parse_lines(make_lines_df(spark, lines)).collect():
        parsed_fields = (
            row.comments,
            row.last_update,
            row.start_latitude,
            row.speed,
            row.street,
        )
        assert (row.reason or parsed_fields) == reference_parse(row.line_text), repr(
            row.line_text
        )


def test_label_records_uses_per_file_header(spark):
    records_df = label_records(
        files(
            spark,
            one="a,b\r\n1,2\r\n",
            two='b,a\n"3", 4,5',
            header_only="a,b\n",
            short="a,b\n1,\n",
            blank="a\n\n,,\n",
        )
    )
    assert values(accepted(records_df), "file_name", "line_no", "labelled_record") == [
        ("blank", 1, "a:, "),
        ("one", 1, "a:1, b:2, "),
        ("two", 1, 'b:"3", a: 4, '),
    ]
    assert values(refused(records_df), "file_name", "line_no") == [
        ("blank", 2),
        ("short", 1),
    ]


def test_parse_by_header_resolves_fields_by_name(spark):
    def reverse_fields_without_first(line):
        return ",".join(line.split(",")[:0:-1])

    parsed_df = parse_by_header(
        files(
            spark,
            reordered=f"\n\ufeff{reverse_fields_without_first(HEADER).upper()}\n{reverse_fields_without_first(make_line(speed=5))}\n{make_line()}",
            doubled=f'{HEADER},"_traffic"\n{make_line(speed=6, comments="works")},"99"\n',
            lacking=f"{HEADER.replace('_tost', 'other')}\n{make_line()}\n",
        )
    )
    assert values(accepted(parsed_df), "file_name", "line_no", "speed", "comments") == [
        ("doubled", 1, 6, "works"),
        ("reordered", 2, 5, ""),
    ]
    assert values(refused(parsed_df), "file_name", "reason") == [
        ("lacking", "missing columns: _tost"),
        ("reordered", "wrong_field_count"),
    ]


def test_strict_csv_preserves_commas_and_escaped_quotes(spark):
    lines = [
        make_line(comments='a, ""b"" '),
        make_line(comments='a, "b'),
        make_line(comments="a,", speed="x"),
    ]
    assert values(parse_quoted(make_lines_df(spark, lines)), "reason", "comments") == [
        (None, 'a, "b" '),
        ("bad_number", None),
        ("bad_quoting", None),
    ]
