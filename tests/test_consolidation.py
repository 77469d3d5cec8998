from roadflow import schemas
from roadflow.operators.screening import validate_readings
from roadflow.plans.history.consolidation import (
    consolidate,
    source_consolidation,
    union_and_dedup,
    clear_unused_lineage,
)
from roadflow.sinks.catalog import read_table
from roadflow.specs import load_spec_sql
from tests.compare import assert_same_rows, run_sql, sorted_rows
from tests.rows import (
    CLOCK,
    make_df,
    make_line,
    make_message,
    reading,
    make_snapshot,
    values,
)

SOURCE_TEXT_SQL = {
    "topic": "payload AS body FROM feed_messages",
    "files": "file_text AS body FROM snapshot_files",
    "archive": "line_text AS body FROM archive_lines",
}


def test_each_measurement_lists_sources_and_keeps_one_intact_reading(spark, data_dir):
    columns = ", ".join([*schemas.REGISTER_COLUMNS, "comments"])
    source_queries = (
        f"(WITH texts AS (SELECT {text_sql}), {load_spec_sql('parsed_texts')} "
        f"SELECT {columns}, '{name}' FROM readings)"
        for name, text_sql in SOURCE_TEXT_SQL.items()
    )
    union_sql = " UNION ALL ".join(
        [
            f"SELECT {columns}, 'history' AS origin FROM segment_readings",
            *source_queries,
        ]
    )
    usable = run_sql(f"FROM ({union_sql}) WHERE {load_spec_sql('is_usable')}", data_dir)
    summary_sql = """
        SELECT segment_id, last_update, list(DISTINCT origin ORDER BY origin) AS sources,
               min(speed) <> max(speed) AS disputed
        FROM usable GROUP BY 1, 2
    """
    expected = run_sql(summary_sql, data_dir, usable=usable)
    actual = source_consolidation(spark, data_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    deduped = actual.drop_columns(["sources", "disputed"])
    assert set(map(repr, sorted_rows(deduped))) <= set(map(repr, sorted_rows(usable)))


def test_rejected_lines_are_quarantined_once_with_their_source(spark, database):
    message = make_message("12:00", "junk", make_line())
    consolidate(
        make_df(spark, [message, message], schemas.MESSAGES_SCHEMA),
        make_df(
            spark,
            [{"file_name": "a", "file_text": make_snapshot("junk")}],
            schemas.SNAPSHOT_FILES_SCHEMA,
        ),
        make_df(
            spark,
            [{"file_name": "a", "line_text": make_line(speed=-2)}] * 2,
            schemas.ARCHIVE_LINES_SCHEMA,
        ),
        make_df(spark, [reading(0, "12:00", 5)]),
        database,
        "all",
        clock=CLOCK,
    )
    assert values(read_table(spark, database, "all"), "sources", "disputed") == [
        (["topic"], False)
    ]
    assert values(
        read_table(spark, database, "all_quarantine"), "origin", "reason"
    ) == [
        ("archive", "unset_speed"),
        ("files", "too_few_fields"),
        ("history", "unset_segment_id"),
        ("topic", "too_few_fields"),
    ]


def test_union_and_dedup_uses_custom_key_and_ordering(spark):
    sources = {
        "b": make_df(spark, [reading(1, "12:00", 5)]),
        "a": make_df(spark, [reading(2, "13:00", 9)]),
    }
    deduped = union_and_dedup(sources, ["street"], ["speed"])
    assert values(deduped, "segment_id", "origin", "sources", "disputed") == [
        (1, "b", ["a", "b"], True)
    ]


def test_lineage_is_kept_only_for_quarantine_candidates(spark):
    rows = [
        reading(n, "12:00", speed, message_id="m")
        for n, speed in ((1, 5), (2, -2), (3, None))
    ]
    result = clear_unused_lineage(
        validate_readings(make_df(spark, rows), CLOCK), ["line_no"]
    )
    assert values(result, "segment_id", "message_id", "line_no") == [
        (1, None, 1),
        (2, "m", 1),
        (3, "m", 1),
    ]
