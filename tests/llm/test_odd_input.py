"""Test every operator against empty tables, nulls, duplicate rows and column name collisions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from roadflow.llm import (
    bpe,
    language,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    queries,
)
from roadflow.llm.extraction import extract_main_text, fit_weights, pseudo_label_pages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    make_documents,
    generate_text,
)

QUERIES = [
    queries.token_round_trip,
    queries.document_licenses,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.document_languages,
    queries.token_export,
    queries.near_duplicate_groups,
    queries.personal_data,
    queries.page_texts,
    queries.document_quality,
]
INTERNAL_COLUMN_NAMES = (
    "KEY _key fields found table digest copy words first a.b _salt".split()
)
OUTPUT_COLUMN_NAMES = (
    "n_words kept score labels matches token_ids pii_spans copy_no lang_pred".split()
)
DOCS = [
    *make_documents(EDGE_CASE_TEXTS),
    *[make_document(50, generate_text() + "\nAll rights reserved.")] * 2,
    make_document(50, generate_text(seed=1)),
    make_document(None, generate_text(seed=1)),
    dict.fromkeys(make_document(0, "")),
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def cluttered(spark):
    conflicting_columns = (
        lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    return (
        corpus(spark, DOCS)
        .coalesce(2)
        .select("*", col("text").alias("html"), *conflicting_columns)
    )


def count_doc_ids(df):
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )
    return Counter(table["doc_id"].to_pylist())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        quality.assess_quality,
        licenses.scan_licenses,
        pii.find_pii,
        pii.mask_pii,
        lambda df: language.identify_languages(df, language.fit_language_model(df)),
        lambda df: extract_main_text(df, fit_weights(pseudo_label_pages(df))),
    ],
    ids=["quality", "licenses", "find", "mask", "language", "extraction"],
)
def test_operator_preserves_rows_and_columns(cluttered, operator):
    assert count_doc_ids(operator(cluttered)) == count_doc_ids(cluttered)


def test_encoding_preserves_rows_and_columns(cluttered, ranks_vocabulary):
    decoded_df = bpe.decode_tokens(
        bpe.encode_texts(cluttered, ranks_vocabulary), ranks_vocabulary
    )
    assert count_doc_ids(decoded_df) == count_doc_ids(cluttered)


def test_mixing_can_sample_every_row(cluttered, as_if_large):
    assert (
        count_doc_ids(mixing.mix_sources(cluttered, exponent=1, epochs=20)).keys()
        == count_doc_ids(cluttered).keys()
    )


def test_deduplication_keeps_one_row_per_group_and_prefers_non_null_id(cluttered):
    assert count_doc_ids(
        near_duplicates.drop_near_duplicates(cluttered)
    ) == count_doc_ids(cluttered) - Counter([50, None])
