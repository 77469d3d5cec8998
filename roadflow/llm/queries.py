"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `embeddings.parquet`
(vec_id, embedding) and `pages.parquet` (page_id, url, html). Large results are reported as digests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from roadflow.folders import create_scratch_folder
from roadflow.llm import (
    bpe,
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    pii,
    quality,
    search,
)
from roadflow.llm.batches import flatten_lists, make_chunked_udf
from roadflow.llm.token_files import read_token_files, write_token_files
from roadflow.llm.vocabulary import load_vocabulary

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
EXPORT_VOCABULARY = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and last end offset."""
    vocabulary = load_vocabulary(MULTILINGUAL_RANKS, tokenizer_dir)
    return bpe.encode_texts(
        read_table(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias("last_offset"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the positions of licence mentions and the labels of all notices in each document."""
    mentions = col("places")
    return licenses.scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector id, with components quantised to steps of 1/256."""
    quantised = transform(
        "embedding", lambda x: when(search.is_finite(x), floor(256 * x.cast("double")))
    )
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", quantised)
        .toDF("id", "vector")
    )
    hits = search.top_inner_products(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return hits.withColumnRenamed("item_id", "vec_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized sample that weights each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% `held_out` split."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(lists)
    return pa.array(
        map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1])), pa.int64()
    )


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back to return each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir),
        load_vocabulary(EXPORT_VOCABULARY, tokenizer_dir),
        folder,
    )
    checksum = make_chunked_udf(spark, _compute_checksums, "long", 1 << 20)(
        col("token_ids")
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard similarity threshold on four-word shingles."""
    similarity = near_duplicates.SimilarityConfig(width=4, percent=80)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir), similarity
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: format_string("%s:%d:%d", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus per-kind counts and a digest of the unobfuscated ones."""
    plain_spans = F.filter("pii_spans", lambda span: span["is_plain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, pii.KINDS),
        sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights fitted on pages that mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    weights = extraction.fit_weights(extraction.pseudo_label_pages(pages))
    return extraction.extract_main_text(pages, weights).select(
        "page_id", "url", "text", "n_chars"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.assess_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
