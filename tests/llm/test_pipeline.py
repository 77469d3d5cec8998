from collections import Counter

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    write_data_folder,
    make_document,
    make_documents,
    get_executed_plan,
    generate_text,
    records,
)


def test_token_output_reflects_all_pipeline_stages(spark, tmp_path, ranks_vocabulary):
    web_docs = [
        make_document(100 + seed, generate_text(seed=seed)) for seed in range(600)
    ]
    original_text = generate_text(200, seed=1000)
    near_duplicates = [
        original_text,
        original_text.upper()[:9] + original_text[9:],
        original_text + " fin",
    ]
    # The email address is synthetic.
    rare_texts = [
        *near_duplicates,
        generate_text(seed=1001) + " jo@example.com",
        "short",
        None,
    ]
    data_dir = write_data_folder(
        tmp_path,
        [*web_docs, *(doc | {"source": "rare"} for doc in make_documents(rare_texts))],
    )
    rows = records(corpus_pipeline.run(spark, data_dir))

    decode = Tokenizer.from_str(ranks_vocabulary).decode
    assert all(
        row["round_trips"] and row["n_chars"] == len(decode(row["token_ids"]))
        for row in rows
    )
    decoded_texts = {
        row["doc_id"]: decode(row["token_ids"])
        for row in rows
        if row["source"] == "rare"
    }
    assert decoded_texts == {0: original_text, 3: generate_text(seed=1001) + " [EMAIL]"}
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts["rare"] > 10 and 480 < source_counts["web"] < 640


def test_stages_handle_edge_cases_and_empty_input_and_preserve_schema(spark):
    edge_cases = [
        *make_documents(EDGE_CASE_TEXTS),
        *make_documents(EDGE_CASE_TEXTS[:4]),
        dict.fromkeys(make_document(0, "")),
    ]
    docs_df = corpus(spark, edge_cases).coalesce(2).withColumn("key", lit(1))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, "")
        assert result_df.toArrow().num_rows > 0
        assert (
            result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
        assert stage(spark, docs_df.limit(0), "").collect() == []


def test_encoding_and_verification_use_one_arrow_eval(spark):
    tokens_df = corpus_pipeline.encode_tokens(
        spark, corpus(spark, make_documents(EDGE_CASE_TEXTS)), ""
    )
    assert get_executed_plan(tokens_df).count("ArrowEvalPython") == 1
    assert [row["round_trips"] for row in records(tokens_df)] == [True] * len(
        EDGE_CASE_TEXTS
    )
