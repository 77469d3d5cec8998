import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import language
from roadflow.llm.queries import document_languages
from tests.llm.corpus import (
    corpus,
    write_data_folder,
    make_document,
    make_documents,
    records,
    stored,
    words,
)


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


def reference_ngrams(text, max_n):
    padded = f" {text}{' ' * max_n}"
    return {
        padded[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(padded) - n + 1)
    }


def reference_kernel(left, right):
    ngram_sets = [
        [reference_ngrams(text, 3) for text in texts] for texts in (left, right)
    ]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[1]]
            for a in ngram_sets[0]
        ]
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    docs = stored(corpus_dir)
    data_dir = write_data_folder(
        tmp_path,
        (doc | {"lang": "unseen"} if is_held_out(doc) else doc for doc in docs),
    )
    is_correct = []
    for row, doc in zip(
        records(document_languages(spark, data_dir)), docs, strict=True
    ):
        assert (
            row["held_out"] == is_held_out(doc)
            and 0 <= row["score"] <= 1
            and row["lang_pred"] != "unseen"
        )
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        if row["held_out"] and doc["lang"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert np.mean(is_correct) >= 0.99


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["abc abd", "", "日本語", "a"]
    ngrams, offsets = language.extract_ngram_sets(pa.array(texts), 4)
    for text, text_ngrams in zip(texts, np.split(ngrams, offsets[1:-1])):
        assert len(text_ngrams) == len(reference_ngrams(text, 4))
        assert (
            text_ngrams.tolist()
            == language.extract_ngram_sets(pa.array([text]), 4)[0].tolist()
        )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    alphabets = {"aa": "ab", "bb": "bc", "cc": "яж"}
    examples = [
        (" ".join(words(4, seed, alphabets[lang])), lang)
        for lang in alphabets
        for seed in range(4)
    ]
    texts, labels = zip(*examples)
    docs = [
        make_document(doc_id, text, lang=lang)
        for doc_id, (text, lang) in enumerate(examples)
    ]
    model = language.fit_language_model(
        corpus(spark, docs + docs), longest=3, ridge=0.5
    )

    test_texts = ["aab bab", "cbc bbb", "жяя the"]
    targets = np.array(labels)[:, None] == list(alphabets)
    coefficients = np.linalg.solve(
        reference_kernel(texts, texts) + np.eye(12) / 2, targets
    )
    scores = reference_kernel(test_texts, texts) @ coefficients
    predictions = records(
        language.identify_languages(corpus(spark, make_documents(test_texts)), model)
    )
    assert [row["lang_pred"] for row in predictions] == list(alphabets)
    assert [row["score"] for row in predictions] == pytest.approx(
        scores.max(1) / scores.clip(0).sum(1), abs=1e-4
    )


def test_sample_is_capped_per_language_and_independent_of_partitioning(spark):
    alphabets = {"aa": "abcdefghijkl", "bb": "абвгдежзиклм"}
    examples = [
        (letter, lang) for lang, letters in alphabets.items() for letter in letters
    ]
    docs_df = corpus(
        spark,
        (
            make_document(doc_id, text, lang=lang)
            for doc_id, (text, lang) in enumerate(examples)
        ),
    )
    baseline_model, repartitioned_model = (
        language.fit_language_model(df, per_language=6, longest=1)
        for df in (docs_df.coalesce(1), docs_df.union(docs_df).repartition(5))
    )
    assert (
        len(baseline_model.grams) == 2 * 6 + 1
    ), "one letter per sampled text, and the space"
    assert baseline_model.grams.tolist() == repartitioned_model.grams.tolist()
    assert baseline_model.weights == pytest.approx(
        repartitioned_model.weights, abs=1e-5
    )
