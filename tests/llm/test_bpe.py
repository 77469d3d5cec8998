import base64
import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import bpe
from roadflow.llm.queries import MULTILINGUAL_RANKS, token_round_trip
from roadflow.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    make_documents,
    get_executed_plan,
    records,
    stored,
)

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTERS = " \n\t\r.,'-a1é×я日😀\xa0\x85\x1c\N{EM SPACE}"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "'ll", "the", "aaa", "<|endoftext|>"]


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks_vocabulary):
    return bpe.Encoder(ranks_vocabulary)


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, by_ranks):
    for row, doc in zip(
        records(token_round_trip(spark, corpus_dir)), stored(corpus_dir), strict=True
    ):
        text = doc["text"] or ""
        token_ids = by_ranks(text)
        assert row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "last_offset": len(text),
        }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tiktoken(encoder, by_ranks, texts):
    assert encode_to_lists(encoder, texts) == list(map(by_ranks, texts))


def test_cache_eviction_preserves_token_ids(encoder, by_ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 300)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_to_lists(encoder, [text]) == [by_ranks(text)]


def test_offsets_match_tokenizers_library(spark, ranks_vocabulary):
    tokenizer = Tokenizer.from_str(ranks_vocabulary)
    for row in records(
        bpe.encode_texts(
            corpus(spark, make_documents(EDGE_CASE_TEXTS)), ranks_vocabulary
        )
    ):
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(row["text"] or "").offsets
        )


def test_decodes_split_characters_and_unknown_ids(spark, ranks_vocabulary, by_ranks):
    ids = by_ranks("a🦉")
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert len(ids) > 2
    cases = [
        (ids, "a🦉"),
        (ids[:-1], f"a{replacement}"),
        ([-5, None, 10**9], replacement * 3),
        ([], ""),
        (None, ""),
    ]
    tokens_df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    decoded_rows = bpe.decode_tokens(tokens_df.coalesce(1), ranks_vocabulary).collect()
    assert [row.decoded_text for row in decoded_rows] == [
        row.expected for row in decoded_rows
    ]


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="not a lossless"):
        load_vocabulary("word_bpe_49k.json")


def test_round_trip_check_detects_lossy_vocabulary(spark, ranks_vocabulary):
    lossy_vocabulary = json.dumps(
        json.loads(ranks_vocabulary) | {"normalizer": {"type": "Lowercase"}}
    )
    docs_df = corpus(spark, make_documents(["plain café", "Plain café", None]))
    encoded_rows = records(
        bpe.encode_texts(docs_df, lossy_vocabulary, offsets=False, verify=True)
    )
    assert [row["round_trips"] for row in encoded_rows] == [True, False, True]


def test_inline_decode_uses_one_arrow_eval_and_matches_separate_decode(
    spark, ranks_vocabulary
):
    encoded_df = bpe.encode_texts(
        corpus(spark, make_documents(EDGE_CASE_TEXTS)),
        ranks_vocabulary,
        decode=True,
        verify=True,
    )
    assert get_executed_plan(encoded_df).count("ArrowEvalPython") == 1
    expected = [((text or "").encode(), True) for text in EDGE_CASE_TEXTS]
    for df in (encoded_df, bpe.decode_tokens(encoded_df, ranks_vocabulary)):
        assert [
            (row["decoded_bytes"], row["round_trips"]) for row in records(df)
        ] == expected
