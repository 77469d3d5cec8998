import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import pfor
from roadflow.llm.batches import lengths_to_offsets
from roadflow.llm.queries import token_export
from roadflow.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.corpus import corpus, make_document, generate_text, records, stored
from tests.test_task_failures import inject_task_failure

NUMBERS = st.one_of(
    st.integers(0, 20), st.integers(0, 60_000), st.integers(0, 2**32 - 1)
)


@settings(deadline=None)
@given(
    st.lists(NUMBERS, min_size=1, max_size=40),
    st.integers(1, 15),
    st.sampled_from([1, 50, 90, 100]),
)
@example([*[0] * 127, 1, *[0] * 127, 2**32 - 1, *[0] * 127, 300], 1, 90)
def test_pfor_pack_unpack_round_trip(numbers, repeats, percentile):
    values = np.repeat(np.array(numbers, np.uint32), repeats)
    packed, block_sizes = pfor.pack(values, percentile)
    unpacked = pfor.unpack(
        np.frombuffer(packed, np.uint8), lengths_to_offsets(block_sizes)
    )
    assert unpacked[: len(values)].tolist() == values.tolist()


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 4
    values[5] = 1000 + (300 << 2) + 1
    packed, _ = pfor.pack(values, 90)
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 2])
    bit_planes = b"\xaa" * 16 + b"\xcc" * 16
    assert packed == header + bit_planes + bytes([5]) + (300).to_bytes(2, "little")


def test_exported_ids_match_tokenizers_library_in_order(
    spark, corpus_dir, export_vocabulary, as_if_large
):
    docs = stored(corpus_dir)
    encodings = Tokenizer.from_str(export_vocabulary).encode_batch_fast(
        [doc["text"] or "" for doc in docs]
    )
    expected_ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    assert records(token_export(spark, corpus_dir)) == [
        {
            "doc_id": doc["doc_id"],
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": zlib.crc32(token_ids),
        }
        for doc, token_ids, start in zip(
            docs, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]


def test_small_shards_support_random_access_and_task_retries(
    spark, tmp_path, export_vocabulary
):
    doc_ids = [None, 3, -1, 3, 2, *range(10, 30)]
    docs_df = corpus(
        spark,
        (
            make_document(doc_id, generate_text(60, seed))
            for seed, doc_id in enumerate(doc_ids)
        ),
    )
    write_token_files(
        inject_task_failure(docs_df),
        export_vocabulary,
        str(tmp_path),
        end_id=50256,
        shard_tokens=500,
    )
    rows = records(read_token_files(spark, str(tmp_path)), "start")
    assert [row["doc_id"] for row in rows] == [-1, 2, 3, 3, *range(10, 30), None]
    all_tokens = [token for row in rows for token in row["token_ids"]]
    end_offsets = [i + 1 for i, token in enumerate(all_tokens) if token == 50256]
    assert [row["start"] + row["n_tokens"] for row in rows] == end_offsets

    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    assert len(manifest) > 3
    for entry in manifest:
        content = (tmp_path / "shards" / entry.file).read_bytes()
        expected_tokens = all_tokens[entry.start : entry.start + entry.n_tokens]
        for start, stop in ((0, 1), (100, 300), (128, 256), (7, 7), (50, 10**6)):
            assert (
                Shard(content).ids(start, stop).tolist() == expected_tokens[start:stop]
            )
    # Flip one bit to simulate a corrupt shard.
    with pytest.raises(ValueError, match="damaged"):
        Shard(content[:50] + bytes([content[50] ^ 1]) + content[51:])
