"""Byte-level BPE encoding and decoding over Arrow batches. Neither requires a shuffle."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from tokenizers import Tokenizer

from roadflow.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    get_lengths,
    broadcast_with_worker_cache,
    pieces,
    make_chunked_udf,
)
from roadflow.llm.columns import to_valid_utf8, expand_struct
from roadflow.llm.vocabulary import token_bytes

CHUNK_BYTES = 2_200_000
_MEMORY_BYTES = 48 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_UNKNOWN_TOKEN_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the pre-tokenizer regex starts a new match regardless of wider context.

    These are a comma or period after a-z, and a space or line feed after visible ASCII or after
    U+00C0 to U+07FF, a range that covers European and Middle Eastern alphabets and has no whitespace.
    """
    previous, current = data[1:-1], data[2:]
    after_two_byte_char = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | after_two_byte_char
    after_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[2:-1] = after_visible & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_word_start[2:-1] |= after_lowercase & (
        (current == ord(",")) | (current == ord("."))
    )
    return is_word_start


def _build_token_table(tokenizer_json: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with an extra final entry for unknown ids."""
    tokens = token_bytes(json.loads(tokenizer_json))
    return pa.array(
        [tokens.get(id_, _UNKNOWN_TOKEN_BYTES) for id_ in range(max(tokens) + 2)],
        pa.binary(),
    )


class Encoder:
    """Encodes texts with the `tokenizers` library, caching the token ids of each distinct word.

    BPE merges never cross pre-tokenizer boundaries, so a text's ids are its words' ids concatenated.
    When the cache exceeds its byte limit, only the older half, mostly frequent words, is retained.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # The tokenizer only receives uncached words, so its own cache would be pure overhead.
        self._tokenizer.model._resize_cache(0)
        self._token_lengths = get_lengths(_build_token_table(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        # Texts cannot be split into words if an added token spans words or depends on adjacent characters.
        self._by_words = not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n,.")
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode each chunk of words as one sequence, split the ids by word byte offset, and cache them."""
        id_arrays = [self._ids]
        for chunk in pieces(get_lengths(words), 1 << 16, 512 if self._by_words else 1):
            texts = (
                words[chunk].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            word_starts = lengths_to_offsets(get_lengths(words[chunk]))[:-1]
            id_starts = np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), word_starts
            )
            id_arrays.append(to_list_array(ids, np.append(id_starts, len(ids))))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        return self._ids.take(cache_indices).take(dict_array.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_bytes(texts)
        is_word_start = _find_word_starts(data) & self._by_words
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = flatten_lists(
            self._ids_of(to_binary_array(data, word_offsets))
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]


def _compute_char_offsets(
    texts: pa.Array, token_lengths: np.ndarray, id_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each token's start and exclusive end offset within its text, in code points."""
    data, text_offsets = flatten_bytes(texts)
    cumulative_chars = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=cumulative_chars[1:])
    ends = np.cumsum(token_lengths, dtype=np.int32)
    text_starts = np.repeat(cumulative_chars[text_offsets[:-1]], np.diff(id_offsets))
    return [
        cumulative_chars[ends - token_lengths + 1] - 1 - text_starts,
        cumulative_chars[ends] - text_starts,
    ]


def _decode_ids(table: pa.Array, ids: np.ndarray, id_offsets: np.ndarray) -> pa.Array:
    """Decode each list of ids to bytes, using a lookup table from `_build_token_table`."""
    unknown_id = len(table) - 1
    data, token_offsets = flatten_bytes(
        table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    return to_binary_array(data, token_offsets[id_offsets])


def encode_texts(
    docs: DataFrame,
    tokenizer_json: str,
    offsets: bool = True,
    decode: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full text, using tokenizer JSON from `load_vocabulary`.

    No special tokens are added; null or empty text has no tokens. `offsets` adds each token's character
    span as `token_starts` and `token_ends`. A character split across tokens is included in each span.
    Duplicate rows are encoded independently, and input columns with these names are overwritten.

    The ids can be decoded in the same pass: `decode` adds `decoded_bytes`, and `verify` adds
    `round_trips`, which is true if those bytes equal the text. This uses one Python worker per task,
    whereas chaining `decode_tokens` uses two.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(spark, Encoder, tokenizer_json)
    table = spark.sparkContext.broadcast(_build_token_table(tokenizer_json))
    array_fields = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    fields = dict.fromkeys(array_fields, "array<int>")
    fields |= {"decoded_bytes": "binary"} if decode else {}
    fields |= {"round_trips": "boolean"} if verify else {}

    def encode(texts: pa.Array) -> pa.Array:
        ids, id_offsets = get_encoder().encode(texts)
        flat_arrays = (
            [
                ids,
                *_compute_char_offsets(
                    texts, get_lengths(table.value)[ids], id_offsets
                ),
            ]
            if offsets
            else [ids]
        )
        columns = [to_list_array(values, id_offsets) for values in flat_arrays]
        if decode or verify:
            decoded = _decode_ids(table.value, ids, id_offsets)
            columns += [decoded] if decode else []
            columns += [pc.equal(decoded, texts.cast(pa.binary()))] if verify else []
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded_df = expand_struct(
        docs, make_chunked_udf(spark, encode, schema, CHUNK_BYTES)(to_valid_utf8())
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_tokens(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode each row's `token_ids`, adding `decoded_bytes` and `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Truncated characters and null or unknown ids become U+FFFD in the text. A null list is treated
    as empty.
    """
    table = df.sparkSession.sparkContext.broadcast(_build_token_table(tokenizer_json))

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(
            table.value,
            id_lists.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(get_lengths(id_lists)),
        )

    decoded = make_chunked_udf(df.sparkSession, decode, "binary", 1 << 18)(
        col("token_ids")
    )
    return df.withColumn("decoded_bytes", decoded).withColumn(
        "decoded_text", to_valid_utf8("decoded_bytes")
    )
