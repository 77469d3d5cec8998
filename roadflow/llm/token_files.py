"""Binary token files for training, with random access to any range of token ids.

A token folder contains the shard files in `shards/` and a Parquet table in `manifest/` with each shard's
`file`, `number`, `n_docs`, `n_tokens` and `start`. The manifest is written last. The shard layout is:

| Section | Encoding |
| --- | --- |
| header: `TOKENS01`, shard number, document count, token count | 8 bytes each, big-endian |
| per document: id, id validity flag, token count | 8, 1 and 4 bytes, little-endian |
| index: start offset of each block and end offset of the last | 4 bytes each, little-endian |
| concatenated token ids of all documents | `roadflow.llm.pfor` blocks |
| CRC-32 of the preceding bytes, then a line feed | 4 bytes, little-endian, and 1 byte |

Each shard is written as one record by Spark's text writer, which leaves the bytes unchanged and adds the
`.txt` extension. This works on any file system and prevents task retries from leaving duplicate files.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    substring,
    substring_index,
    xxhash64,
)

from roadflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_lengths,
    broadcast_with_worker_cache,
    pieces,
    configure_arrow_batch_size,
    iter_with_memory_release,
)
from roadflow.llm.bpe import CHUNK_BYTES, Encoder
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.pfor import BLOCK_SIZE, pack, unpack
from roadflow.operators.skew import join_lookup_table, with_running_total
from roadflow.session import cached

_MAGIC = b"TOKENS01"
_HEADER_FORMAT = ">8s3Q"
_HEADER_FIELDS = ("number", "n_docs", "n_tokens")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
# Shard numbers follow document order but are not contiguous: each task starts at its own multiple of this.
_NUMBERS_PER_TASK = 1 << 24


class Shard:
    """A parsed shard file, validated against its checksum."""

    def __init__(self, content: bytes) -> None:
        body = memoryview(content)[:-5]
        checksum = int.from_bytes(content[-5:-1], "little")
        if body[: len(_MAGIC)] != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError("not a token shard, or a damaged one")
        _, self.number, n_docs, self.n_tokens = struct.unpack_from(_HEADER_FORMAT, body)
        self.documents = np.frombuffer(
            body, _DOCUMENT_DTYPE, n_docs, struct.calcsize(_HEADER_FORMAT)
        )
        index_offset = struct.calcsize(_HEADER_FORMAT) + self.documents.nbytes
        self._index = np.frombuffer(
            body, "<u4", -(-self.n_tokens // BLOCK_SIZE) + 1, index_offset
        )
        self._blocks = np.frombuffer(
            body, np.uint8, offset=index_offset + self._index.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the blocks that contain them."""
        stop = min(stop, self.n_tokens)
        if start >= stop:
            return np.empty(0, np.uint32)
        block_offsets = self._index[start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2]
        return unpack(self._blocks, block_offsets)[start % BLOCK_SIZE :][: stop - start]


class _ShardBuilder:
    """Packs token ids incrementally, keeping memory usage close to the final file size."""

    def __init__(self, number: int, percentile: float) -> None:
        self.number = number
        self.n_tokens = 0
        self._percentile = percentile
        self._documents = []
        self._blocks = []
        self._sizes = []
        self._waiting = np.empty(0, np.uint32)

    def _pack(self, count: int) -> None:
        if count:
            blocks, sizes = pack(self._waiting[:count], self._percentile)
            self._blocks.append(blocks)
            self._sizes.append(sizes)
            self._waiting = self._waiting[count:]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = [doc_ids.fill_null(0).to_numpy(), has_id, lengths]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        self._pack(len(self._waiting) - len(self._waiting) % BLOCK_SIZE)

    def finish(self) -> pa.RecordBatch:
        self._pack(len(self._waiting))
        documents = np.concatenate(self._documents)
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.number, len(documents), self.n_tokens
        )
        index = lengths_to_offsets(np.concatenate(self._sizes)).astype("<u4")
        body = b"".join([header, documents.tobytes(), index.tobytes(), *self._blocks])
        return pa.record_batch(
            {"content": [body + zlib.crc32(body).to_bytes(4, "little")]}
        )


def _header_field(name: str) -> Column:
    field = substring("content", len(_MAGIC) + 8 * _HEADER_FIELDS.index(name) + 1, 8)
    return conv(F.hex(field), 16, 10).cast("long").alias(name)


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(f"{folder}/shards")
        .filter(col("length") > 0)
    )


def _write_manifest(spark: SparkSession, folder: str) -> None:
    """Write a manifest of the committed shards and their global token offsets."""
    name = substring_index("path", "/", -1).alias("file")
    with cached(
        _read_shard_files(spark, folder).select(
            name, *map(_header_field, _HEADER_FIELDS)
        )
    ) as shards:
        n_tokens = col("n_tokens")
        number = col("number")
        manifest = with_running_total(
            shards, "start", "sum", n_tokens, [], number, 1024 * _NUMBERS_PER_TASK
        )
        manifest.fillna(0, "start").write.parquet(f"{folder}/manifest")


def write_token_files(
    docs: DataFrame,
    vocabulary: str,
    folder: str,
    end_id: int = 0,
    percentile: float = 90,
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize each full text, append `end_id`, and write shards to a new folder by ascending `doc_id`.

    A null or empty text yields only `end_id`. Null ids sort last, and ties on `doc_id` are broken by a
    hash of the text. A shard rolls over once it reaches `shard_tokens` tokens, always at a document
    boundary. Other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    get_encoder = broadcast_with_worker_cache(spark, Encoder, vocabulary)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _ShardBuilder(
            TaskContext.get().partitionId() * _NUMBERS_PER_TASK, percentile
        )
        for batch in iter_with_memory_release(batches):
            for chunk in pieces(
                get_lengths(batch["text"]), min(CHUNK_BYTES, shard_tokens)
            ):
                token_ids, offsets = get_encoder().encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    token_ids.astype(np.uint32), offsets[1:], end_id
                )
                builder.add(
                    batch["doc_id"][chunk], terminated_ids, np.diff(offsets) + 1
                )
                if builder.n_tokens >= shard_tokens:
                    yield builder.finish()
                    builder = _ShardBuilder(builder.number + 1, percentile)
        if builder.n_tokens:
            yield builder.finish()

    (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), to_valid_utf8().alias("text")
        )
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .mapInArrow(build_shards, "content binary")
        .select(col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(f"{folder}/shards", compression="none")
    )
    _write_manifest(spark, folder)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        for content, start in zip(batch["content"], batch["start"]):
            shard = Shard(content.as_py())
            doc_offsets = lengths_to_offsets(shard.documents["n_tokens"])
            for chunk in pieces(shard.documents["n_tokens"], 1 << 18):
                documents = shard.documents[chunk]
                offsets = doc_offsets[chunk.start : chunk.stop + 1]
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(
                        shard.ids(*offsets[[0, -1]]).astype(np.int32),
                        offsets - offsets[0],
                    ),
                }
                yield pa.record_batch(columns)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    configure_arrow_batch_size(spark)
    shard_offsets = spark.read.parquet(f"{folder}/manifest").select("number", "start")
    shards = _read_shard_files(spark, folder).select("content", _header_field("number"))
    shards_with_offsets = join_lookup_table(
        shards, shard_offsets, ["number"], ["number"]
    )
    return shards_with_offsets.mapInArrow(
        _read_documents, "doc_id long, start long, n_tokens long, token_ids array<int>"
    )
