"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the character n-grams of length up to `longest` that two texts share, normalised so that
self-similarity is 1 (Ionescu, Popescu and Cahill, EMNLP 2014). The Nyström method restricts the
solution to a subset of *landmark* texts: with K the kernel matrix between examples and landmarks, and Y
the one-hot language labels, the coefficients solve (KᵀK + ridge · K_landmarks) A = KᵀY.

A text's scores are its kernel row times A. Since the kernel is a product of presence matrices, P Lᵀ, the
model stores LᵀA and scores a batch of texts with a single matrix multiplication, P (LᵀA).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    broadcast,
    col,
    collect_set,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadflow.folders import save, create_scratch_folder
from roadflow.llm.batches import (
    to_list_array,
    flatten_lists,
    get_lengths,
    broadcast_with_worker_cache,
    get_parent_indices,
    pieces,
    make_chunked_udf,
)
from roadflow.llm.columns import to_valid_utf8, hash_to_uniform, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# N-grams are hashed to this many bits, which bounds the model size regardless of the training data.
_GRAM_BITS = 20
_PIECE_BYTES, _PIECE_ROWS = 1 << 17, 64


class LanguageModel(NamedTuple):
    """A fitted classifier. `weights` has a row per landmark n-gram in `grams` and a column per language."""

    languages: list[str]
    longest: int
    grams: np.ndarray
    weights: np.ndarray


def extract_ngram_sets(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with offsets, for up to 4,096 texts.

    Texts are lowercased and padded with spaces. Non-letter ASCII characters are treated as spaces.
    """
    padded = [f" {text.lower()}{' ' * longest}" for text in texts.to_pylist()]
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    chars = np.where(
        (chars < ord("a")) | ((chars > ord("z")) & (chars < 0x80)), ord(" "), chars
    )
    lengths = np.array([len(text) for text in padded])
    text_id_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _GRAM_BITS, lengths
    )
    ends = np.cumsum(lengths)

    keys = np.empty((longest, len(chars)), np.uint32)
    hashes = np.ones(len(chars), np.uint32)
    for shift in range(longest):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(chars, -shift)) * np.uint32(
            0x9E3779B1
        )
        keys[shift] = text_id_bits | (hashes >> (32 - _GRAM_BITS))
        # Replace n-grams that cross into the next text with this text's trailing-space unigram.
        keys[shift, ends[:, None] - 1 - np.arange(shift)] = keys[0, ends - 1][:, None]
    keys = np.sort(keys, axis=None)
    keys = keys[np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))]
    offsets = np.append(np.searchsorted(keys, text_id_bits[ends - 1]), len(keys))
    return (keys & ((1 << _GRAM_BITS) - 1)).astype(np.int32), offsets


class _Projection:
    """Multiplies the normalised n-gram presence matrix by a matrix with one row per known n-gram."""

    def __init__(self, ngrams_and_matrix: tuple[np.ndarray, np.ndarray]) -> None:
        ngrams, matrix = ngrams_and_matrix
        self._matrix = np.vstack([matrix, np.zeros_like(matrix[:1])])
        self._row_of = np.full(1 << _GRAM_BITS, len(ngrams), np.int32)
        self._row_of[ngrams] = np.arange(len(ngrams))

    def __call__(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row_indices = self._row_of.take(ngrams).astype(np.intp)
        sizes = np.diff(offsets)
        used_mask = np.zeros(len(self._matrix), bool)
        used_mask[row_indices] = True
        presence = np.zeros((len(sizes), np.count_nonzero(used_mask)), np.float32)
        presence[get_parent_indices(sizes), (np.cumsum(used_mask) - 1)[row_indices]] = 1
        return (
            presence
            @ self._matrix[used_mask].astype(np.float32)
            / np.sqrt(sizes)[:, None]
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_candidates(
    labelled: DataFrame, per_language: int, longest: int
) -> tuple[list[str], DataFrame]:
    """Sample about twice `per_language` distinct texts per language.

    Returns the languages and a DataFrame of `label`, `draw` and `grams`. Sampling applies a threshold to
    `draw`, a hash of the text, to avoid moving all of a language's rows into one partition.
    """
    docs = labelled.select(
        col("lang").cast("string").alias("lang"), to_valid_utf8().alias("text")
    )
    docs = docs.filter(col("lang").isNotNull() & _has_letter(col("text")))
    sample_key = hash_to_uniform(xxhash64(lit("sample"), "text"))
    counts_df = (
        docs.groupBy("lang").agg(approx_count_distinct("text")).limit(MAX_LANGUAGES + 1)
    )
    counts = dict(sorted(counts_df.collect()))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    label = (
        array_position(lit(list(counts)).cast("array<string>"), col("lang")).cast("int")
        - 1
    )
    fractions = lit([2.0 * per_language / count for count in counts.values()]).cast(
        "array<double>"
    )
    ngrams_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts: to_list_array(*extract_ngram_sets(texts, longest)),
        "array<int>",
        _PIECE_BYTES,
    )
    return list(counts), (
        docs.select(label.alias("label"), "text")
        .filter(sample_key < get(fractions, "label"))
        .distinct()
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .select(
            "label", sample_key.alias("draw"), ngrams_udf(col("text")).alias("grams")
        )
    )


def _select_training_examples(candidates: DataFrame, per_language: int) -> DataFrame:
    """Select the `per_language` candidates with the lowest `draw` in each language and add their `rank`.

    Only the `draw` values are grouped by language. At most `per_language` ranks per language are broadcast.
    """
    lowest_keys = F.slice(sort_array(collect_set("draw")), 1, per_language)
    keys_by_label = candidates.groupBy("label").agg(lowest_keys.alias("draws"))
    ranks = keys_by_label.select("label", posexplode("draws").alias("rank", "draw"))
    return candidates.join(broadcast(ranks), ["label", "draw"])


def _compute_normal_equations(
    examples: DataFrame,
    ngrams: np.ndarray,
    presence: np.ndarray,
    languages: Sequence[str],
) -> np.ndarray:
    """Compute Kᵀ[K Y] over all examples, with K not yet normalised by the landmarks' n-gram counts."""
    get_kernel = broadcast_with_worker_cache(
        examples.sparkSession, _Projection, (ngrams, presence)
    )
    shape = (presence.shape[1], presence.shape[1] + len(languages))
    one_hot = np.eye(len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in pieces(get_lengths(batch["grams"]), _PIECE_BYTES, _PIECE_ROWS):
                kernel_rows = get_kernel()(*flatten_lists(batch["grams"][chunk]))
                total += kernel_rows.T @ np.hstack(
                    [kernel_rows, one_hot[batch["label"][chunk].to_numpy()]]
                )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"], sums["value"], shape[0] * shape[1]).reshape(shape)


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 1000,
    n_landmarks: int = 256,
    longest: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `per_language` distinct texts per language.

    Rows with a null language or no letters are ignored. Up to `n_landmarks` landmarks are selected
    round-robin across languages; only their n-grams and a small matrix are collected to the driver.
    """
    languages, candidates = _sample_candidates(labelled, per_language, longest)
    if not languages:
        return LanguageModel(
            [], longest, np.empty(0, np.int32), np.empty((0, 0), np.float32)
        )
    scratch_folder = create_scratch_folder(labelled.sparkSession, "languages")
    examples = _select_training_examples(save(candidates, scratch_folder), per_language)
    landmarks = (
        examples.orderBy("rank", "label").limit(n_landmarks).select("grams").toArrow()
    )
    landmark_ngrams, offsets = flatten_lists(landmarks["grams"].combine_chunks())
    ngrams, row_indices = np.unique(landmark_ngrams, return_inverse=True)
    presence = np.zeros((len(ngrams), len(landmarks)), bool)
    presence[row_indices, get_parent_indices(np.diff(offsets))] = True
    normal_equations = _compute_normal_equations(examples, ngrams, presence, languages)
    scratch_folder.remove()

    scale = 1 / np.sqrt(np.diff(offsets))
    landmark_kernel = _Projection((ngrams, presence))(landmark_ngrams, offsets) * scale
    lhs, rhs = np.hsplit(normal_equations * scale[:, None], [len(landmarks)])
    coefficients = np.linalg.lstsq(
        lhs * scale + ridge * landmark_kernel, rhs, rcond=1e-12
    )[0]
    weights = presence @ (coefficients * scale[:, None]).astype(np.float32)
    return LanguageModel(languages, longest, ngrams, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, predicted from the full text only, and its `score`, normalised over positive scores.

    Ties go to the language that sorts first. Texts that are null or have no letters get `und` and 0, as
    do all texts if the model is empty. Existing `lang_pred` and `score` columns are overwritten.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return expand_struct(docs, undetermined)
    languages = pa.array(model.languages)
    longest = model.longest
    get_scorer = broadcast_with_worker_cache(
        docs.sparkSession, _Projection, (model.grams, model.weights)
    )

    def classify(texts: pa.Array) -> pa.Array:
        scores = get_scorer()(*extract_ngram_sets(texts, longest))
        clipped = np.maximum(scores, 1e-9)
        columns = [
            languages.take(scores.argmax(axis=1)),
            clipped.max(axis=1) / clipped.sum(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    schema = "lang_pred string, score double"
    predict = make_chunked_udf(
        docs.sparkSession, classify, schema, _PIECE_BYTES, _PIECE_ROWS
    )
    return expand_struct(
        docs,
        when(_has_letter(to_valid_utf8()), predict(to_valid_utf8())).otherwise(
            undetermined
        ),
    )
