"""Extract the main text of web pages using maximum subsequence segmentation.

Words have positive scores and tags negative, so the article is the span with many words and little markup
(Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation", WWW
2009). Labelled pages give the probability that a token is main text, by token kind and page region. Words
score that probability and tags its logarithm, so tags common in articles are penalised far less than others.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from roadflow.llm.batches import make_chunked_udf, configure_arrow_batch_size
from roadflow.llm.columns import to_valid_utf8, hash_to_uniform
from roadflow.llm.markup import LAYOUT_BLOCKS, TEXT_BLOCKS, Token, text_blocks, tokenize

Weights = Mapping[tuple[str, str], float]

# Prior probability that a token is main text, by region or, on pages without a landmark, by kind.
_PRIOR_BY_PLACE = {"inside": 0.95, "beside": 0.02}
_PRIOR_BY_KIND = {
    **dict.fromkeys(LAYOUT_BLOCKS, 0.04),
    **dict.fromkeys([*TEXT_BLOCKS, "inline", "sibling", "word"], 0.9),
    **dict.fromkeys(["a", "link word", "furniture"], 0.3),
}
_PRIOR_TOKENS = 20
_CHUNK_BYTES = 1 << 20


def _weight(kind: str, region: str, main_text_count: int, total_count: int) -> float:
    prior = _PRIOR_BY_PLACE.get(region) or _PRIOR_BY_KIND[kind]
    probability = (main_text_count + _PRIOR_TOKENS * prior) / (
        total_count + _PRIOR_TOKENS
    )
    return probability if kind.endswith("word") else math.log(probability)


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first, shortest slice with the maximum sum, or an empty slice if no score is positive."""
    best_slice, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _join_text_blocks(tokens: Sequence[Token]) -> str:
    return "\n".join(text for _, text in text_blocks(tokens))


def main_text(page: str, weights: Weights) -> str:
    """Return the text of the page's highest-scoring token span, one block per line."""
    tokens = tokenize(page)
    scores = [
        weights[t.kind, t.place] * (1 if t.text is None else t.words) for t in tokens
    ]
    return _join_text_blocks(tokens[find_max_subarray(scores)])


def pseudo_label_pages(pages: DataFrame, sample_size: int = 5000) -> DataFrame:
    """Build training data from unlabelled pages, using each page's landmark text as its `main_text`.

    Samples about `sample_size` distinct pages by a hash of their `html`.
    """

    def extract_landmark_text(batch: pa.Array) -> pa.Array:
        landmark_tokens = (
            [t for t in tokenize(page) if t.place == "inside"]
            for page in batch.to_pylist()
        )
        return pa.array(map(_join_text_blocks, landmark_tokens), pa.string())

    sample = pages.select(to_valid_utf8("html").alias("html"))
    sample = sample.filter(
        hash_to_uniform(xxhash64("html")) * pages.count() < sample_size
    ).distinct()
    label_udf = make_chunked_udf(
        pages.sparkSession, extract_landmark_text, "string", _CHUNK_BYTES
    )
    return sample.withColumn("main_text", label_udf(col("html")))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tags and words by kind, region and whether they are main text.

    Every token also counts as `unmarked`, so weights are learned for pages without a landmark too.
    """
    counts = Counter()
    for batch in batches:
        for page, label in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            tokens = tokenize(page) if label else []
            label_lines = {" ".join(line.split()) for line in label.split("\n")}
            matched_spans = [
                span for span, text in text_blocks(tokens) if text in label_lines
            ]
            for i, token in enumerate(tokens if matched_spans else []):
                in_main_text = matched_spans[0].start <= i < matched_spans[-1].stop
                for region in {token.place, "unmarked"}:
                    counts[token.kind, region, in_main_text] += (
                        1 if token.text is None else token.words
                    )
    if counts:
        columns = [*zip(*counts), counts.values()]
        yield pa.record_batch(
            list(map(list, columns)), names=["kind", "place", "in_text", "tokens"]
        )


def fit_weights(labelled: DataFrame) -> Weights:
    """Fit a weight for each token kind and region from pages with `html` and `main_text` columns.

    Pages that match no line of their label are ignored. Collects one row per kind and region to the driver.
    """
    configure_arrow_batch_size(labelled.sparkSession)
    pages = labelled.select(
        to_valid_utf8("html").alias("html"),
        to_valid_utf8("main_text").alias("main_text"),
    )
    counts = pages.mapInArrow(
        _count_tokens, "kind string, place string, in_text boolean, tokens long"
    )
    main_text_count = F.sum(col("tokens") * col("in_text").cast("long"))
    totals = (
        counts.groupBy("kind", "place").agg(main_text_count, F.sum("tokens")).collect()
    )
    counts_by_feature = {row[:2]: row[2:] for row in totals}
    features = (
        (kind, region)
        for kind in _PRIOR_BY_KIND
        for region in (*_PRIOR_BY_PLACE, "unmarked")
    )
    return {
        feature: _weight(*feature, *counts_by_feature.get(feature, (0, 0)))
        for feature in features
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its `n_chars`, without a shuffle.

    Character references are decoded, whitespace is collapsed within blocks, and blocks are joined by newlines.
    Null or boilerplate-only pages produce an empty string. Ties between spans go to the first. Duplicate
    rows are processed independently, and existing `text` and `n_chars` columns are overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, weights) for page in batch.to_pylist()], pa.string()
        )

    text = make_chunked_udf(pages.sparkSession, extract_batch, "string", _CHUNK_BYTES)(
        to_valid_utf8("html")
    )
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("long")
    )
