"""Convert raw documents to training tokens: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve their input columns. See `roadflow.llm` for how nulls and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadflow.folders import save, create_scratch_folder
from roadflow.llm.bpe import encode_texts
from roadflow.llm.mixing import mix_sources
from roadflow.llm.near_duplicates import drop_near_duplicates
from roadflow.llm.pii import mask_pii
from roadflow.llm.quality import filter_quality
from roadflow.llm.queries import MULTILINGUAL_RANKS, read_table
from roadflow.llm.vocabulary import load_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80 percent similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute `n_chars` if present."""
    length_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return mask_pii(docs).withColumns(length_columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    mixed_df = mix_sources(docs)
    return mixed_df.drop(*(set(mixed_df.columns) - set(docs.columns)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the text)."""
    return encode_texts(
        docs, load_vocabulary(MULTILINGUAL_RANKS), offsets=False, verify=True
    ).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to the shared checkpoint folder.

    A stage's output is deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = save(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
