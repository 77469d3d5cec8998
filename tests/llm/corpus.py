"""Builders for small test corpora. All text, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = "ba ke li mo nu ra se ti vo wen".split()


def words(
    count: int, seed: int = 0, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "the" if i % 7 == 0 else "".join(rng.choices(syllables, k=3))
        for i in range(count)
    ]


def generate_text(word_count: int = 80, seed: int = 0) -> str:
    return " ".join(words(word_count, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\n\nlines,\tand 3.14 more. \n",
    "ÉTÉ été İ \N{KELVIN SIGN} 日本語 😀👩\N{ZERO WIDTH JOINER}🔬\x00\x1c a\xa0 b\x85 c\N{EM SPACE} d",
    "x" * 20_000,
    generate_text(30_000, seed=99),
]


def make_document(doc_id: int | None, text: str | None, **overrides: object) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return {"doc_id": doc_id, "text": text} | defaults | overrides


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def corpus(spark: SparkSession, documents: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(documents), DOCUMENTS))


def write_data_folder(folder: Path, documents: Iterable[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(documents), DOCUMENTS), folder / "documents.parquet"
    )
    return str(folder)


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame, order_by: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(order_by).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
