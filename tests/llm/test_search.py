import math

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import search
from roadflow.llm.queries import nearest_embeddings, read_table
from roadflow.specs import load_spec_sql
from tests.compare import assert_same_rows, run_sql
from tests.rows import values


def reference_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in items
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scores[:k], start=1)
        ]
    return sorted(results)


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"id long, vector array<{element_type}>"
    ).coalesce(2)


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    embeddings = read_table(spark, sample_dir, "embeddings").toArrow()
    expected = run_sql(
        load_spec_sql("nearest_embeddings"), sample_dir, embeddings=embeddings
    )
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("kind", "block_values"), [("long", 200), ("double", search.BLOCK_VALUES)]
)
def test_top_k_is_exact_with_varying_norms_ties_and_duplicate_vectors(
    spark, kind, block_values
):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (1500, 9)) * rng.integers(0, 12, (1500, 1))
    matrix[::3] = matrix[1]
    items = list(enumerate((matrix if kind == "long" else matrix / 4).tolist()))
    queries = items[::37]
    input_dfs = make_vectors_df(spark, queries, kind), make_vectors_df(
        spark, items, kind
    )
    assert values(
        search.top_inner_products(*input_dfs, 4, block_values)
    ) == reference_top_k(queries, items, 4)


def test_prunes_most_pairs_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    pair_counts = []
    score_fn = search._exact_scores
    matrix = rng.normal(size=(20_000, 32)) * rng.lognormal(size=(20_000, 1))
    vectors = pa.table({"id": np.arange(len(matrix)), "vector": list(matrix)})
    monkeypatch.setattr(
        search,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or score_fn(*args),
    )
    results = search._search_tile(vectors[:50], vectors[50:], 1, "double").sort_by(
        "query_id"
    )
    assert results["item_id"].to_pylist() == list(
        (matrix[:50] @ matrix[50:].T).argmax(axis=1) + 50
    )
    assert sum(pair_counts) < 50 * 20_000 / 100


def test_handles_ragged_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [-1.0, 0.0, 9.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [math.nan, 9.0]),
        (8, [math.inf, 9.0]),
    ]
    df = make_vectors_df(spark, valid_rows + invalid_rows, "float")
    assert values(search.top_inner_products(df, df, 9)) == reference_top_k(
        valid_rows[:-1], valid_rows, 9
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    df = make_vectors_df(
        spark, [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0])]
    )
    result_df = search.top_inner_products(df.filter("id = 0"), df, 3)
    assert values(result_df, "rank", "score") == [
        (1, 2**63 - 1),
        (2, 2**62 + 2),
        (3, 2**62 + 1),
    ]
