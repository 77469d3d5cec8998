import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.folders import create_scratch_folder
from roadflow.llm import signatures
from roadflow.llm.batches import lengths_to_offsets
from roadflow.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from roadflow.llm.queries import near_duplicate_groups
from roadflow.llm.union_find import find_roots
from tests.llm.corpus import corpus, make_documents, records, stored, words
from tests.rows import values


def reference_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_duplicate_groups(docs, width):
    """Compute the expected rows from the exact Jaccard similarity of document pairs that share a shingle."""
    shingles_by_id = {
        doc["doc_id"]: reference_shingles(doc["text"], width) for doc in docs
    }
    groups, inverted_index = {
        doc_id: {doc_id} for doc_id in shingles_by_id
    }, defaultdict(list)
    for doc_id, shingles in shingles_by_id.items():
        for other_id in {
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        } - groups[doc_id]:
            overlap = len(shingles & shingles_by_id[other_id])
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingles_by_id[other_id]) - overlap
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged_group, merged_group)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    component_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return [
        {
            "doc_id": id_,
            "n_shingles": len(shingles),
            "component_id": component_ids[id_],
            "kept": component_ids[id_] == id_,
        }
        for id_, shingles in shingles_by_id.items()
    ]


def test_groups_match_brute_force(spark, corpus_dir):
    assert records(
        near_duplicate_groups(spark, corpus_dir)
    ) == reference_duplicate_groups(stored(corpus_dir), 4)


def test_small_tiles_handle_skewed_buckets_chains_and_threshold_boundary(
    spark, as_if_large
):
    rng = random.Random(5)

    def replace_random_words(original, n_edits):
        edited = list(original)
        for i in rng.sample(range(len(edited)), n_edits):
            edited[i] = f"w{rng.random()}"
        return edited

    dense_cluster = [
        replace_random_words(words(150, seed=1), rng.randint(0, 4)) for _ in range(150)
    ]
    chain = [words(400, seed=2)[start : start + 100] for start in range(0, 300, 8)]
    boilerplate = [words(70, seed=3) + words(15, seed) for seed in range(10, 50)]
    boundary_cases = [
        words(104, seed=4),
        words(84, seed=4),
        words(104, seed=5),
        words(83, seed=5),
    ]
    texts = [
        " ".join(tokens)
        for tokens in dense_cluster + chain + boilerplate + boundary_cases
    ]
    docs = make_documents(rng.sample(texts, len(texts)))
    groups_df = group_near_duplicates(
        corpus(spark, docs), SimilarityConfig(tile_shingles=30_000)
    )
    assert records(groups_df) == reference_duplicate_groups(docs, 5)


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n\x00\xa0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = signatures.shingle_sets(pa.array(texts), width)
    hashed = [set(chunk.tolist()) for chunk in np.split(hashes, offsets[1:-1])]
    expected = [reference_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_early_termination_preserves_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    element_signatures = signatures.super_minhash(elements, np.arange(2001), 64)
    assert (
        np.sort(element_signatures >> 40, axis=1) == np.arange(64)
    ).all(), "an element gives each rank once"
    offsets = lengths_to_offsets([2, 8, 90, 1900])
    set_signatures = signatures.super_minhash(elements, offsets, 64)
    assert (
        set_signatures == np.minimum.reduceat(element_signatures, offsets[:-1])
    ).all()


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (500, 40), np.uint64)
    subsets = (elements[:, :30], elements[:, 10:])
    left, right = (
        signatures.super_minhash(subset.ravel(), 30 * np.arange(501), 128)
        for subset in subsets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_long_path_with_shuffled_ids_resolves_to_single_root(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = pa.table(
        {
            "node": list(map(max, path, path[1:])),
            "parent": list(map(min, path, path[1:])),
        }
    )
    roots_df = find_roots(
        spark.createDataFrame(edges), create_scratch_folder(spark, "test")
    )
    assert values(roots_df) == [(node, 0) for node in range(1, 60)]
