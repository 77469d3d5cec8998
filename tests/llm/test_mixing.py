import math
from collections import Counter

import numpy as np
import pytest

from roadflow.llm import mixing
from tests.llm.corpus import corpus, make_document
from tests.rows import values
from tests.test_task_failures import inject_task_failure

SOURCE_SIZES = {"big": 6000, "small": 600, None: 1400, "unwanted": 100}
SOURCE_WEIGHTS = {"big": 1, "small": 2, None: 1, "absent": 5}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return corpus(
        spark,
        (
            make_document(doc_id, "text", source=source)
            for doc_id, source in enumerate(sources)
        ),
    )


@pytest.mark.parametrize("rate", [0.001, 1.0, 30.0, 5000.0])
def test_cdf_matches_poisson_distribution(rate):
    cdf = mixing._build_poisson_cdf(rate)
    counts = range(cdf["least"], cdf["least"] + len(cdf["cumulative"]))
    probabilities = [
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in counts
    ]
    assert cdf["cumulative"] == pytest.approx(np.cumsum(probabilities), abs=1e-9)


def test_mix_matches_source_weights_and_is_globally_shuffled(docs, as_if_large):
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, epochs=2).toArrow().to_pydict()
    assert Counter(mixed["source"]) == pytest.approx(
        {"big": 4050, "small": 8100, None: 4050}, rel=0.05
    )
    assert mixed["shuffle_key"] == sorted(mixed["shuffle_key"])
    assert mixed["source"][:2000].count("small") == pytest.approx(1000, rel=0.1)
    copy_counts = Counter(mixed["doc_id"])
    assert set(zip(mixed["doc_id"], mixed["copy_no"])) == {
        (d, n) for d in copy_counts for n in range(copy_counts[d])
    }
    assert np.var([copy_counts[doc_id] for doc_id in range(6000)]) == pytest.approx(
        4050 / 6000, rel=0.1
    )


def test_mix_depends_on_seed_but_not_partitioning_or_task_retries(docs):
    def get_mixed_doc_ids(df, seed):
        return mixing.mix_sources(df, seed=seed).toArrow()["doc_id"].to_pylist()

    assert (
        get_mixed_doc_ids(docs, 0)
        == get_mixed_doc_ids(inject_task_failure(docs), 0)
        != get_mixed_doc_ids(docs, 1)
    )


def test_default_weights_scale_with_sqrt_of_source_size(spark):
    docs = [make_document(0, "x" * 9, source="a"), make_document(1, None, source="b")]
    rates_df = mixing.compute_sampling_rates(corpus(spark, docs))
    assert values(rates_df) == [
        ("a", 9, 0.75, pytest.approx(7.5 / 9)),
        ("b", 1, 0.25, 2.5),
    ]
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_sampling_rates(corpus(spark, docs), {"a": -1})
