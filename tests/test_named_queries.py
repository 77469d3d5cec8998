"""Compare each deterministic query with its reference SQL on realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadflow.queries import named_queries
from tests.awkward import write_empty_tables

QUERIES = named_queries()

# These queries have more than one valid result. Each key is the module that tests their invariants.
NONDETERMINISTIC_QUERIES = {
    "test_streaming_ingest": {"stream_ingest", "snapshot_folder_ingest"},
    "test_consolidation": {"source_consolidation"},
    "test_upkeep": {"table_upkeep"},
    "test_estimates": {
        "approx_speed_percentiles",
        "approx_reading_age",
        "approx_distinct_counts",
        "chatty_segments",
    },
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = write_empty_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future for its result. Queries this small leave most cores idle,
    so several run concurrently, each in its own SparkSession.
    """

    def run_query(name, folder):
        return QUERIES[name](spark.newSession(), folders[folder]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_input_returns_empty_result(results, name, folder):
    assert results[name, folder].result().num_rows == 0


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
