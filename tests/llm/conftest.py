import pytest

from roadflow.llm.queries import EXPORT_VOCABULARY, MULTILINGUAL_RANKS
from roadflow.llm.vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, write_data_folder, make_document, stored


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Return a data directory containing the sample documents followed by edge-case documents."""
    edge_case_docs = [
        make_document(10**12 + i, text, lang=None, source=None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    sample_docs = sorted(stored(sample_dir), key=lambda doc: doc["doc_id"])
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), [*sample_docs, *edge_case_docs]
    )


@pytest.fixture(scope="session")
def ranks_vocabulary() -> str:
    return load_vocabulary(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def export_vocabulary() -> str:
    return load_vocabulary(EXPORT_VOCABULARY)
