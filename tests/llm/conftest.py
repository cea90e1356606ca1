import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_df
from tests.support import read_raw_rows


@pytest.fixture(scope="session")
def sample_corpus(data_root) -> str:
    """Path to a corpus of 1,000 sample documents with their labels, pages and benchmark."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root) -> str:
    """Path to the corpus at 10x scale, large enough to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def sample_documents(sample_corpus):
    return read_raw_rows(sample_corpus, "documents")


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, [])
