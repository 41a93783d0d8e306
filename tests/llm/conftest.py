import pyarrow.parquet as pq
import pytest

from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def corpus_dir():
    return str(get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
