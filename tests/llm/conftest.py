import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return read_table_rows(sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_quality(sample_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
