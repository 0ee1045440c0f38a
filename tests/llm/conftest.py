import pyarrow.parquet
import pytest

from tests.llm.corpora import documents, odd_rows


@pytest.fixture(scope="session")
def odd_docs(spread):
    return documents(spread, odd_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the rows of the sample documents table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pyarrow.parquet.read_table(
            f"{sample_dir}/documents.parquet"
        ).to_pylist()
    }
