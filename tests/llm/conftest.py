import os
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from postlens.llm.queries import sql_text


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def stated(sample_dir):
    """Return a function that runs a query's reference SQL on the sample documents in DuckDB."""

    def run_reference_sql(query_name):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{sample_dir}/documents.parquet").create_view(
                "documents"
            )
            return conn.sql(sql_text(query_name)).to_arrow_table().to_pylist()

    return run_reference_sql


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
