from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> list[tuple]:
    """Return the sample documents as (doc_id, text, lang, source) tuples."""
    columns = ["doc_id", "text", "lang", "source"]
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=columns)
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
