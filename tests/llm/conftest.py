"""Dataset fixtures for the corpus queries."""

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}


@pytest.fixture
def dataset(spark, tmp_path):
    """Factory that writes DataFrames or row lists as Parquet tables and returns their directory."""

    def write_tables(**tables):
        for name, table in tables.items():
            if isinstance(table, list):
                table = spark.createDataFrame(table, SCHEMAS[name])
            table.coalesce(2).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables
