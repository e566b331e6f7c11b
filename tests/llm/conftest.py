import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    Document,
    create_documents_df,
    build_edge_case_corpus,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def awkward_rows() -> list[Document]:
    return build_edge_case_corpus()


@pytest.fixture(scope="session")
def awkward_docs(
    spark: SparkSession,
    awkward_rows: list[Document],
    tmp_path_factory: pytest.TempPathFactory,
) -> DataFrame:
    """Return the edge-case corpus read from Parquet, with extra columns to test name collisions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    with_conflicting_columns(create_documents_df(spark, awkward_rows)).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    """Return the data directory for a labelled corpus of 1,000 documents."""
    return os.path.join(data_root, "sf0.01")
