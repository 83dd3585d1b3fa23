import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
