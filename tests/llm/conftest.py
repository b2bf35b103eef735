import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    documents(spark, EDGE_CASE_ROWS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
