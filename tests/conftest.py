import os
from pathlib import Path

import pytest

from tests.awkward import write_tables
from tripdepot.session import get_or_create_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # With many short tests, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST exposes jobs that apply the session time zone to trip timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once, since a cluster would also retry them.
    session = get_or_create_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory) -> dict[str, str]:
    """Return input directories by dataset: three scale factors, edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    paths = {name: samples_dir / name for name in ("sf0.001", "sf0.01", "sf0.1")}
    for name in ("awkward", "empty"):
        paths[name] = tmp_path_factory.mktemp(name)
        write_tables(paths[name], with_rows=name == "awkward")
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
