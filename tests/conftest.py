import os
from pathlib import Path

import pytest

from fieldpace.session import build_session
from fieldpace.vocabulary import Vocabulary
from tests.support.tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.builtin(spark)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of sample tables with shuffled rows and injected nulls and duplicates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    tables_dir = tmp_path_factory.mktemp("tables")
    write_dirty_tables(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
