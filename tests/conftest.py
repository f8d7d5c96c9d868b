import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.building import build_arrow_table
from tests.odd_rows import EDGE_CASE_ROWS
from txnflow import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone. This zone has a DST transition within the sample data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session(os.environ.get("TEST_SPARK_MASTER", "local[*]"), settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Return a directory with the smallest sample tables, extended with boundary values and malformed rows."""
    data_dir = tmp_path_factory.mktemp("odd_data")
    for table, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(samples / "sf0.001" / f"{table.name}.parquet")
        edge_cases = build_arrow_table(table.schema, rows)
        pq.write_table(
            pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
            data_dir / f"{table.name}.parquet",
        )
    return data_dir


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "source"))


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))
