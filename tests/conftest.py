import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dockledger import Lake, build_session
from dockledger.operators.stacking import create_literal_df
from tests import made_up_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark) -> Callable:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_extracts(tmp_path_factory) -> str:
    return made_up_extracts.write(
        tmp_path_factory.mktemp("messy"), made_up_extracts.messy()
    )


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return made_up_extracts.write(tmp_path_factory.mktemp("empty"), {})
