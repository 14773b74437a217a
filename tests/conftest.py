from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import (
    write_edge_case_dataset,
    write_empty_dataset,
    write_overflow_dataset,
)
from tickloom.runtime import build_session, session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Results must not depend on the session time zone, so use one that is neither UTC nor New York.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("tickloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def extreme_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_overflow_dataset(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that each group passed to a Python kernel spans multiple batches."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
