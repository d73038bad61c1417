from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from cardlake import Lake, build_session
from cardlake.session import LOCAL_JVM_OPTIONS
from cardlake.sources.scratch import CHECKPOINT_SETTING
from tests import awkward_rows
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")

# Executors often run without a UTF-8 locale, so results must not depend on one.
SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": " ".join(
        ["-Dfile.encoding=ASCII", *LOCAL_JVM_OPTIONS]
    ),
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session("local[4]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def generated_tables() -> str:
    data_dir = os.environ.get("TEST_DATA_DIR")
    return data_dir or pytest.fail(
        "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def tiny_tables(generated_tables: str) -> str:
    return f"{generated_tables}/sf0.001"


@pytest.fixture(scope="session")
def small_tables(generated_tables: str) -> str:
    return f"{generated_tables}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_rows.TABLES, ())
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)
