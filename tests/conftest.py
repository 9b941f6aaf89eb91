from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from runsift.session import build_session
from tests.awkward_data import write_edge_case_datasets
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample plus edge-case rows for all jobs."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_datasets(get_sample_data_dir("sf0.001"), output_dir)
    return output_dir
