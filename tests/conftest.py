import os
from pathlib import Path

import pytest

from cropledger.session import get_session
from tests.support.awkward import EdgeCaseArchive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample archive with realistic volume and data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> EdgeCaseArchive:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["awkward", "sample"])
def tables_dir(request) -> str:
    """Parametrize a test over the edge-case and sample archive directories."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward").folder
    return request.getfixturevalue("sample_dir")
