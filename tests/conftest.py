import os
from pathlib import Path

import pytest

from hexcast.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample namespace {name}",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def tiny() -> Path:
    """Return the path to a namespace with a few thousand readings."""
    return sample("sf0.001")


@pytest.fixture(scope="session")
def small() -> Path:
    """Return the path to a namespace with enough cells to evaluate a model."""
    return sample("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Path:
    """Generate a namespace of edge cases and return its path."""
    data_dir = tmp_path_factory.mktemp("odd")
    awkward.write(data_dir)
    return data_dir
