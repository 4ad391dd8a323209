"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from gaugeloom.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from gaugeloom.streaming.runner import StreamSettings
from tests.awkward_plant import write_edge_case_plant
from tests.learnable_plant import write_learnable_plant
from tests.support import build_local_session, session_settings


def get_data_folder(name: str) -> str:
    """Return the path to the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session()


@pytest.fixture(scope="session")
def plant() -> str:
    """Path to a plant dataset with tens of thousands of readings."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_plant() -> str:
    """Path to a plant dataset with a few thousand readings."""
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory) -> str:
    """Path to a plant dataset with many nulls, ties, duplicates and boundary values."""
    return write_edge_case_plant(tmp_path_factory.mktemp("awkward-plant"))


@pytest.fixture(scope="session")
def learnable_plant(tmp_path_factory) -> str:
    """Path to a plant dataset whose faults are easy for a model to learn."""
    return write_learnable_plant(tmp_path_factory.mktemp("learnable-plant"))


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    """Settings for a stream that stops after processing available data and resumes from its checkpoint on restart."""
    return StreamSettings(str(tmp_path / "progress"), until_caught_up=True)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths on small inputs: split long series and disable broadcast joins."""
    with session_settings(
        spark, {HOT_ROWS_SETTING: "12", BROADCAST_BYTES_SETTING: "1"}
    ):
        yield
