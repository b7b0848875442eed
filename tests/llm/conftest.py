"""Fixture providing the directory of corpus tables used by the job tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
