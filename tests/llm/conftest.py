"""Sample data fixture for the corpus job tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(test_data) -> Path:
    return test_data / "sf0.01"
