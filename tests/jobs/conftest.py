"""Fixtures providing the sample, edge-case and empty warehouses for job tests."""

from pathlib import Path

import pytest

from tests.jobs.odd_tables import odd_rows, write_tables


@pytest.fixture(scope="session")
def warehouses(test_data, tmp_path_factory) -> dict[str, Path]:
    sample_dir = test_data / "sf0.01"
    return {
        "sample": sample_dir,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), sample_dir, odd_rows),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), sample_dir, lambda *_: []
        ),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, warehouses) -> Path:
    return warehouses[request.param]


@pytest.fixture(autouse=True)
def no_cache_left_behind(spark):
    yield
    spark.catalog.clearCache()
