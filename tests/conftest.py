"""Fixtures for a shared Spark session and small test datasets."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import shops, support
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = support.start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def worked(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small dataset whose expected features were computed by hand."""
    return shops.write_tables(tmp_path_factory.mktemp("worked"), shops.WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to all nine tables, filled with generated edge cases that their schemas allow."""
    return shops.write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which all nine tables are empty."""
    return shops.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(shops.ALL_TABLES, [])
    )


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample shop dataset, which is large enough to train a model on."""
    return support.get_sample_folder("sf0.01")
