"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
