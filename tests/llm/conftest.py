"""Shared fixtures for the test corpus directories."""

from __future__ import annotations

import pytest

from tests.llm.corpus import generate_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"), generate_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty corpus"), {})


@pytest.fixture(params=["small_tables", "odd_dir", "empty_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
