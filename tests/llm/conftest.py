"""Shared corpus and vocabulary fixtures for the corpus operator tests."""

import pytest

from feedwarden.llm.bpe import Vocabulary
from feedwarden.llm.queries import BYTE_VOCABULARY
from tests.llm.odd_corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small corpus of edge-case texts and return its directory."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty corpus tables and return their directory."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty-corpus"), most_rows=0)


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary."""
    return Vocabulary.load(BYTE_VOCABULARY)
