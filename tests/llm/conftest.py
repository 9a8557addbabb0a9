"""Fixtures for the edge-case and empty corpus directories."""

import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize a test over the sample, edge-case and empty corpus tables."""
    return request.getfixturevalue(request.param)
