"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def texts():
    """Return synthetic texts by document ID, covering all duplicate types and edge cases."""
    return corpora.make_mixed_texts()


@pytest.fixture(scope="session")
def corpus_dir(texts, tmp_path_factory):
    """Write the synthetic corpus to a temporary directory and return its path."""
    return corpora.write_corpus(tmp_path_factory.mktemp("corpus"), texts)


@pytest.fixture(params=["corpus_dir", "sample"])
def data_dir(request):
    """Parametrize a test over the synthetic corpus and the sample dataset."""
    return request.getfixturevalue(request.param)
