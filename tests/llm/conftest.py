from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Path to the sample dataset with 1,000 documents."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus_dir(data_root):
    """Path to the sample dataset with 10,000 documents, enough to measure accuracy."""
    return f"{data_root}/sf0.1"
