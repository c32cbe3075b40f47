"""Fixtures for test corpora and the reference tokenizer used to verify token counts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from starhouse.llm.tokens import get_default_tokenizer_path
from tests.llm.samples import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each corpus name to its data directory."""
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_corpus()),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus"), {}),
    }


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the default vocabulary with the ``tokenizers`` library."""
    return Tokenizer.from_file(get_default_tokenizer_path())
