"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from funnelmart.llm.corpus import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file():
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)
