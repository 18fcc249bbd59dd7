"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from erario.llm.tables import tokenizer_file


@pytest.fixture(scope="session")
def encode():
    """A reference encoder that converts text to token ids by calling the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
