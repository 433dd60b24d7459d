"""Fixtures for public vocabularies and reference tokenizers."""

import pytest
from tokenizers import Tokenizer

from quayside.llm import vocabulary_path
from quayside.llm.jobs import END_ID, WORD_VOCABULARY


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return vocabulary_path(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(word_vocabulary):
    tokenizer = Tokenizer.from_file(word_vocabulary)
    cache = {}

    def encode(text: str | None) -> list[int]:
        if text not in cache:
            cache[text] = [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                END_ID,
            ]
        return cache[text]

    return encode
