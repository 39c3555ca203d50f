"""Fixtures for the byte and word vocabularies, and reference tokenizers loaded from the same files by ``tokenizers``."""

import os

import pytest
from tokenizers import Tokenizer

from siftmill.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from siftmill.llm.vocabulary import load_vocabulary


@pytest.fixture(scope="session")
def byte_vocabulary(spark):
    return load_vocabulary(spark, BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def word_vocabulary(spark):
    return load_vocabulary(spark, WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{BYTE_VOCABULARY}")


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{WORD_VOCABULARY}")
