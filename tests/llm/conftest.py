"""Fixtures that load the same tokenizer with this library and with the tokenizers library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from daybreak.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
