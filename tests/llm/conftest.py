"""Fixture that skips tests requiring the tokenizer files when their directory is not configured."""

import os

import pytest

from keelbook.llm.encoding import TOKENIZER_DIR


@pytest.fixture(scope="session")
def tokenizer_files() -> None:
    if TOKENIZER_DIR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR} does not name the tokenizer files")
