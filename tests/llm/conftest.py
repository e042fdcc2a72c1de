import os

import pytest
from tokenizers import Tokenizer

from shortfall.llm.queries import tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a full text to token IDs using the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
