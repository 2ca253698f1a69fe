import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hexcast.llm.tokenizer import DEFAULT_TOKENIZER, SharedTokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_dir) -> SharedTokenizer:
    return SharedTokenizer(spark, folder=str(tokenizer_dir))


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that gets token IDs for a whole text directly from the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
