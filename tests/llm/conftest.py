import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """A reference encoder that converts text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
