import os

import pytest
from tokenizers import Tokenizer

from cellmeter.llm.tokenizing import Encoder, default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def encoder(spark, tokenizer_file):
    return Encoder(spark, tokenizer_file)
