import os

import pytest
from tokenizers import Tokenizer

from postpulse.llm.core.encoding import (
    DEFAULT_TOKENIZER_FILE,
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
)
from postpulse.session import SHUFFLE_PARTITIONS_KEY, overridden


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_TOKENIZER_FILE}"
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
