import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from orderlens.llm.tokenizer import DEFAULT_FILE, TokenizerFile

# These tests share the machine with a JVM, so Hypothesis timing checks are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture
def without_broadcasts(like_a_cluster, monkeypatch):
    """Disable broadcasts so that small inputs use the same shuffle joins as large ones."""
    monkeypatch.setattr("orderlens.llm.components.BROADCAST_LIMIT_ROWS", -1)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile()


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a function that encodes text to token IDs directly with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
