from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from panelwright.llm.pre_tokens import tokenizer_path
from panelwright.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a function that encodes an entire text as token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test with default settings, then with shuffle joins and hot-key splitting."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
