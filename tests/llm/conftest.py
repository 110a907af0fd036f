from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from slopewise.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a text directly with ``tokenizers`` and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
