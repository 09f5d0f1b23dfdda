import pytest

from tickloom.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path("byte_bpe_50k.json")
