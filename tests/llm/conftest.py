import pytest
from tokenizers import Tokenizer

from pricemill.llm.queries import VOCABULARY
from pricemill.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return get_tokenizer_path(VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes a full text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
