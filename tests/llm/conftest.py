import pytest
from tokenizers import Tokenizer

from tripledger.llm.queries import BPE_VOCABULARY
from tripledger.llm.segments import read_vocabulary


@pytest.fixture(scope="session")
def tokenizer_json():
    return read_vocabulary(BPE_VOCABULARY)


@pytest.fixture(scope="session")
def library_ids(tokenizer_json):
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
