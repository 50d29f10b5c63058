import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tableguard.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.support import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(2, 1, 0), (2, 1, 0), (5, 1, None), (6, 1, 0), (7, None, 1), (None, 1, 0)]
    return write_corpus(tmp_path_factory.mktemp("odd"), edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"), [])


@pytest.fixture(scope="session")
def sample_corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes text to token IDs using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
