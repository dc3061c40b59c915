import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    from fleetcast.llm.queries import TOKENIZER, tokenizer_json

    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
