import os

import pytest


@pytest.fixture(scope="session")
def tables():
    """Folder of the tables that the models are judged on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def piece_model():
    from landlens.llm.queries import piece_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return piece_model()
