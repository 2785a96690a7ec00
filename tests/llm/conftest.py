import os

import pytest


@pytest.fixture
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return lambda name: os.path.join(folder, name)
