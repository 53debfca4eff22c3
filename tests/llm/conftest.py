import os
from pathlib import Path

import pytest

from sunledger.llm.piece_vocabulary import Vocabulary


@pytest.fixture(scope="session")
def small_corpus_dir() -> str:
    """Path to a corpus of a few hundred documents, small enough for brute-force checks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
