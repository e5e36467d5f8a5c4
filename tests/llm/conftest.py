import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from onemark.llm.vocabulary import DEFAULT_FILE, load_vocabulary


@pytest.fixture(scope="session")
def corpus():
    """Return the sample corpus directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus):
    """Return the sample texts keyed by document id."""
    table = pq.read_table(f"{corpus}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the reference tokenizer from the vocabulary file using the `tokenizers` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))
