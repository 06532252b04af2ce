"""Fixtures for the sample corpus and the public tokenizers."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokenizer import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    """Return the sample documents sorted by ascending id."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_ids(sample_documents: list[dict]) -> list[list[int]]:
    """Return reference token ids for each sample document, from the `tokenizers` library."""
    reference_tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    texts = [document["text"] for document in sample_documents]
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.fixture(scope="session", params=[DEFAULT_FILE, "byte_bpe_50k.json"])
def vocabulary(request: pytest.FixtureRequest) -> Vocabulary:
    """Parametrize a test over a vocabulary with end-of-word markers and a byte-level one."""
    return Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], request.param)))


@pytest.fixture(scope="session")
def library(vocabulary: Vocabulary) -> Tokenizer:
    """Return the reference tokenizer for `vocabulary`, from the `tokenizers` library."""
    return Tokenizer.from_str(vocabulary.definition)
