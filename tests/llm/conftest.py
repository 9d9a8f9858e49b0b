"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest
import tiktoken

from airtally.llm.vocabulary import SPLIT_PATTERN, read_vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(corpus_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def library_encode(vocabulary):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")
