"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from lapledger.llm.packing import TOKENIZER_FILENAME
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return the edge-case documents, with extra columns that conflict with operator columns."""
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    """Return an empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path to the tokenizer file used by the jobs."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def corpus_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small synthetic corpus with all of the jobs' input tables."""
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def any_tokenizer(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> None:
    """Fall back to a byte-level BPE tokenizer with no merges if `TOKENIZER_DIR` is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        tokenizer = Tokenizer(
            models.BPE({symbol: n for n, symbol in enumerate(alphabet)}, [])
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.save(str(tmp_path / TOKENIZER_FILENAME))
        monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
