"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from reelscope.llm.documents import read_documents
from reelscope.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.llm import corpus

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Return the edge-case rows from three files, plus columns whose names collide with the operators' own."""
    folder = tmp_path_factory.mktemp("odd-documents")
    for part in range(3):
        pq.write_table(
            corpus.table(corpus.EDGE_CASE_ROWS[part::3]), folder / f"{part}.parquet"
        )
    return corpus.with_conflicting_columns(spark.read.parquet(str(folder)))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory) -> DataFrame:
    folder = tmp_path_factory.mktemp("no-documents")
    pq.write_table(corpus.table([]), folder / "documents.parquet")
    return read_documents(spark, str(folder))


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def library_ids(ranks):
    """Return a function that encodes a whole text to token IDs with a vocabulary file's reference library."""

    def load_json_encoder(name: str):
        tokenizer = tokenizers.Tokenizer.from_file(str(resolve_vocabulary_path(name)))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    tiktoken_encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    encoders = {
        "byte_bpe_50k.tiktoken": tiktoken_encoding.encode_ordinary,
        "piece_bpe_32k.model": sp_processor.encode,
        **{
            name: load_json_encoder(name)
            for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
        },
    }
    return lambda name, text: encoders[name](text or "")
