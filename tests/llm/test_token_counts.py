"""Tests for library tokenizer wrappers and cached token counting."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscope.llm import queries
from reelscope.llm.token_counts import count_tokens
from reelscope.llm.vocabularies import (
    JsonTokenizer,
    load_tokenizer,
    resolve_vocabulary_path,
)
from tests.build import bag
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, ordered

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t.!'sé1\xa0 ▁\x85\x1c",
    "  ",
    "the",
    "re",
    "<|endoftext|>",
    "<s>",
    "😀",
]


@pytest.fixture(scope="module")
def loaded() -> dict:
    return {
        name: load_tokenizer(resolve_vocabulary_path(name))
        for name in (SENTENCEPIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json")
    }


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=20,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_library_ids(loaded, library_ids, texts):
    for name, tokenizer in loaded.items():
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            library_ids(name, text) for text in texts
        ]


def test_per_word_encoding_is_enabled_only_when_words_tokenize_independently(loaded):
    assert [bool(tokenizer.word_by_word) for tokenizer in loaded.values()] == [
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


def test_truncation_config_changes_digest_but_does_not_truncate(loaded):
    spec = json.loads(resolve_vocabulary_path("byte_bpe_50k.json").read_bytes())
    spec["truncation"] = {"max_length": 1, "strategy": "LongestFirst", "stride": 0}
    modified_tokenizer = JsonTokenizer(json.dumps(spec).encode())
    assert modified_tokenizer.digest != loaded["byte_bpe_50k.json"].digest
    assert len(modified_tokenizer.encode(pa.array(["1a2b"]))[0]) == 4


def test_edge_case_rows_are_counted_without_truncation(
    odd_docs, loaded, library_ids, tmp_path
):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(SENTENCEPIECE_MODEL_FILE, text)),
            False,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert bag(
        count_tokens(odd_docs, loaded[SENTENCEPIECE_MODEL_FILE], str(tmp_path))
    ) == ordered(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, loaded, tmp_path):
    def collect_counts(tokenizer_name: str, *texts: str | None) -> list[tuple]:
        counts_df = count_tokens(
            create_documents_df(spark, enumerate(texts)),
            loaded[tokenizer_name],
            str(tmp_path),
        )
        return [row[2:] for row in bag(counts_df)]

    assert collect_counts(SENTENCEPIECE_MODEL_FILE, "a b", "a b", None) == [
        (2, False),
        (2, False),
        (0, False),
    ]
    assert collect_counts(SENTENCEPIECE_MODEL_FILE, "a b", "", "c") == [
        (2, True),
        (0, True),
        (1, False),
    ]
    assert collect_counts("byte_bpe_50k.json", "a b") == [(2, False)]
    cache = spark.read.parquet(str(tmp_path))
    assert bag(cache.groupBy("tokenizer").count(), "count") == [(1,), (3,)]

    # Simulate duplicate cache entries written by two concurrent runs.
    cache.write.mode("append").partitionBy("tokenizer").parquet(str(tmp_path))
    assert collect_counts(SENTENCEPIECE_MODEL_FILE, "c") == [(1, True)]


def test_empty_input_returns_no_rows(no_docs, loaded, tmp_path):
    assert (
        bag(count_tokens(no_docs, loaded[SENTENCEPIECE_MODEL_FILE], str(tmp_path)))
        == []
    )


def test_query_matches_library_token_counts(
    spark, sample_dir, sample_rows, library_ids
):
    counts = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            len(library_ids(SENTENCEPIECE_MODEL_FILE, row["text"])),
        )
        for row in sample_rows
    ]
    assert bag(queries.document_token_counts(spark, sample_dir)) == [
        (*row, row[2] > 4096) for row in counts
    ]
