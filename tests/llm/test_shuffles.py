"""Tests that pass-through text is not shuffled, even when no table is small enough to broadcast in full."""

import random

import pytest

from reelscope.llm import exact_dedup, token_counts
from reelscope.llm.vocabularies import load_tokenizer, resolve_vocabulary_path
from reelscope.sources.scratch import materialize
from tests.build import bag
from tests.llm.corpus import create_documents_df, generate_text

TEXTS = [generate_text(random.Random(seed), 250) for seed in range(200)]
TEXT_BYTES = sum(map(len, TEXTS))


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, configure):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_exact_dedup_with_few_duplicates_has_low_shuffle_volume(spark, work_done):
    docs = materialize(
        create_documents_df(
            spark, [*enumerate(TEXTS), (900, TEXTS[0].upper()), (1, TEXTS[1])]
        )
    )
    deduplicated_rows = []
    metrics = work_done(
        lambda: deduplicated_rows.extend(
            bag(exact_dedup.drop_exact_duplicates(docs), "doc_id", "text")
        )
    )
    assert (
        deduplicated_rows == list(enumerate(TEXTS))
        and metrics["bytes_shuffled"] < TEXT_BYTES / 10
    )


def test_token_counting_with_warm_cache_has_low_shuffle_volume(
    spark, tmp_path, work_done
):
    docs = materialize(create_documents_df(spark, enumerate(TEXTS)))
    cached_flags = []
    tokenizer = load_tokenizer(resolve_vocabulary_path("piece_bpe_32k.model"))
    token_counts.count_tokens(docs.filter("doc_id >= 2"), tokenizer, tmp_path)
    metrics = work_done(
        lambda: cached_flags.extend(
            bag(token_counts.count_tokens(docs, tokenizer, tmp_path), "cached")
        )
    )
    assert (
        cached_flags == [(False,)] * 2 + [(True,)] * 198
        and metrics["bytes_shuffled"] < TEXT_BYTES / 10
    )
