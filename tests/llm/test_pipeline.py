"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
import random

import pyarrow.parquet as pq

import corpus_pipeline
from reelscope.sources.scratch import materialize
from tests.build import bag, collect_tuples
from tests.llm.corpus import create_documents_df, ordered, generate_text, table


def collect_stage_outputs(spark, docs) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    return results[1:]


def test_stages_filter_deduplicate_resample_and_tokenize(spark, library_ids):
    rng = random.Random(1)
    english_text = generate_text(rng, 40)
    german_text = generate_text(rng, 40, "de")
    short_text = generate_text(rng, 2)
    rows = [
        (1, english_text, "en", "big"),
        (2, english_text.upper(), "en", "big"),
        (3, german_text, "de", "big"),
        (4, german_text + " Ende.", "de", "big"),
        (5, "12 34 ?!", "en", "big"),
        (6, None, "en", "big"),
        (7, short_text, None, "a small one"),
    ]
    *stage_outputs, encoded = collect_stage_outputs(
        spark, create_documents_df(spark, rows)
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, resampled_ids = (
        [doc_id for (doc_id,) in bag(docs, "doc_id")] for docs in stage_outputs
    )
    assert (filtered_ids, exact_dedup_ids, near_dedup_ids) == (
        [1, 2, 3, 4, 7],
        [2, 3, 4, 7],
        [2, 3, 7],
    )
    assert (
        resampled_ids.count(7) == 3
        and resampled_ids.count(2) <= 1
        and resampled_ids.count(3) <= 1
    )
    expected = [
        (doc_id, library_ids("byte_bpe_50k.tiktoken", rows[doc_id - 1][1]))
        for doc_id in resampled_ids
    ]
    assert bag(encoded, "doc_id", "token_ids") == expected


def test_stages_preserve_schema_for_edge_case_rows(spark, odd_docs):
    *stage_outputs, encoded = collect_stage_outputs(spark, odd_docs)
    assert all(docs.dtypes == odd_docs.dtypes for docs in stage_outputs)
    assert {name for name, _ in set(odd_docs.dtypes) - set(encoded.dtypes)} == {
        "text",
        "token_ids",
        "n_tokens",
    }
    texts = [text for (text,) in collect_tuples(stage_outputs[2], "text")]
    assert (
        all(texts)
        and len(set(texts)) == len(texts)
        and sum(len(text) > 100_000 for text in texts) == 1
    )
    digests = [
        (hashlib.sha256(text.encode()).hexdigest(),)
        for (text,) in collect_tuples(stage_outputs[3], "text")
    ]
    assert bag(encoded, "decoded_sha256") == ordered(digests)


def test_empty_input_returns_empty_corpus(spark, tmp_path):
    pq.write_table(table([]), tmp_path / "documents.parquet")
    assert (
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
        == []
    )
