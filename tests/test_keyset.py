"""Tests that KeySet joins match plain joins with both the broadcast and Bloom filter strategies."""

import pytest

from reelscope.operators.keyset import BLOOM_FILTER_BYTES_KEY, BloomFilter, KeySet
from tests.build import bag


@pytest.mark.parametrize("filter_bytes", [None, 1, 2**20])
def test_key_set_joins_match_plain_joins(spark, configure, monkeypatch, filter_bytes):
    if filter_bytes:
        monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
        configure({BLOOM_FILTER_BYTES_KEY: str(filter_bytes)})
    # Both sides have null keys, the large side has duplicate keys, and the numeric key types differ.
    large_df = spark.range(900).selectExpr(
        "nullif(id div 2, 7) AS number", "string(id div 2 % 3) AS word", "id AS body"
    )
    keys_df = spark.range(0, 600, 7).selectExpr(
        "int(nullif(id, 7)) AS number", "string(id % 2) AS word", "-id AS value"
    )
    join_keys = ["number", "word"]
    key_set = KeySet.of(keys_df, ["number", "word"])
    assert (key_set.bloom is None) == (filter_bytes is None)
    assert (
        bag(key_set.matching(large_df))
        == bag(large_df.join(keys_df, join_keys, "left_semi"))
        != []
    )
    assert bag(key_set.others(large_df)) == bag(
        large_df.join(keys_df, join_keys, "left_anti")
    )
    assert bag(key_set.with_values(large_df)) == bag(
        large_df.join(keys_df, join_keys, "left")
    )
    assert bag(key_set.with_values(large_df, "inner")) == bag(
        large_df.join(keys_df, join_keys)
    )
    assert set(bag(key_set.candidates(large_df))) >= set(
        bag(key_set.matching(large_df))
    )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark, configure
):
    df = spark.range(200_000).selectExpr(
        "concat('comment-', id) AS comment_id", "id % 100 = 0 AS is_key"
    )
    keys_df = df.filter("is_key").select("comment_id")
    passed_counts = dict(
        bag(BloomFilter.of(keys_df).passed(df).groupBy("is_key").count())
    )
    assert passed_counts[True] == 2_000 and passed_counts[False] < 0.01 * 198_000
    configure({BLOOM_FILTER_BYTES_KEY: "640"})
    assert BloomFilter.of(keys_df).table.count() == 10
