"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from reelscope.llm import definitions, queries
from reelscope.llm.exact_dedup import find_exact_duplicate_groups, drop_exact_duplicates
from tests.build import bag
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, ordered

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple], keep: str) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        ids = sorted(
            (id_ for id_ in ids if id_ is not None), reverse=keep == "largest"
        ) + [None] * ids.count(None)
        expected += [
            (doc_id, ids[0], len(ids), index == 0, digest)
            for index, doc_id in enumerate(ids)
        ]
    return ordered(expected)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_keeps_one_row_per_text_for_edge_cases(odd_docs, keep):
    assert bag(
        find_exact_duplicate_groups(odd_docs, keep), *COLUMNS
    ) == brute_force_dedup(EDGE_CASE_ROWS, keep)


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (3, 3), (16, 1)])
def test_groups_are_independent_of_merge_tree_depth(spark, fan_in, rounds):
    docs_df = spark.range(0, 500, 1, 11).selectExpr(
        "id AS doc_id", "string(id * id % 301) AS text"
    )
    groups_df = find_exact_duplicate_groups(docs_df, fan_in=fan_in)
    plan = groups_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortAggregate.*partial_min", plan)) == rounds
    assert not re.search("Python|Pandas|Arrow", plan)
    assert bag(groups_df, *COLUMNS) == brute_force_dedup(bag(docs_df), "smallest")


def test_heavily_duplicated_text_does_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    groups_df = find_exact_duplicate_groups(
        spark.range(0, 6400, 1, 32).selectExpr("id AS doc_id", "'same' AS text")
    )
    partition_counts = bag(
        groups_df.groupBy(spark_partition_id(), "group_size").count(),
        "group_size",
        "count",
    )
    assert {size for size, _ in partition_counts} == {6400} and max(
        count for _, count in partition_counts
    ) < 6400 / 3


def test_drop_exact_duplicates_returns_kept_rows_and_preserves_schema(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, "largest")
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert bag(deduplicated_df, "doc_id") == [
        row[:1] for row in brute_force_dedup(EDGE_CASE_ROWS, "largest") if row[3]
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert bag(find_exact_duplicate_groups(no_docs)) == []


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_duplicates(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(definitions.EXACT_DUPLICATES_SQL, sample_dir))
