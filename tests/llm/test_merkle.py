"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length, lit

from reelscope.llm import merkle
from tests.build import bag
from tests.llm import corpus, merkle_by_hand


def with_char_counts(docs):
    return docs.withColumn("n_chars", length("text"))


def collect_proofs(proofs) -> list[tuple]:
    rows = proofs.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    return corpus.ordered((*row[:4], list(map(tuple, row.proof))) for row in rows)


def expected_proofs(docs, arity: int = 2) -> list[tuple]:
    rows = merkle_by_hand.build_manifest(
        docs.select(*merkle_by_hand.FIELDS).toArrow().to_pylist(), arity
    )
    return corpus.ordered(
        tuple(row[name] for name in ("doc_id", "leaf", "subroot", "root", "proof"))
        for row in rows
    )


@pytest.mark.parametrize("arity", [2, 3])
def test_edge_case_proofs_match_reference_and_verify(spark, odd_docs, tmp_path, arity):
    docs = with_char_counts(odd_docs).withColumns(
        dict.fromkeys(("tree", "position", "leaf", "proof", "left"), lit(0.5))
    )
    manifest = merkle.write_manifest(docs, tmp_path, arity=arity)
    assert merkle.Manifest.open(spark, tmp_path) == manifest
    assert collect_proofs(manifest.verify(docs).filter("verified")) == expected_proofs(
        docs, arity
    )


def test_skewed_group_is_numbered_in_slices_and_groups_sort_in_byte_order(
    spark, tmp_path, monkeypatch, executed_plans
):
    monkeypatch.setattr("reelscope.operators.ordered.MIN_SLICE_ROWS", 16)
    # The last two values would sort in the opposite order in UTF-16.
    langs = [None, "", "=", "Z", "a", "～", "\U0001f600"]
    rows = [(7 * i % 101, "copy", "hot", "s") for i in range(100)] + [
        (5, "same", "hot", "s")
    ] * 60
    docs = with_char_counts(
        corpus.create_documents_df(
            spark, rows + [(1, "x", lang, None) for lang in langs]
        )
    )
    assert collect_proofs(
        merkle.write_manifest(docs, tmp_path, arity=4).proofs()
    ) == expected_proofs(docs, 4)
    assert not any(
        re.search("Python|Cartesian|NestedLoop", plan) for plan in executed_plans()
    )


def test_flags_only_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(i, f"text {i}", "en", "s") for i in range(5)] + [
        (None, "no id", "de", "s")
    ]
    manifest = merkle.write_manifest(
        with_char_counts(corpus.create_documents_df(spark, rows)), tmp_path
    )
    # Deliberately modify a text, a source (set to null), a language and the null-ID row. Row 3 is deleted.
    modified_rows = [
        (0, "text O", "en", "s"),
        (1, "text 1", "en", None),
        (2, "text 2", "de", "s"),
        (None, "no ID", "de", "s"),
    ]
    docs = with_char_counts(
        corpus.create_documents_df(
            spark,
            [
                *modified_rows,
                rows[4],
                rows[4],
                (4, "smuggled", "en", "s"),
                (9, "", "en"),
            ],
        )
    )
    results_by_id = {row.doc_id: row for row in manifest.verify(docs).collect()}
    assert {doc_id for doc_id, row in results_by_id.items() if row.verified} == {
        4
    } and len(results_by_id) == 6
    assert (results_by_id[3].folded_root, results_by_id[3].verified) == (None, False)
    modified_leaf = merkle_by_hand.hash_leaf(
        {"doc_id": 0, "source": "s", "lang": "en", "n_chars": 6, "text": "text O"}
    )
    assert (
        results_by_id[0].folded_root
        == merkle_by_hand.fold(modified_leaf, results_by_id[0].proof)
        != manifest.root
    )
    assert bag(manifest.unlisted(docs), "doc_id") == [
        (None,),
        (0,),
        (1,),
        (2,),
        (4,),
        (9,),
    ]


def test_leaf_digest_encodes_fields_unambiguously(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("-", None),
        (None, "-"),
        ("1:a", ""),
        ("a", "1:"),
        ("", ""),
        (None, None),
    ]
    docs = corpus.create_documents_df(
        spark, [(1, text, "en", source) for source, text in pairs]
    )
    assert docs.select(
        merkle.leaf_digest(["source", "text"])
    ).distinct().count() == len(pairs)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, no_docs, tmp_path):
    docs = with_char_counts(
        corpus.create_documents_df(spark, [(1, "alone", "en", "s")])
    )
    (row,) = (
        merkle.write_manifest(docs, tmp_path / "one")
        .verify(docs)
        .select("*", merkle.proof_digest())
        .collect()
    )
    assert (
        row.leaf == row.subroot == row.root
        and row.verified
        and row[-1] == merkle_by_hand.sha256_hex()
    )
    empty_manifest = merkle.write_manifest(with_char_counts(no_docs), tmp_path / "none")
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(docs).isEmpty()
        and empty_manifest.unlisted(docs).count() == 1
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        merkle.write_manifest(docs, tmp_path / "one")
