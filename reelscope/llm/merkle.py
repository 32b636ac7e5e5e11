"""Merkle tree manifest with one root hash for a whole table and a short inclusion proof for each row.

    <folder>/rows/<level>      nodes of the per-group trees; each tree's root is the group's subroot
    <folder>/groups/<level>    nodes of the single tree built over the subroots
    <folder>/manifest.json     the root hash and settings, written last

Each level is self-joined on computed positions to match every node with its siblings. The first node in each set of
siblings then emits the parent. Proofs are propagated top-down from parents to children. Each join key has at most
`arity` rows, so large groups do not skew these joins. Digests are lowercase hex SHA-256, and parents hash the hex
strings of their children.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from reelscope.operators.joins import broadcast_if_small, join_summary, union_all
from reelscope.operators.ordered import OrderedGroups
from reelscope.sources.files import Location
from reelscope.sources.scratch import materialize, scratch_scope

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# `width` is the node count at this level of the tree. `left` and `right` are the concatenated sibling digests.
_NODE_SCHEMA = (
    "tree string, position long, width long, digest string, left string, right string"
)
# The column that identifies a leaf: a row's ID or the key of a group's tree.
_LEAF_LABEL_SCHEMAS = {"rows": "doc_id long", "groups": "member string"}


def _hash(*parts: Column | str) -> Column:
    return sha2(concat(*parts), 256)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding each as `<byte length>:<text>`, or as `-` if it is null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    return _hash(
        *(
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in string_cols
        )
    )


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root hash from a leaf and its inclusion proof, without reading the manifest."""
    return aggregate(
        proof, leaf, lambda acc, step: _hash(step["left"], acc, step["right"])
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _hash(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's `left` and `right` sibling digests, using one self-join per sibling."""
    position, joined = F.col("position"), nodes
    child_index = position % arity
    for shift in range(1, arity):
        sibling_position = (
            position.bitwiseXOR(1)
            if arity == 2
            else position - child_index + (child_index + shift) % arity
        )
        siblings = nodes.select(
            "tree", position.alias("wanted"), F.col("digest").alias(f"sibling{shift}")
        )
        joined = joined.withColumn("wanted", sibling_position).join(
            siblings, ["tree", "wanted"], "left"
        )

    def concat_siblings(wraps: bool) -> Column:
        digests = (
            when((child_index + shift >= arity) == wraps, F.col(f"sibling{shift}"))
            for shift in range(1, arity)
        )
        return concat_ws("", *digests)

    return joined.select(
        *nodes.columns,
        concat_siblings(wraps=True).alias("left"),
        concat_siblings(wraps=False).alias("right"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    return level.filter(f"position % {arity} = 0 AND width > 1").select(
        "tree",
        expr(f"position div {arity}").alias("position"),
        expr(f"(width - 1) div {arity} + 1").alias("width"),
        _hash("digest", "right").alias("digest"),
    )


def _read_level(spark: SparkSession, folder: str, kind: str, index: int) -> DataFrame:
    return spark.read.schema(
        _NODE_SCHEMA if index else f"{_NODE_SCHEMA}, {_LEAF_LABEL_SCHEMAS[kind]}"
    ).parquet(f"{folder}/{kind}/{index}")


def _write_trees(
    leaves: DataFrame, sort_key: Column, folder: str, kind: str, arity: int
) -> list[DataFrame]:
    """Rank each `tree`'s materialized leaves by `sort_key` and a unique `tiebreak`, then write all levels bottom-up."""
    ranked = OrderedGroups(leaves, ["tree"], sort_key, "tiebreak").with_standing(
        "standing"
    )
    position_cols = {
        "position": F.col("standing.position") - 1,
        "width": F.col("standing.size"),
    }
    nodes = materialize(ranked.withColumns(position_cols).drop("standing", "tiebreak"))
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    levels = []
    while True:
        _with_siblings(nodes, arity).write.parquet(f"{folder}/{kind}/{len(levels)}")
        levels.append(_read_level(leaves.sparkSession, folder, kind, len(levels)))
        if max_width <= 1:
            return levels
        nodes = _build_parent_level(levels[-1], arity)
        max_width = -(-max_width // arity)


def _with_paths(
    leaves: DataFrame, upper_levels: Sequence[DataFrame], arity: int
) -> DataFrame:
    """Add the sibling `path` from each leaf to its tree's root by joining the levels top-down."""
    current_step = F.filter(
        array(struct("left", "right")), lambda _: F.col("width") > 1
    )
    top_level, *lower_levels = reversed([leaves, *upper_levels])
    nodes = top_level.withColumn("path", current_step)
    for level in lower_levels:
        parents = nodes.selectExpr("tree", "position AS parent", "path AS onward")
        children = level.withColumn("parent", expr(f"position div {arity}")).join(
            parents, ["tree", "parent"], "left"
        )
        nodes = children.select(
            *level.columns,
            concat(current_step, coalesce("onward", array())).alias("path"),
        )
    return nodes


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. `root` is None for an empty table; `heights` holds the level count per tree kind."""

    spark: SparkSession
    folder: str
    root: str | None
    fields: list[str]
    arity: int
    heights: dict[str, int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        folder = str(Location(spark, str(folder)))
        return cls(
            spark,
            folder,
            **json.loads(Location(spark, f"{folder}/manifest.json").read_text()),
        )

    def proofs(self) -> DataFrame:
        """Return each manifest row's `doc_id`, `leaf`, `subroot`, `root` and `proof` (see `root_from_proof`).

        A proof has one step of `left` and `right` sibling digests per level. Both are empty for a node with no siblings.
        """
        return self._with_proofs(self._level("rows", 0))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return `proofs` with the root recomputed from each row of `docs` (`folded_root`) and a `verified` flag.

        A manifest row is unchanged if it appears in `docs` at least once. Otherwise it is treated as modified and
        matched to the unlisted row with the same ID, choosing the smallest leaf digest if there are several. With no
        match, the row is missing: `folded_root` is null and `verified` is false. ID comparison is null-safe. Use
        `unlisted` to find added rows.
        """
        expected = self._level("rows", 0)
        actual = materialize(self._leaves_of(docs))
        join_key = struct("doc_id").alias("identity")
        modified = (
            actual.join(expected, "digest", "left_anti")
            .groupBy(join_key)
            .agg(F.min("digest").alias("altered"))
        )
        joined = expected.join(
            actual.selectExpr("digest", "digest AS intact"), "digest", "left"
        ).select("*", join_key)
        rows = join_summary(joined, modified, "identity", "left")
        rows = rows.select(
            *expected.columns, coalesce("intact", "altered").alias("offered")
        )
        recomputed = (
            self._with_proofs(rows, "offered")
            .withColumn("folded_root", root_from_proof("offered"))
            .drop("offered")
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of each distinct row of `docs` that is not in the manifest."""
        unmatched = self._leaves_of(docs).join(
            self._level("rows", 0), "digest", "left_anti"
        )
        return unmatched.selectExpr("doc_id", "digest AS leaf")

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("digest")
        ).distinct()

    def _level(self, kind: str, index: int) -> DataFrame:
        return _read_level(self.spark, self.folder, kind, index)

    def _climb(self, kind: str, leaves: DataFrame) -> DataFrame:
        return _with_paths(
            leaves,
            [self._level(kind, index) for index in range(1, self.heights[kind])],
            self.arity,
        )

    def _with_proofs(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        groups = self._climb("groups", self._level("groups", 0))
        groups = materialize(
            groups.selectExpr(
                "member AS tree", "digest AS subroot", "path AS group_path"
            )
        )
        rows = self._climb("rows", leaves).join(broadcast_if_small(groups), "tree")
        root = lit(self.root).cast("string").alias("root")
        proof = concat("path", "group_path").alias("proof")
        return rows.select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", root, proof, *extra_cols
        )


@scratch_scope()
def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    arity: int = 2,
) -> Manifest:
    """Hash the full values of `fields` in every row and write the resulting Merkle trees to a new `folder`.

    Within each `group`, leaves are sorted by `doc_id` (ascending, nulls first) and then by digest. Duplicate rows
    each get a leaf. Until one node remains, each chunk of `arity` nodes is hashed into a parent, including a final
    partial chunk, even of one node. A group's only leaf is its own subroot. The subroots are sorted bytewise by
    group (nulls first) and combined into the root in the same way. Other columns are ignored. An empty table has no
    leaves and no root.
    """
    if arity < 2:
        raise ValueError("A run needs room for at least two nodes")
    spark = docs.sparkSession
    folder = str(Location(spark, str(folder)))
    # Build a non-null key for each group that preserves the groups' sort order.
    tree_key = coalesce(concat(lit("="), F.col(group).cast("string")), lit("")).alias(
        "tree"
    )
    leaves = docs.select(
        tree_key, F.col("doc_id").cast("long"), leaf_digest(fields).alias("digest")
    )
    leaves = materialize(leaves.withColumn("tiebreak", monotonically_increasing_id()))
    leaves = leaves.withColumn("tiebreak", concat("digest", "tiebreak"))
    row_levels = _write_trees(leaves, F.col("doc_id"), folder, "rows", arity)

    subroots_by_level = (
        level.filter("width = 1").selectExpr("'' AS tree", "tree AS member", "digest")
        for level in row_levels
    )
    subroots = materialize(union_all(subroots_by_level)).withColumn(
        "tiebreak", F.col("member")
    )
    group_levels = _write_trees(subroots, lit(0), folder, "groups", arity)

    root = group_levels[-1].agg(F.max("digest")).first()[0]
    heights = {"rows": len(row_levels), "groups": len(group_levels)}
    metadata = {
        "root": root,
        "fields": list(fields),
        "arity": arity,
        "heights": heights,
    }
    Location(spark, f"{folder}/manifest.json").create_text(
        json.dumps(metadata, indent=2)
    )
    return Manifest(spark, folder, **metadata)
