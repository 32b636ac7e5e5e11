"""Exact Jaccard self-join on word shingles, and near-duplicate grouping by connected components.

Distinct sets are bucketed into cells by prefix key (see `build_shingle_sets`) and size band. Bands are wide enough
that similar sets fall in the same or adjacent bands. Cells are salted into strips, and each pair of strips forms a
tile of bounded size. Within a tile, the popcount of the XOR of two hashed bitmaps gives an upper bound on their
overlap (Sandes et al., "Bitmap Filter", 2020). Only pairs that pass this filter have their sorted arrays intersected.

Comparing all members of a cell would be quadratic for a large near-duplicate cluster, so the join runs in two passes.
The first compares one anchor per cell with the members. The second compares members still outside their key's
largest component with all members of other components. Any pair skipped by both passes is already connected, so the
components match those of the full join. `find_near_duplicate_links` does not skip these pairs, for callers that
need the links themselves. When many dissimilar sets share the same keys, `crowds` first splits those hot keys into
finer-grained ones.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from reelscope.llm.crowds import split_crowds
from reelscope.llm.documents import keep_rows
from reelscope.llm.shingle_sets import (
    SIGNATURE_WORDS,
    build_shingle_sets,
    unpack_uint64,
)
from reelscope.operators.graph import connected_components
from reelscope.operators.joins import broadcast_if_small, join_summary
from reelscope.operators.keyset import KeySet
from reelscope.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TILE_SIZE = 512

_PROFILE_COLUMNS = ("set_id", "root", "size", "shared", "reach", "signature")


class Links(NamedTuple):
    members: DataFrame
    pairs: DataFrame


class _Cells(NamedTuple):
    summaries: DataFrame
    members: DataFrame


def _compute_intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    def count_overlap(first: np.ndarray, second: np.ndarray) -> int:
        return np.count_nonzero(
            first.take(np.searchsorted(first, second), mode="clip") == second
        )

    pairs = zip(left, right, strict=True)
    return pa.array(
        [
            count_overlap(unpack_uint64(a.as_py()), unpack_uint64(b.as_py()))
            for a, b in pairs
        ],
        pa.int64(),
    )


def _with_roots(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.drop("root").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return joined.withColumn("root", coalesce("root", "set_id"))


def _deduplicate_strips_by_key(
    rows: DataFrame, key: list[str], strip_col: str
) -> DataFrame:
    """Return the distinct strips per key, partitioned by the key alone so that joining on it avoids another shuffle."""
    return rows.groupBy(*key).agg(explode(collect_set(strip_col)).alias(strip_col))


def _unsettled(members: DataFrame) -> DataFrame:
    """Return members of keys with multiple roots, flagging those outside the key's largest component as `probes`."""
    root_counts = members.groupBy("key", "root").count().groupBy("key")
    key_stats = root_counts.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count("*").alias("roots"),
    )
    unresolved = join_summary(members, key_stats.filter("roots > 1"), "key")
    return materialize(
        unresolved.select(
            *members.columns, (col("root") != col("largest")).alias("probes")
        )
    )


class _TileJoin:
    """Finds similar pairs or connected components among the `build_shingle_sets` rows that have shared shingles."""

    def __init__(self, sets: DataFrame, threshold: Fraction, tile_side: int):
        self._threshold = threshold
        self._tile_side = tile_side
        self._shingles = sets.select("set_id", "size", "shingles").dropDuplicates(
            ["set_id"]
        )
        # Bands are slightly wider than the threshold requires, so rounding cannot put similar sizes two bands apart.
        band = floor(log("size") / math.log(1.001 / threshold))
        distinct_sets = sets.select(
            "set_id", "size", "shared", "signature", "prefix"
        ).dropDuplicates(["set_id"])
        members = distinct_sets.select(
            "*", band.alias("band"), col("set_id").alias("root"), inline("prefix")
        )
        self._cells = self._place(members.drop("prefix"))

    def _place(self, members: DataFrame) -> _Cells:
        """Aggregate per-cell statistics and add the `strip` (salt) and `is_anchor` columns to each member."""
        summaries = materialize(
            members.groupBy("key", "band").agg(
                ceil(count("*") / self._tile_side).alias("strips"),
                F.min("size").alias("least_size"),
                F.max("reach").alias("most_reach"),
                F.max(struct(col("reach") / col("size"), "set_id"))["set_id"].alias(
                    "anchor"
                ),
            )
        )
        strip = pmod(xxhash64("set_id"), "strips").alias("strip")
        is_anchor = (col("set_id") == col("anchor")).alias("is_anchor")
        joined = members.join(summaries, ["key", "band"])
        return _Cells(
            summaries, materialize(joined.select(*members.columns, strip, is_anchor))
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check in integer arithmetic whether two sets with this overlap and combined size meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _within_bounds(self, pairs: DataFrame) -> DataFrame:
        """Return the ids, roots and `strip` of (`probe`, `member`) pairs with different roots that pass all bounds."""
        probe, member = col("probe"), col("member")
        xor_words = (
            probe["signature"][i].bitwiseXOR(member["signature"][i])
            for i in range(SIGNATURE_WORDS)
        )
        bitmap_bound = shiftright(
            probe["shared"] + member["shared"] - sum(map(bit_count, xor_words)), 1
        )
        max_overlap = least(probe["reach"], member["reach"], bitmap_bound)
        is_candidate = (probe["root"] != member["root"]) & self._suffices(
            max_overlap, probe["size"] + member["size"]
        )
        roots = (
            "least(probe.root, member.root) AS low",
            "greatest(probe.root, member.root) AS high",
        )
        return pairs.filter(is_candidate).selectExpr(
            "probe.set_id AS probe_id", "member.set_id", *roots, "strip"
        )

    def _candidates(self, cells: _Cells) -> DataFrame:
        """Pair each member flagged `probes` with members of other components, pruning by the overlap bounds.

        A tile joins one strip of a cell's members with one strip of probes from a size-compatible cell.
        """
        members = cells.members
        profile = struct(*_PROFILE_COLUMNS, "probes")
        cell_key = ["key", "band"]
        bands = explode(sequence(col("band") - 1, col("band") + 1)).alias("band")
        probes = (
            members.filter("probes")
            .select(
                "key", bands, col("strip").alias("probe_strip"), profile.alias("probe")
            )
            .join(cells.summaries, cell_key)
            .filter(
                self._suffices(
                    least("probe.reach", "most_reach"),
                    col("probe.size") + col("least_size"),
                )
            )
            .select(
                *cell_key,
                explode(sequence(lit(0), col("strips") - 1)).alias("strip"),
                "probe_strip",
                "probe",
            )
        )
        tiles = _deduplicate_strips_by_key(probes, [*cell_key, "strip"], "probe_strip")
        tiled_members = members.select(
            *cell_key, "strip", profile.alias("member")
        ).join(tiles, [*cell_key, "strip"])
        pairs = probes.join(tiled_members, tiles.columns)
        return self._within_bounds(
            pairs.filter("NOT member.probes OR probe.set_id < member.set_id")
        )

    def _small_candidates(self, members: DataFrame) -> DataFrame:
        """Generate candidate pairs in a single shuffle for keys with at most `tile_side` members."""
        profiles = members.select("key", struct(*_PROFILE_COLUMNS))
        pairs = (
            profiles.toDF("key", "probe")
            .hint("merge")
            .join(profiles.toDF("key", "member"), "key")
        )
        return self._within_bounds(
            pairs.filter("probe.set_id < member.set_id").selectExpr("*", "0L AS strip")
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates by exact similarity and return edges (`low`, `high`) between the roots of the matches.

        A probe's shingles are replicated once per strip, to avoid skew from probes with many candidates.
        """
        pairs = materialize(
            candidates.groupBy("probe_id", "set_id", "low", "high").agg(
                F.min("strip").alias("strip")
            )
        )
        candidate_ids = broadcast_if_small(
            pairs.selectExpr("stack(2, probe_id, set_id) AS set_id")
        )
        shingles = self._shingles.join(candidate_ids, "set_id", "left_semi")
        probe_shingles = shingles.toDF("probe_id", "probe_size", "probe_shingles")
        replicated_probes = _deduplicate_strips_by_key(
            pairs, ["probe_id"], "strip"
        ).join(probe_shingles, "probe_id")
        joined = pairs.join(shingles, "set_id").join(
            replicated_probes, ["probe_id", "strip"]
        )
        overlap = arrow_udf(_compute_intersection_sizes, "long")(
            "probe_shingles", "shingles"
        )
        return joined.filter(
            self._suffices(overlap, col("probe_size") + col("size"))
        ).select("low", "high")

    def _links_between_roots(self, members: DataFrame) -> DataFrame:
        """Return an edge for every pair of similar sets with different roots."""
        unresolved = _unsettled(members)
        rekeyed = split_crowds(
            unresolved, self._shingles, self._threshold, self._tile_side
        )
        if rekeyed is None:
            return self._links(
                self._candidates(self._cells._replace(members=unresolved))
            )
        key_counts = rekeyed.groupBy("key").count()
        hot_keys = KeySet.of(
            materialize(key_counts.filter(col("count") > self._tile_side).select("key"))
        )
        candidates = self._small_candidates(hot_keys.others(rekeyed))
        if not hot_keys.rows.isEmpty():
            candidates = candidates.union(
                self._candidates(self._place(_unsettled(hot_keys.matching(rekeyed))))
            )
        return self._links(candidates)

    def all_links(self) -> DataFrame:
        """Return each pair of distinct, similar sets once, as set ids `low` and `high`."""
        return self._links_between_roots(self._cells.members)

    def components(self) -> DataFrame:
        """Map each non-root `node` to its `root`, the smallest set id in its component."""
        summaries, members = self._cells
        anchor_candidates = self._candidates(
            _Cells(summaries, members.withColumnRenamed("is_anchor", "probes"))
        )
        anchor_components = connected_components(self._links(anchor_candidates))
        remaining_edges = self._links_between_roots(
            materialize(_with_roots(members, anchor_components))
        )
        merged_roots = connected_components(remaining_edges.distinct())
        remapped = anchor_components.join(
            merged_roots.toDF("root", "merged_root"), "root", "left"
        )
        return remapped.select(
            "node", coalesce("merged_root", "root").alias("root")
        ).union(merged_roots)


def _prepare_similarity_join(
    docs: DataFrame, words: int, threshold: float, tile_side: int
) -> tuple[DataFrame, DataFrame, _TileJoin]:
    """Return the linkable rows, the singleton rows, and the similarity join over the linkable rows.

    Each row has its set's `size` and an identity struct, `own`, which sorts first for the row to keep.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets = materialize(
        build_shingle_sets(docs, words, ratio).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sets = sets.withColumn(
        "own",
        struct(
            col("doc_id").isNull().alias("unnamed"), "doc_id", "content_hash", "row"
        ),
    )
    linkable = sets.filter("set_id IS NOT NULL")
    singletons = sets.filter("set_id IS NULL")
    return linkable, singletons, _TileJoin(linkable, ratio, tile_side)


def _assign_component_roots(
    docs: DataFrame, words: int, threshold: float, tile_side: int
) -> tuple[DataFrame, DataFrame]:
    """Return the linkable rows with their component's `root`, and the singleton rows."""
    linkable, singletons, tile_join = _prepare_similarity_join(
        docs, words, threshold, tile_side
    )
    return _with_roots(linkable, tile_join.components()), singletons


def _aggregate_components(rows: DataFrame) -> DataFrame:
    return rows.groupBy("root").agg(
        F.min("own").alias("first"), count("*").alias("members")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `content_hash` for each input row.

    Each full text is split on ASCII whitespace, with A-Z lowercased, and turned into a set of shingles of `words`
    words; a shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least `threshold`,
    and `component_id` is the smallest id in the connected component. Shingles are compared by 52-bit hashes.

    A text that is null or has no words has no links. Repeated rows are treated as ordinary duplicates. Exactly one
    row per component is marked `kept`: the one with the smallest id, with nulls ordered last. Other columns are
    ignored, and empty input gives an empty result.
    """
    rows, singletons = _assign_component_roots(docs, words, threshold, tile_side)
    grouped = join_summary(rows, _aggregate_components(rows), "root").select(
        "own", "size", "first", "members"
    )
    return grouped.union(singletons.select("own", "size", "own", lit(1))).select(
        "own.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("members").alias("component_size"),
        (col("own.row") == col("first.row")).alias("kept"),
        "own.content_hash",
    )


def find_near_duplicate_links(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    tile_side: int = TILE_SIZE,
) -> Links:
    """Return all links as defined by `find_near_duplicate_groups`. Rows with identical sets share one `set_id`.

    `pairs` has the ids `low` and `high` of every pair of distinct, similar sets. `members` has one row per input
    row: `doc_id`, `content_hash`, `set_id` and `n_links`, the number of other rows it is linked to.
    Two rows are linked if they share a `set_id` or their sets form a pair. A row with a null `set_id` has no links,
    and set ids are not stable across calls. A cluster of n distinct near duplicates has up to n(n - 1)/2 pairs.
    """
    linkable, singletons, tile_join = _prepare_similarity_join(
        docs, words, threshold, tile_side
    )
    pairs = materialize(tile_join.all_links())
    row_counts = linkable.groupBy("set_id").agg(count("*").alias("copies"))
    edges = pairs.selectExpr("stack(2, low, high, high, low) AS (set_id, partner)")
    neighbour_counts = join_summary(
        edges, row_counts.toDF("partner", "copies"), "partner"
    ).select("set_id", "copies")
    link_counts = neighbour_counts.union(row_counts.select("set_id", col("copies") - 1))
    members = join_summary(
        linkable,
        link_counts.groupBy("set_id").agg(F.sum("copies").alias("n_links")),
        "set_id",
    )
    id_cols = ("doc_id", "content_hash", "set_id")
    return Links(
        members.select(*id_cols, "n_links").union(singletons.select(*id_cols, lit(0))),
        pairs,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns, deduplicated by id and text."""
    rows, singletons = _assign_component_roots(docs, words, threshold, TILE_SIZE)
    return keep_rows(
        docs,
        _aggregate_components(rows).select("first.*").union(singletons.select("own.*")),
    )
