"""Find each video's most similar videos by exact Jaccard similarity of their tags, without a cross join.

Pairs that share a rare tag are compared directly, since each rare tag appears on only a few videos.

For pairs that share only common tags, videos with the same tag count and the same common tags are interchangeable,
as when a channel reuses one tag list for every upload. Within such a group (`family`), only the few smallest ids
can be recommended, and only the smallest, the group's representative, needs to be queried. The search proceeds
from high to low similarity. Each stage lowers the upper bound (`ceiling`) on the similarity of a video's unseen
candidates, and the video is resolved once the similarity of its k-th best match (`bar`) exceeds that bound.

1. Subset indexing: short tag lists are indexed by every subset large enough to produce a match. Ties go to the
   smallest ids, so each subset keeps only those, and this stage resolves all pairs of short lists in linear time.
2. Partition filtering: the tags are split into 1, 2, 3 or more parts. Lists that differ in fewer than twice as many
   tags as there are parts differ by at most one tag in some part (Deng et al., VLDB 2015), which rarely happens by
   chance. A video takes part in such a round only if its join cost is much lower than that of the final stage.
3. Prefix filtering: with tags ordered from rare to common, each remaining video is joined to the videos that share
   a tag early enough to reach its `bar` (Xiao et al., WWW 2008).

A 256-bit bitmap of each list prunes most pairs inside these joins; only the rest are shuffled and intersected.
Each round shuffles only the lists that its query videos can join to, and re-ranks only those videos' matches.
The constants below affect only which stage finds a match, never whether it is found.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelscope.analytics.tags import drop_empty_tags
from reelscope.operators.joins import join_summary, union_all
from reelscope.operators.keyset import KeySet
from reelscope.operators.ranking import top_n_per_group
from reelscope.sources.scratch import materialize

# A tag on at most this many videos is rare.
RARE_TAG_MAX_USES = 32
# A list of at most this many common tags is short.
SHORT_TAG_LIST_LENGTH = 7
# Partition filtering is tried for videos with more than this many prefix filtering candidates per tag.
HIGH_FANOUT_THRESHOLD = 16

_PAIR_COLUMNS = ("video_id", "size", "related_id", "related_size")
_RELATED_COLUMN_RENAMES = {"video_id": "related_id"} | {
    name: f"related_{name}" for name in "size tags length rest bitmap".split()
}
_BITMAP_WORDS = [f"word{index}" for index in range(4)]
_MIN_DIFFERENCE_SQL = "({})".format(
    " + ".join(
        f"bit_count(bitmap.{word} ^ related_bitmap.{word})" for word in _BITMAP_WORDS
    )
)
_MAX_OVERLAP_SQL = f"(length + related_length - {_MIN_DIFFERENCE_SQL}) div 2"


def _jaccard_similarity(
    shared: str, size: str = "size", other_size: str = "related_size"
) -> Column:
    """Return the Jaccard similarity. It is a ratio of integers, so equal similarities yield identical doubles."""
    return expr(f"{shared} / ({size} + {other_size} - {shared})")


def _build_tag_lists(tags: DataFrame) -> DataFrame:
    """Return each video's tag count (`size`), its `tags` also used by other videos, and how many are `common`.

    Tags are encoded as integer ids that increase from rare to common. Materializing the ids keeps them stable.
    """
    tags_by_frequency = (
        tags.groupBy("tag").count().filter("count > 1").orderBy("count", "tag")
    )
    tag_ids = materialize(
        tags_by_frequency.withColumn("number", monotonically_increasing_id())
    )
    return (
        tags.join(tag_ids, "tag", "left")
        .groupBy("video_id")
        .agg(
            F.count("*").alias("size"),
            sort_array(collect_list("number")).alias("tags"),
            count_if(col("count") > RARE_TAG_MAX_USES).cast("int").alias("common"),
        )
    )


def _with_bitmap(lists: DataFrame) -> DataFrame:
    """Add a `bitmap` in which each tag flips one bit, so Hamming distance is a lower bound on differing tags."""

    def build_word(index: int) -> Column:
        bit = f"IF((tag div 64) % {len(_BITMAP_WORDS)} = {index}, shiftleft(1L, int(tag % 64)), 0L)"
        return expr(f"aggregate(tags, 0L, (bits, tag) -> bits ^ {bit})").alias(
            _BITMAP_WORDS[index]
        )

    return lists.withColumn(
        "bitmap", struct(*map(build_word, range(len(_BITMAP_WORDS))))
    )


def _explode_prefixes(lists: DataFrame) -> DataFrame:
    """Return one row per prefix tag, where enough tags remain (`rest`) to reach the video's threshold (`bar`)."""
    prefixes = _with_bitmap(lists).selectExpr("*", "size(tags) AS length")
    prefixes = prefixes.selectExpr("*", "posexplode(tags) AS (place, tag)")
    return (
        prefixes.withColumn("rest", expr("length - place"))
        .filter("rest / size >= bar")
        .drop("tags")
    )


def _find_prefix_candidates(probe_rows: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Join prefix rows on `key`, keeping pairs whose positional and bitmap bounds reach the probe's threshold."""
    related = index_rows.select(
        "key", "video_id", "size", "length", "rest", "bitmap"
    ).withColumnsRenamed(_RELATED_COLUMN_RENAMES)
    max_overlap = f"least(rest, related_rest, {_MAX_OVERLAP_SQL})"
    return probe_rows.join(related, "key").filter(
        _jaccard_similarity(max_overlap) >= col("bar")
    )


def _build_part_keys(lists: DataFrame, parts: int) -> DataFrame:
    """Compute a `digest` for each part of a tag list, and for each variant with one tag removed (`shortened`)."""
    return (
        _with_bitmap(lists)
        .withColumn("length", F.size("tags"))
        .withColumn("part", explode(sequence(lit(0), lit(parts - 1))))
        .withColumn(
            "codes",
            expr(
                f"transform(filter(tags, tag -> tag % {parts} = part), tag -> xxhash64(tag))"
            ),
        )
        .withColumn(
            "whole", expr("aggregate(codes, xxhash64(part), (sum, code) -> sum ^ code)")
        )
        .selectExpr("*", "posexplode(array_prepend(codes, 0L)) AS (place, left_out)")
        .selectExpr(
            "video_id",
            "size",
            "length",
            "bar",
            "bitmap",
            "whole ^ left_out AS digest",
            "place > 0 shortened",
        )
    )


def _build_probe_keys(lists: DataFrame, parts: int) -> DataFrame:
    """Build probe-side join keys. Shortened parts may differ in two tags, so a flipped bit stops them joining each other."""
    return (
        _build_part_keys(lists, parts)
        .selectExpr("*", "digest ^ int(shortened) AS key")
        .drop("digest", "shortened")
    )


def _build_index_keys(lists: DataFrame, parts: int) -> DataFrame:
    keys = expr(
        "explode(IF(shortened, array(digest), array(digest, digest ^ 1))) AS key"
    )
    return (
        _build_part_keys(lists, parts)
        .select("video_id", "size", "length", "bitmap", keys)
        .withColumnsRenamed(_RELATED_COLUMN_RENAMES)
    )


def _compute_join_costs(
    probe_rows: DataFrame, index_rows: DataFrame, name: str
) -> DataFrame:
    """Count the rows that a join on `key` would produce for each video, without generating the pairs."""
    match_counts = join_summary(
        probe_rows, index_rows.groupBy("key").count(), "key", "left"
    )
    return match_counts.groupBy("video_id").agg(zeroifnull(F.sum("count")).alias(name))


def _verify(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute the exact `shared_tags` count for each distinct pair of `video_id` and `related_id`."""
    lists = lists.select("video_id", "size", "tags")
    pairs = (
        candidates.select("video_id", "related_id").distinct().join(lists, "video_id")
    )
    shared = (
        F.size(array_intersect("tags", "related_tags"))
        .cast("bigint")
        .alias("shared_tags")
    )
    return pairs.join(
        lists.withColumnsRenamed(_RELATED_COLUMN_RENAMES), "related_id"
    ).select(*_PAIR_COLUMNS, shared)


def _rank_matches(pairs: DataFrame, count: int, threshold: float) -> DataFrame:
    """Return each video's top matches. Pairs must be distinct, but a video may have any number of them."""
    matches = pairs.withColumn("similarity", _jaccard_similarity("shared_tags")).filter(
        col("similarity") >= threshold
    )
    return top_n_per_group(
        matches, ["video_id"], [desc("similarity"), "related_id"], count, "related_rank"
    )


def _deduplicate_and_rank_matches(
    pairs: DataFrame, count: int, threshold: float
) -> DataFrame:
    """Return each video's top matches. Duplicate pairs may undercount `shared_tags`, so the maximum is kept.

    All pairs of a video are shuffled to one partition, so their number must not grow with the number of videos.
    """
    matches = pairs.filter(_jaccard_similarity("shared_tags") >= threshold).repartition(
        "video_id"
    )
    return _rank_matches(
        matches.groupBy(*_PAIR_COLUMNS).agg(F.max("shared_tags").alias("shared_tags")),
        count,
        threshold,
    )


class _CommonTagSearch:
    """Finds each group representative's top `keep` matches in `candidate_lists`, using only common tags."""

    def __init__(self, candidate_lists: DataFrame, keep: int, threshold: float):
        self._keep, self._threshold = keep, threshold
        self._offered = candidate_lists.withColumn(
            "is_long", col("common") > SHORT_TAG_LIST_LENGTH
        )
        self._found = [
            materialize(
                _deduplicate_and_rank_matches(
                    self._among_short_lists(), keep, threshold
                )
            )
        ]
        long_list_bound = _jaccard_similarity(
            "common", "size", f"greatest(common, {SHORT_TAG_LIST_LENGTH + 1})"
        )
        self._searched = self._unsettled(
            self._offered.filter("seniority = 1").withColumn("ceiling", long_list_bound)
        )

    def matches(self) -> DataFrame:
        parts = 1
        while self._round_by_parts(parts):
            parts += max(parts // 2, 1)
        return self._with_verified(
            union_all(self._found),
            _find_prefix_candidates(*self._last_step_rows()),
            self._offered,
        )

    def _among_short_lists(self) -> DataFrame:
        subsets = (
            self._offered.filter("NOT is_long")
            .withColumn("mask", expr("explode(sequence(1, shiftleft(1, common) - 1))"))
            .withColumn("shared_tags", bit_count("mask").cast("bigint"))
            .filter("shared_tags / size >= bar")
            .withColumn(
                "subset", expr("filter(tags, (tag, place) -> bit_get(mask, place) = 1)")
            )
            .selectExpr(
                "*",
                "xxhash64(1, subset) AS digest_1",
                "xxhash64(2, subset) AS digest_2",
            )
        )
        digest_columns = ["digest_1", "digest_2"]
        subset_index = top_n_per_group(
            subsets, [*digest_columns, "size"], ["video_id"], self._keep, "place"
        )
        related = subset_index.select(
            *digest_columns, "video_id", "size"
        ).withColumnsRenamed(_RELATED_COLUMN_RENAMES)
        return subsets.filter("seniority = 1").join(related, digest_columns)

    def _unsettled(self, queries: DataFrame) -> DataFrame:
        """Raise each query's threshold to its k-th best similarity, keeping those whose upper bound still reaches it."""
        kth_matches = (
            self._found[-1]
            .filter(f"related_rank = {self._keep}")
            .select("video_id", "similarity")
        )
        updated_queries = queries.join(kth_matches, "video_id", "left").withColumn(
            "bar", coalesce("similarity", "bar")
        )
        return materialize(updated_queries.filter("bar <= ceiling").drop("similarity"))

    def _with_verified(
        self, existing_matches: DataFrame, candidates: DataFrame, lists: DataFrame
    ) -> DataFrame:
        verified = _rank_matches(
            _verify(candidates, lists), self._keep, self._threshold
        )
        return _deduplicate_and_rank_matches(
            verified.unionByName(existing_matches), self._keep, self._threshold
        )

    def _within_reach(self, queries: DataFrame) -> DataFrame | None:
        """Return the candidate lists long enough to reach some query's threshold, or None if there are no queries."""
        (min_overlap,) = queries.agg(F.min(floor(col("bar") * col("size")))).first()
        return (
            None
            if min_overlap is None
            else self._offered.filter(col("common") >= min_overlap)
        )

    def _last_step_rows(self) -> tuple[DataFrame, DataFrame]:
        """Return probe and index rows for prefix filtering, keyed to skip the already compared pairs of short lists."""
        probe_is_long = expr("explode(array_distinct(array(true, NOT is_long)))")
        index_lists = self._offered.withColumn("is_long", probe_is_long)
        key = xxhash64("tag", "is_long")
        return _explode_prefixes(self._searched).withColumn(
            "key", key
        ), _explode_prefixes(index_lists).withColumn("key", key)

    def _round_by_parts(self, parts: int) -> bool:
        """Run a partition filtering round for the queries that benefit from it, and return whether there were any."""
        costs = _compute_join_costs(*self._last_step_rows(), "last_cost")
        high_fanout = self._searched.join(costs, "video_id").filter(
            f"last_cost > {HIGH_FANOUT_THRESHOLD} * common AND common > {parts}"
        )
        if (
            lists := self._within_reach(high_fanout := materialize(high_fanout))
        ) is None:
            return False
        costs = _compute_join_costs(
            _build_probe_keys(high_fanout, parts),
            _build_index_keys(lists, parts),
            "cost",
        )
        eligible = materialize(
            costs.join(high_fanout, "video_id").filter("2 * cost < last_cost")
        )
        if (lists := self._within_reach(eligible)) is None:
            return False
        probe_rows = _build_probe_keys(eligible, parts)
        pairs = probe_rows.join(
            KeySet.of(probe_rows.select("key")).candidates(
                _build_index_keys(lists, parts)
            ),
            "key",
        )
        may_match = _jaccard_similarity(
            f"least(length, related_length, {_MAX_OVERLAP_SQL})"
        ) >= col("bar")
        candidates = pairs.filter(f"{_MIN_DIFFERENCE_SQL} < {2 * parts}").filter(
            may_match
        )
        existing_matches = KeySet.of(eligible.select("video_id")).matching(
            union_all(self._found)
        )
        self._found.append(
            materialize(self._with_verified(existing_matches, candidates, lists))
        )
        eligible = eligible.selectExpr(
            "video_id", f"common / (size + {2 * parts}) AS reached"
        )
        updated_queries = self._searched.join(eligible, "video_id", "left").withColumn(
            "ceiling", least("ceiling", "reached")
        )
        self._searched = self._unsettled(updated_queries.drop("reached"))
        return True


def find_related_videos(
    tags: DataFrame, limit: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return up to `limit` matches per video with a similarity of at least `threshold`, breaking ties by smaller id."""
    lists = _build_tag_lists(materialize(drop_empty_tags(tags).distinct())).withColumn(
        "bar", lit(float(threshold))
    )
    lists = materialize(lists.filter("size(tags) / size >= bar"))
    rare_prefixes = (
        _explode_prefixes(lists).filter("rest > common").withColumnRenamed("tag", "key")
    )
    rare_tag_pairs = _verify(
        _find_prefix_candidates(rare_prefixes, rare_prefixes).filter(
            "video_id != related_id"
        ),
        lists,
    )

    group_members = lists.filter("common / size >= bar").withColumn(
        "tags", expr("slice(tags, -common, common)")
    )
    group_members = group_members.withColumn(
        "family", expr("array(size, xxhash64(1, tags), xxhash64(2, tags))")
    )
    # Keep `limit + 1` rows, because a video may appear among its own group's matches.
    candidate_lists = materialize(
        top_n_per_group(group_members, ["family"], ["video_id"], limit + 1, "seniority")
    )
    representative_matches = _CommonTagSearch(
        candidate_lists, limit + 1, float(threshold)
    ).matches()
    group_matches = representative_matches.join(
        candidate_lists.select("video_id", "family"), "video_id"
    ).drop("video_id", "size")
    common_tag_pairs = (
        group_members.join(group_matches, "family")
        .filter("video_id != related_id")
        .select(*rare_tag_pairs.columns)
    )

    suggestions = _deduplicate_and_rank_matches(
        rare_tag_pairs.unionByName(common_tag_pairs), limit, float(threshold)
    )
    return suggestions.select(
        "video_id", "related_rank", "related_id", "shared_tags", "similarity"
    )
