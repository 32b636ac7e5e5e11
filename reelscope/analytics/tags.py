"""Tag performance and co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    zeroifnull,
)

from reelscope.analytics.channels import comments_per_video
from reelscope.analytics.reports import mean_aggregates
from reelscope.functions.numeric import ratio_or_zero
from reelscope.operators.graph import connected_components, pagerank
from reelscope.operators.joins import join_summary
from reelscope.sources.scratch import materialize

# A video with more tags than this is oversized: its tags are hashed into blocks of roughly this size.
TAGS_PER_BLOCK = 128
# Two tags are strongly linked when their Jaccard similarity is at least 1 divided by this value.
STRONG_LINK_DENOMINATOR = 5


def compute_tag_performance(
    tags: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate views, engagement and comment sentiment over the videos with each tag."""
    videos_with_comment_counts = videos.join(
        comments_per_video(comments), "video_id", "left"
    )
    labelled_count = zeroifnull(F.sum("labelled_comments"))
    return (
        join_summary(tags, videos_with_comment_counts, "video_id")
        .groupBy("tag")
        .agg(
            count("*").alias("video_count"),
            count_distinct("channel_id").alias("channel_count"),
            F.sum("views").alias("total_views"),
            *mean_aggregates("avg_engagement_rate", "avg_vii"),
            labelled_count.alias("labelled_comments"),
            ratio_or_zero(F.sum("positive_comments"), labelled_count).alias(
                "sentiment_ratio"
            ),
        )
    )


def drop_empty_tags(tags: DataFrame) -> DataFrame:
    """Drop rows with an empty tag, which carries no information about a video's subject."""
    return tags.filter("tag != ''")


def _count_pairs(tags: DataFrame) -> DataFrame:
    """Count `shared_videos` per tag pair. The input's `block` is null unless the video is oversized."""
    blocks = tags.groupBy("video_id", "block").agg(collect_set("tag").alias("tags"))
    within_block_pairs = blocks.selectExpr(
        "posexplode(tags) AS (place, one)", "tags"
    ).selectExpr("one", "explode(slice(tags, 1, place)) AS other")
    oversized_blocks = blocks.filter("block IS NOT NULL")
    cross_block_pairs = (
        oversized_blocks.join(
            oversized_blocks.toDF("video_id", "other_block", "other_tags"), "video_id"
        )
        .filter("block < other_block")
        .repartition("video_id", "block", "other_block")
        .selectExpr("explode(tags) AS one", "other_tags")
        .selectExpr("one", "explode(other_tags) AS other")
    )
    pairs = within_block_pairs.unionByName(cross_block_pairs).selectExpr(
        "least(one, other) AS tag_a", "greatest(one, other) AS tag_b"
    )
    return pairs.groupBy("tag_a", "tag_b").agg(count("*").alias("shared_videos"))


def count_tag_cooccurrences(tags: DataFrame) -> DataFrame:
    """Count `shared_videos` for each pair `tag_a` < `tag_b` that co-occurs on at least two videos.

    Such a pair always occurs on some video other than its largest. Each tag is therefore excluded from pair
    generation on its largest oversized video (`home`), and those videos are counted afterwards by looking up
    the pairs found elsewhere. The counts are exact, and a single huge video generates no pairs at all.
    """
    tags = drop_empty_tags(tags)
    sizes = tags.groupBy("video_id").agg(count("*").alias("size"))
    oversized = materialize(sizes.filter(col("size") > TAGS_PER_BLOCK))
    if oversized.isEmpty():
        return _count_pairs(tags.withColumn("block", lit(None).cast("int"))).filter(
            "shared_videos >= 2"
        )

    oversized_video_tags = tags.join(oversized, "video_id").distinct()
    largest_videos = oversized_video_tags.groupBy("tag").agg(
        F.max(struct("size", "video_id")).alias("home")
    )
    remaining_tags = join_summary(oversized_video_tags, largest_videos, "tag").filter(
        "video_id != home.video_id"
    )
    remaining_tags = remaining_tags.selectExpr(
        "video_id", "tag", f"pmod(hash(tag), ceil(size / {TAGS_PER_BLOCK})) AS block"
    )
    pairs = _count_pairs(
        tags.join(oversized, "video_id", "left_anti").unionByName(
            remaining_tags, allowMissingColumns=True
        )
    )

    # A video with both tags is no larger than either tag's largest video, so only the smaller of those can have both.
    for side in ("a", "b"):
        pairs = join_summary(
            pairs,
            largest_videos.toDF(f"tag_{side}", f"home_{side}"),
            f"tag_{side}",
            "left",
        )
    pair_lookups = pairs.selectExpr(
        "*",
        "IF(home_a <= home_b, home_a.video_id, home_b.video_id) AS video_id",
        "IF(home_a <= home_b, tag_b, tag_a) AS tag",
    )
    return (
        pair_lookups.join(oversized_video_tags, ["video_id", "tag"], "left")
        .selectExpr(
            "tag_a", "tag_b", "shared_videos + int(size IS NOT NULL) AS shared_videos"
        )
        .filter("shared_videos >= 2")
    )


def _with_tag_counts(pairs: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the number of videos with each tag of a pair, and the number with either tag."""
    video_counts = drop_empty_tags(tags).groupBy("tag").agg(count_distinct("video_id"))
    for side in ("a", "b"):
        pairs = join_summary(
            pairs, video_counts.toDF(f"tag_{side}", f"videos_{side}"), f"tag_{side}"
        )
    return pairs.withColumn(
        "videos_either", expr("videos_a + videos_b - shared_videos")
    )


def tag_pairs(tags: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity and lift of co-occurring tag pairs."""
    tagged_video_count = drop_empty_tags(tags).agg(count_distinct("video_id")).scalar()
    shared_count = col("shared_videos").cast("double")
    return _with_tag_counts(count_tag_cooccurrences(tags), tags).select(
        "tag_a",
        "tag_b",
        "shared_videos",
        (shared_count / col("videos_either")).alias("jaccard"),
        (shared_count * tagged_video_count / expr("double(videos_a) * videos_b")).alias(
            "lift"
        ),
    )


def assign_tag_topics(tags: DataFrame) -> DataFrame:
    """Assign each tag a topic: its connected component over strong links, named after the smallest tag in it."""
    strong_links = _with_tag_counts(count_tag_cooccurrences(tags), tags).filter(
        f"shared_videos * {STRONG_LINK_DENOMINATOR} >= videos_either"
    )
    components = connected_components(
        strong_links.selectExpr("tag_a AS low", "tag_b AS high")
    ).toDF("tag", "root")
    tags_with_topic = (
        drop_empty_tags(tags)
        .join(components, "tag", "left")
        .withColumn("topic", coalesce("root", "tag"))
    )
    topics = tags_with_topic.groupBy("topic").agg(
        count_distinct("tag").alias("topic_tags"),
        count_distinct("video_id").alias("topic_videos"),
    )
    members = tags_with_topic.select("tag", "topic").distinct()
    return join_summary(members, topics, "topic").select(
        "tag", "topic", "topic_tags", "topic_videos"
    )


def compute_tag_pagerank(
    tags: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the tag co-occurrence graph, with edges weighted by shared video count."""
    ranked = pagerank(
        count_tag_cooccurrences(tags).toDF("low", "high", "weight"), iterations, damping
    )
    return ranked.toDF("tag", "neighbours", "centrality")
