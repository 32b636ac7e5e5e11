"""Streams that maintain comment sentiment scores and per-video means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery

from reelscope.operators import extraction, sentiment
from reelscope.operators.extraction import ARRIVAL
from reelscope.operators.ranking import get_latest_rows
from reelscope.operators.scoring import score_texts
from reelscope.schemas import COMMENT_PAGES, TableSpec
from reelscope.sources.scratch import materialize
from reelscope.sources.store import Store
from reelscope.streaming.lookups import LookupTable, SlotPartitioner
from reelscope.streaming.sinks import (
    QUARANTINED,
    Changes,
    KeyedTable,
    start_upsert_stream,
)

SCORED_COMMENTS = KeyedTable(
    TableSpec(
        "scored_comments",
        {
            "comment_id": "string",
            "video_id": "string",
            **extraction.ARRIVAL_COLUMNS,
            "sentiment_compound": "decimal(6,4)",
            "sentiment_label": "string",
        },
        key=("comment_id",),
    ),
    recency=ARRIVAL,
)
VIDEO_MEANS = KeyedTable(
    TableSpec(
        "video_means",
        {
            "video_id": "string",
            "scored_comments": "bigint",
            "avg_sentiment": "decimal(6,4)",
            "score_sum": "decimal(20,4)",
            "stored_mean": "decimal(6,4)",
        },
        key=("video_id",),
    ),
    slots=SlotPartitioner(("video_id",)),
)
_REVISED_SCORES = KeyedTable(
    TableSpec(
        "revised_scores",
        {"comment_id": "string", "score": "decimal(6,4)"},
        key=("comment_id",),
    ),
    slots=SlotPartitioner(("comment_id",)),
)


def start_comment_scoring(
    comment_pages: DataFrame,
    lexicon: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the score of each comment's latest text into `SCORED_COMMENTS`. Late pages never overwrite newer data."""

    def compute_changes(pages: DataFrame, _: Store) -> Changes:
        items = materialize(extraction.extract_comment_items(pages))
        latest = get_latest_rows(
            extraction.get_valid_rows(items), ["comment_id"], ARRIVAL
        )
        return {
            SCORED_COMMENTS: score_texts(
                latest.select("comment_id", "video_id", *ARRIVAL, "comment_text"),
                lexicon,
            ),
            QUARANTINED: extraction.get_quarantined_rows(items, COMMENT_PAGES),
        }

    return start_upsert_stream(comment_pages, compute_changes, output_dir, interval)


def _with_avg_sentiment(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_sentiment", coalesce(sentiment.mean_score(), "stored_mean")
    )


def start_video_sentiment(
    score_updates: DataFrame,
    comments: DataFrame,
    videos: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each video's mean score in `VIDEO_MEANS` as score updates arrive for the static `comments`.

    Each update adjusts the video's sum and count by its delta from the previous score, so a video's comments
    never need to be re-aggregated.
    """
    stored_means = videos.selectExpr("video_id", "avg_sentiment AS stored_mean")
    stored_totals = stored_means.join(
        sentiment.aggregate_scores_by_video(comments), "video_id", "left"
    )
    VIDEO_MEANS.start_from(
        _with_avg_sentiment(stored_totals.fillna(0, ["scored_comments", "score_sum"])),
        output_dir,
    )
    stored_scores = comments.selectExpr(
        "comment_id", "video_id", "sentiment_compound AS stored_score"
    )
    score_lookup = LookupTable("stored_scores", stored_scores, "comment_id", output_dir)

    def compute_changes(latest_scores: DataFrame, store: Store) -> Changes:
        scores = materialize(
            latest_scores.selectExpr("comment_id", "sentiment_compound AS score")
        )
        updates = materialize(
            score_lookup.matching(scores.select("comment_id")).join(
                scores, "comment_id"
            )
        )
        previous_updates = _REVISED_SCORES.read(
            store, only=updates.select("comment_id")
        )
        deltas = (
            updates.join(
                previous_updates.selectExpr("comment_id", "struct(score) AS earlier"),
                "comment_id",
                "left",
            )
            .withColumn(
                "replaced", expr("IF(earlier IS NULL, stored_score, earlier.score)")
            )
            .groupBy("video_id")
            .agg(
                expr("count(score) - count(replaced) AS count_change"),
                expr("sum(zeroifnull(score) - zeroifnull(replaced)) AS sum_change"),
            )
        )
        previous_totals = VIDEO_MEANS.read(
            store, only=updates.select("video_id").distinct()
        )
        updated_totals = previous_totals.join(deltas, "video_id").selectExpr(
            "video_id",
            "scored_comments + count_change AS scored_comments",
            "CAST(score_sum + sum_change AS decimal(20,4)) AS score_sum",
            "stored_mean",
        )
        return {
            VIDEO_MEANS: _with_avg_sentiment(updated_totals),
            _REVISED_SCORES: updates,
        }

    return start_upsert_stream(
        sentiment.get_latest_scores(score_updates),
        compute_changes,
        output_dir,
        interval,
    )
