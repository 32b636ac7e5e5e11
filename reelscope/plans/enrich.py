"""Jobs that update comment scores and per-video average sentiment, rewriting only the files with changed rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    size,
    split,
    when,
    xxhash64,
)

from reelscope.analytics import audience
from reelscope.operators import sentiment
from reelscope.operators.joins import union_all
from reelscope.operators.keyset import KeySet
from reelscope.operators.rewrite import Patch, TableFiles, is_settled, publish_patches
from reelscope.operators.scoring import with_scores
from reelscope.plans.result import JobResult, collect_reports
from reelscope.schemas import COMMENTS, LEXICON, SCORE_UPDATES, VIDEOS, TableSpec
from reelscope.sources.scratch import materialize, run_concurrently, write_dense
from reelscope.sources.store import Store
from reelscope.sources.tables import FILE, FILE_ID, files_of, list_files, read_table

# Checkpointed scores not yet written to the comments table. The digest detects text that changed after scoring.
SAVED_SCORES = TableSpec(
    "saved_scores",
    {
        "comment_id": "string",
        "text_digest": "bigint",
        "sentiment_compound": "decimal(6,4)",
        "sentiment_label": "string",
    },
    key=("comment_id", "text_digest"),
)

# Comment files outside the pending and settled partitions (e.g. adopted files) known to have no pending comments.
SETTLED_FILES = TableSpec("settled_files", {FILE_ID: "bigint"})

# Only three labels are valid, but Parquet does not enforce that and reports are collected to the driver.
MAX_REPORTED_LABELS = 1000


def _find_backlog(store: Store) -> tuple[list[str], DataFrame]:
    """Return the paths that may contain pending comments: the pending partition and files not yet scanned.

    Also returns a listing of all files outside the settled partition, taken before any of them is scanned.
    """
    candidate_paths = [
        path for path in store.locations(COMMENTS.name) if not is_settled(path)
    ]
    listing = list_files(store.spark, COMMENTS, *candidate_paths)
    if candidate_paths and SETTLED_FILES.name in store:
        candidate_paths = files_of(
            listing.join(store.table(SETTLED_FILES), FILE_ID, "left_anti")
        )
    return candidate_paths, listing


def _with_text_digest(comments: DataFrame) -> DataFrame:
    return comments.withColumn("text_digest", xxhash64("comment_text"))


def _read_pending_comments(store: Store, backlog: list[str]) -> DataFrame:
    pending = sentiment.get_pending_comments(
        TableFiles(store, COMMENTS).read(backlog)
    ).drop(*sentiment.SCORE_COLUMNS)
    return _with_text_digest(pending)


def _score_backlog(
    store: Store, lexicon: DataFrame, backlog: list[str]
) -> tuple[Store, DataFrame]:
    """Score the pending comments, checkpoint the scores, and return the updated store and the full scored rows.

    Comments with the same video and source file are co-located, so writing them back needs no further shuffle.
    """
    pending = _read_pending_comments(store, backlog)
    key = list(SAVED_SCORES.key)
    partition_cols = ["video_id", FILE_ID]
    if SAVED_SCORES.name in store:
        saved_scores = store.table(SAVED_SCORES).dropDuplicates(key)
        newly_scored = with_scores(
            pending.join(saved_scores, key, "left_anti"), lexicon, partition_cols
        )
        scored = newly_scored.unionByName(
            TableFiles(store, COMMENTS).by_parent(pending.join(saved_scores, key))
        )
    else:
        scored = with_scores(pending, lexicon, partition_cols)
    scored = materialize(scored.drop("text_digest"), dense=True)
    scores = _with_text_digest(scored).select(*SAVED_SCORES.columns)
    return store.publish({SAVED_SCORES.name: scores}, write=write_dense), scored


def save_scores(
    store: Store, lexicon: DataFrame, backlog: list[str] | None = None
) -> Store:
    """Score the pending comments that have no saved score yet, and publish only the scores."""
    return _score_backlog(store, lexicon, backlog or _find_backlog(store)[0])[0]


def _aggregate_by_label(comments: DataFrame) -> DataFrame:
    """Aggregate comments by video and label into the totals needed for the averages, reports and job detail."""
    counts = (count("*").alias("comments"), count_if("is_new").alias("newly_scored"))
    return comments.groupBy("video_id", "sentiment_label").agg(
        *counts, *sentiment.score_aggregates()
    )


def _build_rollup_patch(store: Store, totals: DataFrame) -> tuple[Patch, DataFrame]:
    """Return a patch updating `avg_sentiment` from `score_aggregates`, and each video's id, average and counts."""
    videos = TableFiles(store, VIDEOS)
    stored = videos.read().selectExpr(
        "video_id", "avg_sentiment", "avg_sentiment AS stored_mean", FILE
    )
    means = sentiment.with_avg_sentiment(stored, totals)
    is_stale = ~col("avg_sentiment").eqNullSafe(col("stored_mean"))
    means = materialize(
        means.withColumn(FILE, when(is_stale, col(FILE))).drop("stored_mean"),
        dense=True,
    )
    changed = means.filter(isnotnull(FILE))
    tasks = [
        partial(KeySet.of, changed.select("video_id", "avg_sentiment"), VIDEOS.key),
        partial(files_of, changed),
    ]
    return videos.update(*run_concurrently(store.spark, tasks)), means.drop(FILE)


def enrich(spark: SparkSession, tables_dir: str, lexicon_path: str) -> JobResult:
    """Score pending comments, write the scores back, refresh each video's average sentiment and build reports.

    Jobs write pending comments to separate files, so no other comment text is read or written. For the remaining
    comments, the averages and reports read only the video id, score and label. An externally written file is
    scanned once, and rewritten if it contains a pending comment.

    Scores are checkpointed first, so a failure during the write-back loses no scoring work.
    `detail` contains each video's new average with its `scored_comments` and `newly_scored` counts.
    """
    store = Store.open(spark, tables_dir)
    comments, channels, (backlog, listing) = (
        TableFiles(store, COMMENTS),
        store.tables().channels,
        _find_backlog(store),
    )
    scored = comments.read([])
    if backlog:
        store, scored = _score_backlog(
            store, read_table(spark, LEXICON, lexicon_path), backlog
        )

    def build_comments_patch() -> Patch:
        files = files_of(scored)
        unchanged = comments.read(files).filter(~sentiment.is_pending())
        return comments.replace(files, unchanged.unionByName(scored))

    def build_rollup() -> tuple[DataFrame, Patch, DataFrame]:
        existing = [
            comments.read(comments.without(backlog)),
            comments.read(backlog).filter(~sentiment.is_pending()),
        ]
        flagged = [
            union_all(existing).withColumn("is_new", lit(False)),
            scored.withColumn("is_new", lit(True)),
        ]
        totals = materialize(_aggregate_by_label(union_all(flagged)), dense=True)
        sums = (
            F.sum(name).alias(name)
            for name in ("scored_comments", "score_sum", "newly_scored")
        )
        return totals, *_build_rollup_patch(
            store, totals.groupBy("video_id").agg(*sums)
        )

    comments_patch, (by_label, videos_patch, by_video) = run_concurrently(
        spark, [build_comments_patch, build_rollup]
    )
    has_retained_files = backlog and not all(map(is_settled, comments_patch.kept))
    settled_files = (
        {SETTLED_FILES.name: listing.select(FILE_ID)} if has_retained_files else {}
    )
    store = publish_patches(
        store, [comments_patch, videos_patch], settled_files, drop=[SAVED_SCORES.name]
    )

    reports = collect_reports(
        scoring_summary=audience.summarize_scoring_run(scored),
        sentiment_coverage=audience.sentiment_coverage(by_video),
        sentiment_distribution=audience.sentiment_distribution(
            by_label, "comments", MAX_REPORTED_LABELS
        ),
        most_positive_videos=audience.most_positive_videos(
            store.table(VIDEOS), channels
        ),
    )
    return JobResult(store, reports, by_video.fillna(0, ["newly_scored"]))


def import_word_list(
    spark: SparkSession, words_path: str, tables_dir: str
) -> JobResult:
    """Add a published word list to the store's lexicon, preserving existing entries such as negators.

    Each line contains a word and its valence, separated by a tab. Additional fields are ignored.
    """
    fields = split("value", "\t")
    lines = spark.read.text(words_path).filter(size(fields) > 1)
    valence = avg(fields[1].cast("double")).alias("valence")
    words = lines.groupBy(lower(fields[0]).alias("token")).agg(
        valence, lit("word").alias("kind")
    )
    store = Store.open(spark, tables_dir)
    existing_entries = store.table_or_empty(LEXICON)
    new_entries = words.join(existing_entries, "token", "left_anti").selectExpr(
        *LEXICON.casts
    )
    return JobResult(
        store.publish({LEXICON.name: existing_entries.unionByName(new_entries)})
    )


def apply_score_updates(
    spark: SparkSession, tables_dir: str, updates_path: str
) -> JobResult:
    """Apply externally computed scores to the stored comments. `detail` is the updated table with `was_updated`."""
    store = Store.open(spark, tables_dir)
    latest = materialize(
        sentiment.get_latest_scores(read_table(spark, SCORE_UPDATES, updates_path))
    )
    scores = KeySet.of(latest, COMMENTS.key)
    store = publish_patches(store, [TableFiles(store, COMMENTS).update(scores)])
    flagged = scores.narrowed(
        latest.selectExpr("comment_id", "true AS was_updated")
    ).with_values(store.table(COMMENTS))
    return JobResult(store, detail=flagged.fillna({"was_updated": False}))


def refresh_video_means(spark: SparkSession, tables_dir: str) -> JobResult:
    """Recompute `avg_sentiment` from the stored scores. `detail` has each video's average and `scored_comments`."""
    store = Store.open(spark, tables_dir)
    patch, means = _build_rollup_patch(
        store, sentiment.aggregate_scores_by_video(store.table(COMMENTS))
    )
    return JobResult(publish_patches(store, [patch]), detail=means)
