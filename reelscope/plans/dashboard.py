"""Batch job that rebuilds all datasets for the two dashboard pages."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from reelscope.analytics import measures, visuals
from reelscope.analytics.slicers import Slicers
from reelscope.analytics.totals import VideoTotals
from reelscope.plans.result import JobResult
from reelscope.schemas import DASHBOARD_FILTERS
from reelscope.sources.scratch import materialize, run_concurrently, scratch_scope
from reelscope.sources.store import Store
from reelscope.sources.tables import read_table


@scratch_scope()
def refresh_dashboard(
    spark: SparkSession, tables_dir: str, filters_path: str, output_dir: str
) -> JobResult:
    """Write the cards and charts for every saved filter to `<output_dir>/<name>` from one snapshot of the tables.

    The videos table is scanned five times: twice for the totals, once to count comments and tags, and twice
    for the video-level datasets. The result's `detail` holds the cards of both pages, joined on `filter_id`.
    """
    channels, videos, comments, tags = Store.open(spark, tables_dir).tables()
    slicers = Slicers(read_table(spark, DASHBOARD_FILTERS, filters_path), channels)
    totals = VideoTotals(videos, slicers, materialize)
    child_rows = measures.count_labels_per_video(comments).unionByName(
        tags.withColumn("count", lit(1)), True
    )
    aggregation_tasks = (
        lambda: materialize(slicers.count_children(child_rows, videos)),
        lambda: totals.by_channel,
        lambda: totals.by_slot,
    )
    counts, channel_totals, _ = run_concurrently(spark, aggregation_tasks)
    label_counts = measures.mark_selected_labels(counts.filter("tag IS NULL"), slicers)
    cards = {
        "performance_cards": visuals.performance_cards(totals),
        "sentiment_cards": visuals.sentiment_cards(totals, label_counts),
    }
    charts = {
        "duration_views": visuals.duration_views(totals),
        "upload_heatmap": visuals.upload_heatmap(totals),
        "video_ranking": visuals.build_video_table(
            videos, channels, channel_totals.filter("filter_id IS NULL")
        ),
        "sentiment_breakdown": visuals.build_sentiment_breakdown(label_counts),
        "discussion_scatter": visuals.build_discussion_scatter(videos, channels),
        "top_tags": visuals.select_top_tag_counts(counts.filter("tag IS NOT NULL")),
    }
    store = Store.open(spark, output_dir).publish_in_place({**cards, **charts})
    performance_cards, sentiment_cards = (
        store.read(name, df.schema) for name, df in cards.items()
    )
    return JobResult(store, detail=performance_cards.join(sentiment_cards, "filter_id"))
