"""Dashboard measures and chart data, computed for all saved filters at once."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import measures, visuals
from reelscope.analytics.slicers import Slicers
from reelscope.analytics.totals import VideoTotals
from reelscope.plans import serving
from reelscope.plans.dashboard import refresh_dashboard
from reelscope.queries.support import cast_for_charts
from reelscope.schemas import DASHBOARD_FILTERS
from reelscope.sources.folder import DataFolder
from reelscope.sources.scratch import materialize, create_scratch_folder


def _load_data_and_slicers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, Slicers]:
    data = DataFolder(spark, data_dir)
    return data, Slicers(data.read(DASHBOARD_FILTERS), data.channels)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets and return the KPI cards for both pages."""
    filters = DataFolder(spark, data_dir).location(DASHBOARD_FILTERS)
    return cast_for_charts(
        refresh_dashboard(
            spark, data_dir, filters, create_scratch_folder(spark, "dashboard")
        ).detail
    )


def sliced_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channels, videos, comments and tags matching each filter."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return measures.sliced_row_counts(data.tables, slicers)


def video_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and means for the videos matching each filter."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(measures.video_measures(data.videos, slicers))


def sentiment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of positive, neutral and negative comments for each filter."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return measures.compute_sentiment_measures(
        measures.count_comments_per_label(data.comments, data.videos, slicers), slicers
    )


def rolling_view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean view velocity over each filter's most recent week of uploads."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return measures.compute_rolling_view_velocity(data.videos, slicers)


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top channel by engagement for each filter's durations and dates, ignoring its channel selection."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        measures.top_channel(VideoTotals(data.videos, slicers, with_all=False))
    )


def strategy_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-sentence recommendation per filter covering duration, upload day and audience sentiment."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        measures.strategy_recommendation(VideoTotals(data.videos, slicers, materialize))
    )


def performance_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPI cards at the top of the performance page."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        visuals.performance_cards(VideoTotals(data.videos, slicers, with_all=False))
    )


def duration_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for mean views and engagement by duration bucket."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        visuals.duration_views(VideoTotals(data.videos, slicers, with_all=False))
    )


def upload_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for mean engagement by weekday and hour."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        visuals.upload_heatmap(VideoTotals(data.videos, slicers, with_all=False))
    )


def video_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all videos by engagement and flag those that outperform their channel."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(visuals.build_video_ranking(data.videos, data.channels))


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donut chart data for comments by sentiment label, including a segment for unlabelled comments."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return cast_for_charts(
        visuals.build_sentiment_breakdown(
            measures.count_comments_per_label(data.comments, data.videos, slicers)
        )
    )


def discussion_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter chart data for discussion depth against views on a log scale."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(visuals.build_discussion_scatter(data.videos, data.channels))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for each filter's 15 most frequent tags."""
    data, slicers = _load_data_and_slicers(spark, data_dir)
    return visuals.top_tags(data.tags, data.videos, slicers)


def lookup_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving tables and return the comments matching each filter, with their video title and channel."""
    store = serving.write_serving_tables(
        spark, data_dir, create_scratch_folder(spark, "serving")
    ).store
    comments = serving.lookup_many(
        store, DataFolder(spark, data_dir).read(DASHBOARD_FILTERS)
    )
    return cast_for_charts(comments, ["comment_likes"])
