"""Pre-aggregated sums and counts of the selected videos, used to build dashboard cards and charts without a rescan."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from reelscope.analytics.slicers import BUCKET, CHANNEL, Slicers, matches_slicer
from reelscope.functions.dates import upload_slot
from reelscope.functions.numeric import counter_total, safe_divide

# The summed columns, each mapped to the type its total is cast to before division.
_SUM_TYPES = {
    "engagement_rate": "decimal(20,4)",
    "vvi": "decimal(20,2)",
    "avg_sentiment": "decimal(16,4)",
    "views": "decimal(26,0)",
}


def video_sums() -> list[Column]:
    """Return partial aggregates over videos: `video_count`, plus `<column>_sum` and `<column>_count` for each mean."""
    sums = (
        (counter_total if name == "views" else F.sum)(name).alias(f"{name}_sum")
        for name in _SUM_TYPES
    )
    return [
        count("*").alias("video_count"),
        *sums,
        *(count(name).alias(f"{name}_count") for name in _SUM_TYPES),
    ]


def sum_and_count(column: str) -> tuple[Column, Column]:
    """Roll up `video_sums` rows into a column's overall sum and count."""
    return F.sum(f"{column}_sum").cast(_SUM_TYPES[column]), F.sum(f"{column}_count")


def mean_of(column: str) -> Column:
    """Roll up `video_sums` rows into a column's mean, with enough precision to compare or round once."""
    return safe_divide(*sum_and_count(column))


class VideoTotals:
    """Two tables of `video_sums` per filter, each built in one scan. A null `filter_id` represents all videos.

    Pass a function that materializes a DataFrame as `keep` if a table will be read more than once. If `with_all`
    is False, the rows for all videos are omitted and the scans skip videos that no filter selects.
    """

    def __init__(
        self,
        videos: DataFrame,
        slicers: Slicers,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        with_all: bool = True,
    ):
        self.slicers = slicers
        self._videos = videos
        self._keep = keep
        self._summed = slicers
        if with_all:
            filters = slicers.filters.unionByName(
                videos.sparkSession.range(1).select(), allowMissingColumns=True
            )
            self._summed = Slicers(filters, slicers.channels)

    @cached_property
    def by_slot(self) -> DataFrame:
        """Totals by duration bucket, weekday and hour, ignoring the duration slicer; `is_selected` flags its matches."""
        filtered_videos = self._summed.select(
            self._videos.withColumns(upload_slot()), ignore=BUCKET
        )
        is_selected = (
            isnotnull("filter_id") & matches_slicer("duration_buckets", BUCKET)
        ).alias("is_selected")
        return self._keep(
            filtered_videos.groupBy(
                "filter_id", BUCKET, is_selected, *upload_slot()
            ).agg(*video_sums())
        )

    @cached_property
    def by_channel(self) -> DataFrame:
        """Totals by channel, ignoring the channel slicer."""
        filtered_videos = self._summed.select(self._videos, ignore=CHANNEL)
        return self._keep(
            filtered_videos.groupBy("filter_id", CHANNEL).agg(*video_sums())
        )

    @property
    def selected(self) -> DataFrame:
        return self.by_slot.filter("is_selected")
