"""Apply all saved dashboard filters in a single pass.

Filters propagate from parent to child: the channel, duration and date slicers select videos, along with their
comments and tags. The label slicer affects comments only. A null or empty slicer is unrestricted.

Rows that no filter can match are pruned up front by simple predicates, which Spark pushes down to the scan.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnull,
    lit,
    size,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)

from reelscope.functions.dates import SECONDS_PER_DAY, utc_date
from reelscope.operators.joins import measure_for_broadcast

CHANNEL, BUCKET = "channel_id", "duration_bucket"

# Longer value lists are applied by the join instead of pushed down. This affects scan size, never the result.
MAX_PUSHDOWN_VALUES = 512

_WILDCARD = "*"
# Sentinel for an unbounded end of a date range, in days since the epoch. The timestamp range is slightly wider.
_UNBOUNDED_DAYS = 10**8


def is_unrestricted(slicer: str) -> Column:
    return isnull(slicer) | (size(slicer) == 0)


def matches_slicer(slicer: str, column: str) -> Column:
    """Return whether a list slicer is unrestricted or contains the row's value."""
    return is_unrestricted(slicer) | array_contains(slicer, col(column)).eqNullSafe(
        True
    )


def _exactly(column: str) -> Column:
    """Build an exact-match join key, prefixed so that it cannot collide with `_WILDCARD`. Null matches nothing."""
    return concat(lit("="), column)


class FilterBounds(NamedTuple):
    """Combined bounds on the videos that a set of filters can select.

    Matching videos are published in [`start`, `end`), where None is unbounded, and have one of the allowed
    `values` in each column that every filter restricts.
    """

    start: Column | None
    end: Column | None
    values: Mapping[str, list[str]]

    def narrow(self, videos: DataFrame) -> DataFrame:
        if self.start is not None:
            videos = videos.filter(col("published_at") >= self.start)
        if self.end is not None:
            videos = videos.filter(col("published_at") < self.end)
        for column, allowed in self.values.items():
            videos = videos.filter(col(column).isin(allowed))
        return videos


def _prepare_settings(
    settings: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, FilterBounds]:
    """Return the keyed filter settings, with a broadcast hint if small enough, and their combined bounds."""
    can_broadcast, first_day, last_day, *has_wildcard = measure_for_broadcast(
        settings,
        F.min(coalesce(unix_date("date_from"), lit(-_UNBOUNDED_DAYS))),
        F.max(coalesce(unix_date("date_to"), lit(_UNBOUNDED_DAYS))),
        *(bool_or(col(f"{column}_key") == _WILDCARD) for column in columns),
    )
    values = {}
    for column in (
        column
        for column, unrestricted in zip(columns, has_wildcard, strict=True)
        if not unrestricted
    ):
        distinct_values = (
            settings.selectExpr(f"substr({column}_key, 2)")
            .dropna()
            .distinct()
            .take(MAX_PUSHDOWN_VALUES + 1)
        )
        if len(distinct_values) <= MAX_PUSHDOWN_VALUES:
            values[column] = sorted(value for (value,) in distinct_values)

    def to_timestamp_bound(day: int | None, offset_days: int) -> Column | None:
        is_unbounded = day is None or abs(day) >= _UNBOUNDED_DAYS
        return (
            None
            if is_unbounded
            else timestamp_seconds(lit((day + offset_days) * SECONDS_PER_DAY))
        )

    return broadcast(settings) if can_broadcast else settings, FilterBounds(
        to_timestamp_bound(first_day, 0), to_timestamp_bound(last_day, 1), values
    )


def _get_join_key_columns(ignore: str | None) -> list[str]:
    return [column for column in (CHANNEL, BUCKET) if column != ignore]


class Slicers:
    """Applies the saved filters in `dashboard_filters` to videos.

    Each filter is exploded to one row per listed channel and duration bucket, with a wildcard for an unrestricted
    slicer. A video is joined on its own values and the wildcard, so it pairs only with filters that can select it.
    """

    def __init__(self, filters: DataFrame, channels: DataFrame):
        self.filters = filters
        self.channels = channels
        self._settings_by_ignored: dict[str | None, tuple[DataFrame, FilterBounds]] = {}

    def named_channels(self) -> DataFrame:
        """Resolve each filter's channel names to `channel_id`, returning one row per filter and matching channel."""
        exploded = self.filters.withColumn(
            "channel_name", explode(array_distinct("channel_names"))
        )
        return exploded.join(
            self.channels.select("channel_id", "channel_name"), "channel_name"
        )

    def select(self, videos: DataFrame, ignore: str | None = None) -> DataFrame:
        """Return each row once per filter that selects its video, with `filter_id` and the two other list slicers.

        Set `ignore` to `CHANNEL` or `BUCKET` to treat that slicer as unrestricted.
        """
        (settings, bounds), join_keys = self._settings(ignore), []
        videos = bounds.narrow(videos)
        for column in _get_join_key_columns(ignore):
            join_keys.append(f"{column}_key")
            videos = videos.withColumn(
                join_keys[-1], explode(array(lit(_WILDCARD), _exactly(column)))
            )
        day = utc_date("published_at")
        in_date_range = day.between(
            coalesce("date_from", day), coalesce("date_to", day)
        )
        return videos.join(settings, join_keys).filter(in_date_range)

    @property
    def reach(self) -> FilterBounds:
        return self._settings(None)[1]

    def count_children(self, child_counts: DataFrame, videos: DataFrame) -> DataFrame:
        """Sum the per-video `count` of comments or tags, grouped by filter and the remaining columns.

        Videos are filtered first, so a child row is duplicated only for the filters that select it.
        """
        selected = child_counts.join(
            self.select(videos).select("video_id", "filter_id"), "video_id"
        )
        return selected.groupBy(*selected.drop("video_id", "count").columns).agg(
            F.sum("count").alias("count")
        )

    def for_every_filter(
        self, results: DataFrame, zeros: Sequence[str] = ()
    ) -> DataFrame:
        """Add a row of nulls for each filter missing from `results`, and fill nulls in the `zeros` columns with 0."""
        all_results = self.filters.select("filter_id").join(
            results, "filter_id", "left"
        )
        return all_results.withColumns({name: zeroifnull(name) for name in zeros})

    def _settings(self, ignore: str | None) -> tuple[DataFrame, FilterBounds]:
        if ignore not in self._settings_by_ignored:
            settings = self.filters if ignore == CHANNEL else self._per_channel()
            if ignore != BUCKET:
                key = when(is_unrestricted("duration_buckets"), _WILDCARD).otherwise(
                    _exactly("named_bucket")
                )
                exploded = settings.withColumn(
                    "named_bucket", explode_outer(array_distinct("duration_buckets"))
                )
                settings = exploded.withColumn(f"{BUCKET}_key", key)
            settings = settings.drop("channel_names", "named_bucket")
            self._settings_by_ignored[ignore] = _prepare_settings(
                settings, _get_join_key_columns(ignore)
            )
        return self._settings_by_ignored[ignore]

    def _per_channel(self) -> DataFrame:
        key = f"{CHANNEL}_key"
        restricted = (
            self.named_channels()
            .withColumn(key, _exactly(CHANNEL))
            .drop("channel_id", "channel_name")
        )
        unrestricted = self.filters.filter(is_unrestricted("channel_names")).withColumn(
            key, lit(_WILDCARD)
        )
        return unrestricted.unionByName(restricted)
