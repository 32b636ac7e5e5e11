"""Estimate the effect of each upload slot on engagement, controlling for channel and duration bucket."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, first, struct

from reelscope.functions.dates import day_name, upload_slot
from reelscope.operators.joins import fits_broadcast
from reelscope.sources.scratch import truncate_lineage

_SLOT_COLUMNS = ["day_number", "hour_of_day"]
_FORMAT_COLUMNS = ["length", *_SLOT_COLUMNS]


def _mean_partial_residual(
    factor_columns: list[str], total_column: str, other_effects: str
) -> Column:
    """Return the mean residual per video for each factor level, subtracting `other_effects` from `total_column`."""
    window = Window.partitionBy(*factor_columns)
    return F.sum(expr(f"{total_column} - videos * ({other_effects})")).over(
        window
    ) / F.sum("videos").over(window)


def _sweep(totals_df: DataFrame) -> DataFrame:
    """Run one backfitting iteration from the current estimates, refitting the channel, duration and slot effects."""
    return (
        totals_df.withColumn(
            "channel_level",
            _mean_partial_residual(
                ["channel_id"], "rate_sum", "length_effect + slot_effect"
            ),
        )
        .groupBy(*_FORMAT_COLUMNS)
        .agg(
            F.sum("videos").alias("videos"),
            F.sum("rate_sum").alias("rate_sum"),
            expr("sum(rate_sum - videos * channel_level) AS left_over"),
            first("slot_effect").alias("slot_effect"),
        )
        .withColumn(
            "length_effect",
            _mean_partial_residual(["length"], "left_over", "slot_effect"),
        )
        .withColumn(
            "slot_effect",
            _mean_partial_residual(_SLOT_COLUMNS, "left_over", "length_effect"),
        )
    )


def adjusted_slot_effects(videos: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each slot's raw mean engagement rate and its adjusted rate (overall mean plus slot effect).

    An additive model is fitted by backfitting on totals per channel, duration bucket and slot, so even the largest
    channel has at most 168 rows per bucket. The totals are partitioned by channel once, and each iteration shuffles
    only the sums per bucket and slot. `channel_level` combines the overall mean and the channel's own effect.
    """
    # Wrap the duration bucket in a struct to make it a null-safe join key.
    totals_df = (
        videos.filter("engagement_rate IS NOT NULL")
        .withColumns({**upload_slot(), "length": struct("duration_bucket")})
        .groupBy("channel_id", *_FORMAT_COLUMNS)
        .agg(
            count("*").alias("videos"),
            F.sum("engagement_rate").cast("double").alias("rate_sum"),
        )
        .repartition("channel_id")
        .persist()
    )
    try:
        effects_df = truncate_lineage(
            _sweep(
                totals_df.selectExpr("*", "0D AS length_effect", "0D AS slot_effect")
            )
        )
        can_broadcast = fits_broadcast(effects_df)
        for _ in range(num_iterations - 1):
            current_df = effects_df.select(
                *_FORMAT_COLUMNS, "length_effect", "slot_effect"
            )
            effects_df = truncate_lineage(
                _sweep(
                    totals_df.join(
                        broadcast(current_df) if can_broadcast else current_df,
                        _FORMAT_COLUMNS,
                    )
                )
            )
    finally:
        totals_df.unpersist()
    overall_mean = effects_df.agg(expr("sum(rate_sum) / sum(videos)")).scalar()
    slots_df = effects_df.groupBy(
        day_name(col("day_number")).alias("day_of_week"), "hour_of_day"
    ).agg(
        F.sum("videos").alias("video_count"),
        expr("sum(rate_sum) / sum(videos) AS raw_rate"),
        first("slot_effect").alias("adjusted_rate"),
    )
    return slots_df.withColumn("adjusted_rate", col("adjusted_rate") + overall_mean)
