"""Forecast a video's engagement rate from features known before publication.

log1p(rate) is modelled as a sum of effects, fitted in order: channel, duration bucket, hour, weekday and tags.
Each effect is the mean residual after the previous effects, shrunk towards 0, so a value not seen in training
has no effect.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
    zeroifnull,
)

from reelscope.functions.dates import upload_slot
from reelscope.operators.joins import join_summary
from reelscope.sources.scratch import materialize

# Factors in fitting order, each with its shrinkage strength as a pseudo-count of zero-residual videos.
FACTOR_SHRINKAGE = {
    "channel_id": 1,
    "duration_bucket": 20,
    "hour_of_day": 20,
    "day_number": 20,
}
TAG_SHRINKAGE = 20


def _fit_factor_effects(df: DataFrame, factor: str, shrinkage: int) -> DataFrame:
    """Fit a factor's effects, materialised so the next factor reads a small table of known size, not this plan."""
    effect = F.sum(col("target") - col("estimate")) / (count("*") + shrinkage)
    return materialize(
        df.filter("target IS NOT NULL").groupBy(factor).agg(effect.alias("effect"))
    )


def engagement_forecast(
    videos: DataFrame, tags: DataFrame, train_before: datetime.datetime
) -> DataFrame:
    """Fit on videos with a known rate published before `train_before`; return a `predicted_rate` for later ones."""
    is_training_row = (col("published_at") < train_before) & isnotnull(
        "engagement_rate"
    )
    target = when(is_training_row, log1p(greatest("engagement_rate", lit(0))))
    df = videos.withColumns({**upload_slot(), "target": target})
    df = df.withColumn("estimate", lit(df.agg(zeroifnull(avg("target"))).first()[0]))
    updated_estimate = col("estimate") + zeroifnull("effect")
    for factor, shrinkage in FACTOR_SHRINKAGE.items():
        effects_df = _fit_factor_effects(df, factor, shrinkage)
        df = (
            df.join(effects_df, factor, "left")
            .withColumn("estimate", updated_estimate)
            .drop("effect")
        )

    tag_effects_df = _fit_factor_effects(
        tags.join(df, "video_id"), "tag", TAG_SHRINKAGE
    )
    video_effects_df = (
        tags.join(tag_effects_df, "tag")
        .groupBy("video_id")
        .agg(avg("effect").alias("effect"))
    )
    forecast_df = join_summary(
        df.filter(col("published_at") >= train_before),
        video_effects_df,
        "video_id",
        "left",
    )
    prediction = greatest(expm1(updated_estimate), lit(0.0))
    return forecast_df.select(
        "video_id",
        col("engagement_rate").alias("actual_rate"),
        prediction.alias("predicted_rate"),
    )
