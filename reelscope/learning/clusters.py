"""K-means clustering of videos by duration, view velocity, engagement rate and interaction depth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from reelscope.sources.scratch import materialize

FEATURE_COLUMNS = ("duration_seconds", "vvi", "engagement_rate", "idr")


def build_feature_vectors(videos: DataFrame) -> DataFrame:
    """Build a `point` array of standardised log1p features per video, skipping videos with a null or negative one."""
    valid_df = videos.filter(" AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS))
    log_features_df = valid_df.select(
        "video_id", *(log1p(name).alias(name) for name in FEATURE_COLUMNS)
    )
    feature_stats = log_features_df.agg(
        *(
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats, strict=True)
    ]
    return log_features_df.select("video_id", array(*z_scores).alias("point"))


def content_clusters(
    videos: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means and return each video's `cluster_id` and `cluster_size`."""
    features_df = build_feature_vectors(videos).withColumn(
        "features", array_to_vector(col("point"))
    )
    # K-means needs at least two distinct points. If all are identical, standardisation maps them to the origin.
    if features_df.filter("exists(point, x -> x != 0)").isEmpty():
        assignments_df = features_df.select("video_id", lit(0).alias("cluster_id"))
    else:
        # The fit has converged once the centroids move less than 0.02 standard deviations.
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=60, tol=0.02, predictionCol="cluster_id"
        ).fit(features_df)
        assignments_df = materialize(
            model.transform(features_df).select("video_id", "cluster_id")
        )
    sizes_df = assignments_df.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return assignments_df.join(broadcast(sizes_df), "cluster_id").select(
        "video_id", "cluster_id", "cluster_size"
    )
